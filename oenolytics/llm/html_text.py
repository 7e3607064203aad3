"""Main text of web pages, from streaming parser events and text-to-tag ratios.

The standard library's parser reads a page once. Its text falls into lines, one for
each block element. Long text with few tags marks content: the ratio of characters to
tags per line is smoothed with a Gaussian kernel, and the lines above the threshold
form clusters. The article is the ``article`` or ``main`` element around most of their text;
without one, it is the smallest part of the page that holds all clusters and the heading.
Parts that the markup names as menus, adverts, notices, forms or comments never count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oenolytics.llm.common import without

#: Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody tfoot "
    "thead tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can hold an article.
REGIONS = frozenset("article body div main section td".split())
#: Elements that never hold article text.
NOISE_TAGS = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea".split())
#: Words of class, id and role attributes that mark such parts.
NOISE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus footer login menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promotion recommended related search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe toolbar widget".split())
#: Words that mark the article itself, so that "content with-sidebar" is kept.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
#: An open element of the key's kind ends when one of these starts.
ENDED_BY = {
    "p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "option": frozenset(["option"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
}
_WORDS = re.compile(r"[a-z]+")


class PageLines(HTMLParser):
    """Collects the lines of a page: text, number of tags, the region that holds each, and if it is a main heading."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.regions: list[int] = []
        self.headings: list[bool] = []
        self.parents: list[int] = [-1]  # of each region; 0 is the page
        self.kinds: list[str] = ["body"]
        self._open: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, noise, region
        self._text: list[str] = []
        self._count = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers of the source are not needed; counting them takes a tenth of the time."""
        return j

    def end_line(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.texts.append(text)
                self.tags.append(self._count)
                self.regions.append(self._open[-1][2])
                self.headings.append(self._open[-1][0] == "h1")
            self._text = []
            self._count = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._count += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self._text.append(" ")
        if tag in VOID:
            return
        if tag in ENDED_BY.get(self._open[-1][0], ()):
            self._open.pop()
        elif tag in BLOCKS and self._open[-1][0] not in BLOCKS:
            # Unclosed inline markup inside a paragraph ends with the paragraph.
            for k in range(len(self._open) - 1, 0, -1):
                if self._open[k][0] in BLOCKS:
                    if tag in ENDED_BY.get(self._open[k][0], ()):
                        del self._open[k:]
                    break
        _, noise, region = self._open[-1]
        noise = noise or tag in NOISE_TAGS or bool(attrs) and self._is_noise(tag, attrs, region)
        if tag == "header" and not self._in_article(region):
            noise = True
        if tag in REGIONS and not noise:
            self.parents.append(region)
            self.kinds.append(tag)
            region = len(self.parents) - 1
        self._open.append((tag, noise, region))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._text.append(data)

    def _in_article(self, region: int) -> bool:
        while region > 0:
            if self.kinds[region] in ("article", "main"):
                return True
            region = self.parents[region]
        return False

    def _is_noise(self, tag: str, attrs: list[tuple[str, str | None]], region: int) -> bool:
        if tag in ("html", "body", "main"):
            return False
        words: set[str] = set()
        for name, value in attrs:
            if name == "hidden":
                return True
            if value and name in ("class", "id", "role"):
                words.update(_WORDS.findall(value.lower()))
        if "header" in words and not self._in_article(region):
            return not words & CONTENT_WORDS
        if tag == "article":
            return not words.isdisjoint(("comment", "comments"))
        return not words.isdisjoint(NOISE_WORDS) and words.isdisjoint(CONTENT_WORDS - {"text", "body"} if "comment" in words else CONTENT_WORDS)


def content_lines(page: PageLines, sigma: float = 1.0) -> list[str]:
    """The lines of the article that the clusters of high text-to-tag ratio lie in."""
    if not page.texts:
        return []
    lengths = np.array([len(t) for t in page.texts], dtype=float)
    ratio = lengths / np.maximum(1, page.tags)
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    around = np.convolve(np.pad(ratio, 3, mode="edge"), kernel / kernel.sum(), mode="valid")
    content = around >= min(around.std(), around.max())
    held = _held(page, np.where(content, lengths, 0))
    outer = max(r for r in range(len(held)) if held[r] >= 0.8 * held[0])
    named = {}
    while outer > 0:  # parts of an article belong together
        named[page.kinds[outer]] = outer
        outer = page.parents[outer]
    best = named.get("article", named.get("main"))
    if best is None:
        held = _held(page, np.where(content | page.headings, lengths, 0))
        best = max(r for r in range(len(held)) if held[r] == held[0])

    inside = [r == best for r in range(len(held))]
    for region in range(best + 1, len(held)):
        inside[region] = inside[page.parents[region]]
    return [t for t, r in zip(page.texts, page.regions) if inside[r]]


def _held(page: PageLines, mass: np.ndarray) -> np.ndarray:
    """Sum of the lines' mass in each region and the regions inside it."""
    held = np.zeros(len(page.parents))
    np.add.at(held, page.regions, mass)
    for region in range(len(held) - 1, 0, -1):  # a region opens after its parent
        held[page.parents[region]] += held[region]
    return held


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by line feeds; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    return "\n".join(content_lines(page))


def extract_text(pages: DataFrame) -> DataFrame:
    """Pages with the columns ``text`` (main text) and ``n_chars`` (its code points) instead of ``html``.

    A null or empty page has an empty text. Every row is treated on its own, so repeated
    rows, ties and null ids pass through; an empty table gives no rows. Input columns named
    ``text`` or ``n_chars`` are replaced.
    """

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text, na_action=None).astype(object)

    read = without(pages, "text", "n_chars").withColumn("text", texts("html")).drop("html")
    return read.withColumn("n_chars", F.length("text").cast("long"))
