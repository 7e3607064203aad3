"""License notices and license expressions in texts.

One Aho-Corasick automaton finds all notice phrases in a single pass over the words of a text,
another finds identifier tags such as ``SPDX-License-Identifier:``. The expression behind a tag,
such as ``(MIT OR GPL-2.0) AND CC-BY-4.0``, is evaluated by a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oenolytics.llm.common import plain_words, without

#: Words of license notices, each with the license they name.
NOTICES = {
    "all rights reserved": "reserved",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "cc0": "public-domain",
    "public domain": "public-domain",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
}

#: Tags that a license expression follows, and whether unknown names count there.
TAGS = {"spdx-license-identifier:": True, "license:": False, "licence:": False}

#: How much each license restricts the use of a text, from 0 (not at all) to 1.
STRICTNESS = {
    "public-domain": 0.0, "mit": 0.1, "bsd": 0.1, "apache": 0.1, "cc-by": 0.2, "mpl": 0.4, "lgpl": 0.5,
    "gpl": 0.6, "agpl": 0.7, "cc-by-sa": 0.6, "cc-by-nc": 0.8, "cc-by-nd": 0.9, "reserved": 1.0, "other": 0.5,
}

#: First letters of identifiers in expressions, for licenses that are not named by their own label.
IDENTIFIERS = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}

#: Operators by precedence.
OPERATORS = {"or": 1, "and": 2, "with": 3}

_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9.+:-]+)")


def license_of(identifier: str) -> str:
    """The license that a lower-case identifier such as ``gpl-3.0-or-later`` belongs to, else 'other'."""
    starts = {**{label: label for label in STRICTNESS}, **IDENTIFIERS}
    known = [s for s in starts if identifier == s or identifier.startswith((f"{s}-", f"{s}+"))]
    return starts[max(known, key=len)] if known else "other"


def evaluate(text: str, at: int = 0) -> tuple[set[str], float] | None:
    """Licenses of the expression that begins at a place of a lower-case text, and how strict it is; None without one.

    Whoever may choose (``or``) takes the mildest license, several at once (``and``) bind as the strictest,
    and an exception (``with``) halves a license. The expression ends with its line or where it
    can't go on; an operator or parenthesis that misses its other half is left out.
    """
    labels: set[str] = set()
    values: list[float] = []
    waiting: list[str] = []  # operators and open parentheses

    def apply_down_to(precedence: int) -> None:
        while waiting and waiting[-1] != "(" and OPERATORS[waiting[-1]] >= precedence:
            operator, right, left = waiting.pop(), values.pop(), values.pop()
            values.append({"or": min, "and": max, "with": lambda a, _: a / 2}[operator](left, right))

    operand_next = True
    while found := _TOKEN.match(text, at):
        token, at = found[1], found.end()
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and token not in OPERATORS and token != ")":
            if not waiting or waiting[-1] != "with":
                labels.add(license_of(token.rstrip(".:")))
                values.append(STRICTNESS[license_of(token.rstrip(".:"))])
            else:
                values.append(0.0)  # the name of an exception
            operand_next = False
        elif not operand_next and token in OPERATORS:
            apply_down_to(OPERATORS[token])
            waiting.append(token)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            apply_down_to(0)
            waiting.pop()
        else:
            break
    if operand_next:  # nothing follows the last operator or parenthesis
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    while waiting:
        apply_down_to(0)
        if waiting:
            waiting.pop()
    return (labels, values[-1]) if values else None


def _automaton(entries: dict[str, str]) -> ahocorasick.Automaton:
    """Finds the keys of ``entries`` and returns their values."""
    found = ahocorasick.Automaton()
    for key, value in entries.items():
        found.add_word(key, value)
    found.make_automaton()
    return found


def _spaced(words: list[bytes]) -> str:
    """Words between spaces, with a character per byte."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, tags: dict[str, bool] = TAGS) -> DataFrame:
    """Documents with all license notices and expressions in ``text``.

    Added columns: ``n_words``; ``notices``, an array of ``phrase``, ``label`` and ``word``, the number
    of the word where it begins, from 0; ``expressions``, an array of ``labels`` and ``strictness``;
    and ``strictness``, the highest of all, 0 without any license.

    A notice counts wherever its words stand one after another, whatever is between them and
    whether it overlaps others. ``tags`` says which tags an unknown license name counts
    after. A null text is empty, repeated rows are scanned alike, an empty table gives no rows,
    and an input column named like an added one is replaced.
    """
    notice = "array<struct<phrase: string, label: string, word: long>>"
    expression = "array<struct<labels: array<string>, strictness: double>>"

    @F.pandas_udf(f"n_words long, notices {notice}, expressions {expression}, strictness double")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        keys = {phrase: _spaced(plain_words(phrase)) for phrase in notices}
        phrases, marks = _automaton({key: phrase for phrase, key in keys.items()}), _automaton({tag: tag for tag in tags})

        def of_text(text: str) -> tuple[int, list, list, float]:
            words = plain_words(text)
            spaced = _spaced(words)
            places = []
            ends = list(phrases.iter(spaced))
            if ends:
                spaces = np.flatnonzero(np.frombuffer(spaced.encode("latin-1"), dtype=np.uint8) == 32)
                starts = np.searchsorted(spaces, [end + 1 - len(keys[phrase]) for end, phrase in ends])
                places = [(phrase, notices[phrase], word) for word, (_, phrase) in sorted(zip(starts.tolist(), ends))]
            lower = text.encode("utf-8", "replace").lower().decode("latin-1")
            evaluated = []
            for end, tag in marks.iter(lower):
                found = evaluate(lower, end + 1)
                if found and (tags[tag] or found[0] != {"other"}):
                    evaluated.append((sorted(found[0]), found[1]))
            strictness = max([STRICTNESS.get(label, STRICTNESS["other"]) for _, label, _ in places] + [s for _, s in evaluated], default=0.0)
            return len(words), places, evaluated, strictness

        for texts in batches:
            yield pd.DataFrame([of_text(text or "") for text in texts], columns=["n_words", "notices", "expressions", "strictness"])

    added = ["n_words", "notices", "expressions", "strictness"]
    return without(docs, *added).select("*", scan("text").alias("_found")).select(
        *[F.col(f"`{c}`") for c in without(docs, *added).columns], "_found.*")


def license_digest(scanned: DataFrame, phrases: list[str]) -> DataFrame:
    """One row per document: its places of ``phrases`` counted, and the labels of these and of everything found."""
    chosen = F.filter("notices", lambda n: n["phrase"].isin(*phrases))

    def joined(labels: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    named = F.transform("notices", lambda n: n["label"])
    return scanned.withColumn("_chosen", chosen).select(
        "doc_id", "n_words", F.size("_chosen").cast("long").alias("n_base"),
        F.array_min(F.transform("_chosen", lambda n: n["word"])).alias("first_word"),
        F.array_max(F.transform("_chosen", lambda n: n["word"])).alias("last_word"),
        joined(F.transform("_chosen", lambda n: n["label"])).alias("base_labels"),
        joined(F.concat(named, F.flatten(F.transform("expressions", lambda e: e["labels"])))).alias("labels"),
        F.col("strictness").alias("score"))
