"""Benchmark decontamination: passages of documents that nearly equal a benchmark item.

Texts are compared as words. A random walk turns a passage into a longer sequence in
which a few inserted, removed or changed words become a few differing places. Passages
the size of an item, around word runs that they share with it, are walked in this way;
those that agree with an item in one of many small samples of places are candidates, and
the edit distance of each candidate is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oenolytics.llm.common import without

LEAKS = "array<struct<item_id: long, edits: int, item_words: int>>"
_SPLIT = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
RUN_BITS = 21  # of a word number within a run of up to three words


@dataclass(frozen=True)
class LeakSettings:
    """How alike a passage must be, and how hard to look.

    ``similarity`` is the share of an item's words that need no edit. A passage is missed only
    if all of ``walks`` x ``samples`` samples of ``places`` places differ; the defaults find over
    95% of passages at the lowest similarity and all exact copies.
    """

    similarity: float = 0.8
    walks: int = 6
    samples: int = 16
    places: int = 2
    seed: int = 11


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII characters other than letters and digits separate them."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SPLIT).split()


class Items:
    """Benchmark items, prepared for search: word numbers, shared runs and samples of their walks."""

    def __init__(self, ids: list[int], texts: list[str], settings: LeakSettings):
        words = [words_of(t) for t in texts]
        kept = [k for k, w in enumerate(words) if w]
        self.settings = settings
        self.ids = [ids[k] for k in kept]
        self.numbers: dict[bytes, int] = {}
        self.items = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words[k]]) for k in kept]
        self.words = [i.tolist() for i in self.items]
        self.lengths = np.array([len(i) for i in self.items], dtype=np.int64)
        self.edits = np.floor((1 - settings.similarity) * self.lengths + 1e-9).astype(np.int64)
        # An item's edits leave at least one run of so many words untouched. Items are looked up by the runs of
        # their own length, so that a very short one doesn't make every common word a reason to look for the others.
        lengths = np.clip(-(-(self.lengths - self.edits) // (self.edits + 1)), 1, 3)
        self.shared_runs = {}
        for run in np.unique(lengths).tolist():
            runs = [(key, k, at) for k in np.flatnonzero(lengths == run).tolist() for at, key in enumerate(self.runs(self.items[k], run).tolist())]
            begins = np.zeros(len(self.numbers) + 1, dtype=bool)
            begins[[self.items[k][at] for _, k, at in runs]] = True
            self.shared_runs[run] = begins, *np.array(sorted(runs), dtype=np.int64).reshape(-1, 3).T

        # Items of similar length form a class; its samples come from the part of the walk that stays inside all of them.
        self.classes = np.floor(np.log(np.maximum(self.lengths, 1)) / np.log(1.5)).astype(np.int64)
        random = np.random.default_rng(settings.seed)
        steps = int(1.5 * self.lengths.max(initial=1)) + 1
        self.turns = random.integers(2**63, size=(settings.walks, steps), dtype=np.uint64) * 2 + 1
        self.mix = random.integers(2**63, size=settings.places, dtype=np.uint64) * 2 + 1
        self.chosen, self.sampled = {}, {}
        for c in np.unique(self.classes):
            members = np.flatnonzero(self.classes == c)
            reach = max(1, int(1.5 * self.lengths[members].min()))
            self.chosen[c] = random.integers(reach, size=(settings.walks, settings.samples, settings.places))
            padded = np.concatenate([np.pad(self.items[k], (0, steps)) for k in members])
            starts = np.concatenate([[0], np.cumsum(self.lengths[members] + steps)[:-1]])
            self.sampled[c] = []
            for keys in self.samples(padded, starts, c):
                order = np.argsort(keys)
                self.sampled[c].append((keys[order], members[order]))

    def runs(self, numbers: np.ndarray, run: int) -> np.ndarray:
        """Key of the ``run`` words at each place; 0 if one of them is in no item."""
        places = max(len(numbers) - run + 1, 0)
        keys = numbers[:places].copy()
        known = keys > 0
        for k in range(1, run):
            word = numbers[k: places + k]
            keys = (keys << RUN_BITS) | word
            known &= word > 0
        return keys * known

    def hits(self, numbers: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
        """Places at which an item's run of ``run`` words may begin, and their keys."""
        keys = self.runs(numbers, run)
        at = np.flatnonzero(self.shared_runs[run][0][numbers[:len(keys)]] & (keys > 0))
        return at, keys[at]

    def may_hold(self, numbers: np.ndarray) -> bool:
        """Whether a text has any such place."""
        return any(len(self.hits(numbers, run)[0]) for run in self.shared_runs)

    def samples(self, numbers: np.ndarray, starts: np.ndarray, c: int) -> Iterator[np.ndarray]:
        """For each sample of the class, a key of the places that it takes from the walks at ``starts``.

        Each step copies the word it stands on and goes on to the next one or stays, as the word and the step decide.
        """
        for turns, chosen in zip(self.turns, self.chosen[c]):
            wanted = {}
            at = starts.copy()
            needed = set(chosen.ravel().tolist())
            for step in range(max(needed) + 1):
                word = numbers[at].astype(np.uint64)
                if step in needed:
                    wanted[step] = word
                at += (((word + np.uint64(1)) * turns[step]) >> np.uint64(63)).astype(np.int64)
            for places in chosen.tolist():
                yield sum((wanted[p] + np.uint64(1)) * m for p, m in zip(places, self.mix))

    def candidates(self, numbers: np.ndarray) -> np.ndarray:
        """Pairs (place, item) at which an item may begin, each once."""
        begins, owners = [], []
        for run, (_, run_keys, items, places) in self.shared_runs.items():
            hits, keys = self.hits(numbers, run)
            low = np.searchsorted(run_keys, keys, "left")
            n = np.searchsorted(run_keys, keys, "right") - low
            row = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            begins.append(np.repeat(hits, n) - places[row])
            owners.append(items[row])
        begins, classes = np.concatenate(begins), self.classes[np.concatenate(owners)]
        found = [np.empty((0, 2), dtype=np.int64)]
        for c in np.unique(classes):
            near = begins[classes == c]
            # Words inserted or removed before the shared run move the beginning.
            starts = np.unique(np.clip(near[:, None] + np.arange(-2, 3), 0, len(numbers) - 1))
            for keys, (known, members) in zip(self.samples(numbers, starts, c), self.sampled[c]):
                low = np.searchsorted(known, keys, "left")
                n = np.searchsorted(known, keys, "right") - low
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                found.append(np.stack([np.repeat(starts, n), members[at]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def fewest_edits(item: np.ndarray, passage: np.ndarray) -> int:
    """Edit distance between an item and the part of the passage that fits it best.

    All rows of a column of the distance table are kept as the bits of one integer.
    """
    masks: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance
    for word in passage.tolist():
        same = masks.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(level | up) & full, up & level
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(level | rise) & full, rise & level
        best = min(best, distance)
    return best


def find_leaks(texts: list[str | None], items: Items) -> list[list[tuple[int, int, int]]]:
    """For each text the items it holds: id, edits and words of the item, by id."""
    leaks: list[dict[int, int]] = [{} for _ in texts]
    if not items.items:
        return [[] for _ in texts]
    pad = items.turns.shape[1] + 1
    numbers, owners, begins, total = [np.zeros(pad, dtype=np.int64)], [], [], pad
    for k, text in enumerate(texts):
        words = words_of(text)
        found = np.fromiter(map(items.numbers.get, words, repeat(0)), dtype=np.int64, count=len(words))
        if items.may_hold(found):
            numbers += [found, np.zeros(pad, dtype=np.int64)]
            owners.append(k)
            begins.append(total)
            total += len(found) + pad
    if not owners:
        return [[] for _ in texts]
    joined = np.concatenate(numbers)
    found = items.candidates(joined)
    found[:, 0] -= found[:, 0] % 5  # one passage covers the beginnings next to each other
    found = np.unique(found, axis=0)
    owner_of = np.searchsorted(begins, found[:, 0] + 2 + items.lengths[found[:, 1]] // 2, "right") - 1
    for (start, k), at in zip(found.tolist(), np.maximum(owner_of, 0).tolist()):
        allowed, length, owner = int(items.edits[k]), int(items.lengths[k]), owners[at]
        passage = joined[max(0, start - allowed - 2): start + length + allowed + 6]
        there = set(passage.tolist())
        if leaks[owner].get(k) == 0 or sum(map(there.__contains__, items.words[k])) < length - allowed:
            continue  # too few of the item's words are there at all
        edits = fewest_edits(items.items[k], passage)
        if edits <= allowed:
            leaks[owner][k] = min(edits, leaks[owner].get(k, edits))
    return [sorted((items.ids[k], e, int(items.lengths[k])) for k, e in found.items()) for found in leaks]


def add_leaks(docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings(), block_items: int = 20_000) -> DataFrame:
    """Documents with the column ``leaks``: benchmark items (``item_id``, ``edits``, ``item_words``) found in ``text``.

    Items are broadcast in blocks of about ``block_items``. Letter case and punctuation don't
    count. Items without a word and null or empty texts never match; an item's null id stays
    null; repeated rows are searched alike; an empty benchmark finds nothing. Other columns
    pass through, and one named ``leaks`` is replaced.
    """
    blocks = max(1, -(-benchmark.count() // block_items))
    spark = docs.sparkSession
    found = []
    for b in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).select("item_id", "text").distinct().collect()
        shared = spark.sparkContext.broadcast(Items([r[0] for r in rows], [r[1] for r in rows], settings))
        found.append(_search(shared)("text"))
    return without(docs, "leaks").withColumn("leaks", F.concat(*found))


def _search(shared):
    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out: list[list[dict]] = []
            for start in range(0, len(texts), 1000):
                for leaks in find_leaks(texts.iloc[start:start + 1000].tolist(), shared.value):
                    out.append([{"item_id": i, "edits": e, "item_words": n} for i, e, n in leaks])
            yield pd.Series(out, dtype=object)

    return search
