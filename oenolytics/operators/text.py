"""Token operators over text lines: tokenize, count, rank and sketch heavy hitters."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oenolytics.functions.text import drop_trailing_cr, split_tokens


def tokenize(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the kept columns, 0-based position and token."""
    pieces = split_tokens(drop_trailing_cr(text))
    return lines.select(*keep, F.posexplode(pieces).alias("position", "token")).withColumn(
        "position", F.col("position").cast("int")
    )


def tokens(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token (column ``word``), positions dropped."""
    return lines.select(*keep, F.explode(split_tokens(drop_trailing_cr(text))).alias("word"))


def word_counts(lines: DataFrame, text: str = "value", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each distinct token, optionally per group.

    Counting is combined on the map side, so even the most frequent word moves
    one partial count per task through the shuffle.
    """
    return tokens(lines, text, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def rank_top(counts: DataFrame, k: int) -> DataFrame:
    """The k rows with the highest count (ties by word ascending), numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own
    k best, and only those reach the final merge.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "count")


def top_words(lines: DataFrame, k: int = 100, text: str = "value") -> DataFrame:
    """The k most frequent non-empty tokens, exactly counted."""
    counts = tokens(lines, text).filter(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return rank_top(counts, k)


def _local_heavy_hitters(eps: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = None
        for pdf in batches:
            vc = pdf["word"].value_counts()
            totals = vc if totals is None else totals.add(vc, fill_value=0)
        if totals is None:
            return
        kept = totals.nlargest(math.ceil(1 / eps))
        yield pd.DataFrame({"word": kept.index.astype(str), "count": kept.values.astype("int64")})

    return run


def approx_top_words(lines: DataFrame, k: int = 100, eps: float = 0.0004, text: str = "value") -> DataFrame:
    """The k most frequent non-empty tokens from per-partition heavy-hitter summaries.

    Each partition counts its own tokens and keeps its ``1 / eps`` most frequent
    words; the summaries are then added up per word. A word that a partition
    leaves out has at most ``eps`` of its tokens, so every estimate lies within
    ``eps · N`` below the true count, even where all words are equally frequent.
    """
    words = tokens(lines, text).filter(F.col("word") != "")
    summaries = words.mapInPandas(_local_heavy_hitters(eps), "word string, count bigint")
    estimates = summaries.groupBy("word").agg(F.sum("count").alias("count"))
    return rank_top(estimates, k)


def signature_words(counts: DataFrame, group: str, k: int = 20) -> DataFrame:
    """The ``k`` words that each group uses most beyond the habit of all others, by log-likelihood ratio.

    ``counts`` has one row per group and word (``count``). Words that a group uses no
    more often than the others are left out; ties go by word. A null group is a group.
    """
    everywhere = counts.groupBy("word").agg(F.sum("count").alias("_all"))
    sizes = counts.groupBy(F.col(group).alias("_group")).agg(F.sum("count").alias("_size"))
    sizes = sizes.withColumn("_total", F.sum("_size").over(Window.partitionBy()))  # one row per group
    rows = counts.join(everywhere, "word").join(sizes, F.col(group).eqNullSafe(F.col("_group")))
    a, b = F.col("count"), F.col("_all") - F.col("count")
    size, rest = F.col("_size"), F.col("_total") - F.col("_size")
    share = F.col("_all") / F.col("_total")
    score = 2 * (a * F.log(a / (size * share)) + F.when(b > 0, b * F.log(b / (rest * share))).otherwise(0.0))
    exact = [x.cast("decimal(19,0)") for x in (a, rest, b, size)]  # products of counts exceed a bigint
    typical = rows.where((rest > 0) & (exact[0] * exact[1] > exact[2] * exact[3])).withColumn("score", score)
    order = Window.partitionBy(group).orderBy(F.desc("score"), "word")
    return typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(group, "rank", "word", "count", "score")


def _packed_notes(known: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns arrays of words into one block per batch: a row of bits per known word, a bit per note."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(known, pa.string())
        for batch in batches:
            notes = batch.column(0)
            word = pc.index_in(notes.flatten(), value_set=wanted)
            found = word.is_valid().to_numpy(zero_copy_only=False)
            stands = np.zeros((len(known), -(-len(notes) // 64) * 64), bool)
            stands[word.drop_null().to_numpy(), pc.list_parent_indices(notes).to_numpy()[found]] = True
            yield pa.RecordBatch.from_pydict({"notes": [np.packbits(stands, axis=1).tobytes()]})

    return run


def _longer_sets(sets: list[tuple[int, ...]]) -> list[tuple[tuple[int, ...], list[int]]]:
    """Each set with the later words that may join it, because every smaller set within the result is among ``sets``."""
    known, last = set(sets), defaultdict(list)
    for s in sorted(sets):
        last[s[:-1]].append(s[-1])
    joined = [(s, [w for w in last[s[:-1]] if w > s[-1] and all((*s[:i], *s[i + 1:], w) in known for i in range(len(s) - 1))]) for s in sets]
    return [(s, words) for s, words in joined if words]


def _count_sets(packed: DataFrame, n_words: int, tried: list[tuple[tuple[int, ...], list[int]]]) -> DataFrame:
    """Notes (``n``) with all words of each tried set, by the set's ``place`` in the order of ``tried``."""
    ends = np.cumsum([len(words) for _, words in tried])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ends[-1], np.int64)
        for block in (b for batch in batches for b in batch.column(0)):
            bits = np.frombuffer(block.as_buffer(), np.uint64).reshape(n_words, -1)
            for (s, words), end in zip(tried, ends):
                together = np.bitwise_and.reduce(bits[list(s)], axis=0)
                counts[end - len(words):end] += np.bitwise_count(bits[words] & together).sum(axis=1, dtype=np.int64)
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": place.astype(np.int64), "n": counts[place]})

    return packed.mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))


def words_together(lines: DataFrame, one_in: int = 100, text: str = "value") -> DataFrame:
    """Sets of two or more words that stand together in at least one of ``one_in`` notes: ``words``, ``n_notes``, ``lift``.

    A note is a line with a word in it, and a word counts once per note. ``lift`` is how many times
    more often the words meet than if each were spread over the notes by chance. Sets grow by a word
    at a time: every task counts the sets in question in its own notes, kept as bits, and only sets that are
    frequent everywhere grow further. The driver holds the frequent sets, not the notes.
    """
    spark = lines.sparkSession
    words = F.array_remove(split_tokens(drop_trailing_cr(text)), "")
    notes = lines.select(words.alias("words")).where(F.size("words") > 0)
    total = notes.count()
    least = -(-total // one_in)
    alone = notes.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().where(F.col("count") >= least)
    uses = dict(sorted((r["word"], r["count"]) for r in alone.collect()))
    known = list(uses)
    packed = notes.mapInArrow(_packed_notes(known), "notes binary").persist(StorageLevel.MEMORY_AND_DISK)
    found: dict[tuple[int, ...], int] = {}
    try:
        tried = _longer_sets([(i,) for i in range(len(known))])
        while tried:
            sets = [(*s, w) for s, added in tried for w in added]
            frequent = {sets[r["place"]]: r["n"] for r in _count_sets(packed, len(known), tried).where(F.col("n") >= least).collect()}
            found |= frequent
            tried = _longer_sets(list(frequent))
    finally:
        packed.unpersist()

    def lift(s: tuple[int, ...], n: int) -> float:
        return n / total / math.prod(sorted(uses[known[i]] / total for i in s))

    rows = [([known[i] for i in s], n, lift(s, n)) for s, n in found.items()]
    return spark.createDataFrame(rows, "words array<string>, n_notes bigint, lift double")
