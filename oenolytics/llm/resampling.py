"""Choosing the documents that read most like a target collection, by hashed importance weights.

Every run of consecutive words falls into one of a fixed number of buckets. A bucket gains by how
much more often the target collection uses it than the corpus does. A document weighs the mean
gain of its words; Gumbel noise turns the highest weights into a draw without replacement.

Lines repeat all over a corpus. Texts are cut at line feeds, the words of each different line are
hashed once, and their counts are multiplied by the number of times that the line occurs. Runs
that begin in one line and end in another are counted apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oenolytics.llm.common import plain_words
from oenolytics.session import saved


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, hashed into ``buckets``."""

    longest: int = 1
    buckets: int = 10_000

    def of_line(self, line: str) -> np.ndarray:
        """The bucket of every run within a line."""
        words = plain_words(line)
        runs = [words, *[map(b" ".join, zip(*[words[i:] for i in range(n)])) for n in range(2, self.longest + 1)]]
        return np.fromiter(map(crc32, chain.from_iterable(runs)), dtype=np.int64) % self.buckets

    def across_lines(self, text: str) -> np.ndarray:
        """The bucket of every run that begins in one line of a text and ends in another."""
        reach = self.longest - 1
        words, lines = [], []
        for number, line in enumerate(text.split("\n") if reach else []):
            line = plain_words(line)
            if len(line) > 2 * reach:  # such runs take no other words of a line
                line = line[:reach] + line[-reach:]
            words += line
            lines += [number] * len(line)
        runs = [b" ".join(words[i:i + n]) for n in range(2, self.longest + 1) for i in range(len(words) - n + 1) if lines[i] != lines[i + n - 1]]
        return np.fromiter(map(crc32, runs), dtype=np.int64) % self.buckets


def bucket_counts(texts: DataFrame, features: Features = Features()) -> np.ndarray:
    """How many features of all texts (column ``text``) fall into each bucket; null texts have none."""

    def summed(counted: Iterator[tuple[np.ndarray, int]]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(features.buckets, dtype=np.int64)
        for buckets, times in counted:
            np.add.at(totals, buckets, times)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used, "n": totals[used]})

    def of_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return summed((features.of_line(line), times) for batch in batches for line, times in zip(batch["line"], batch["times"]))

    def across_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return summed((features.across_lines(text), 1) for batch in batches for text in batch["text"])

    known = texts.select("text").where("text is not null")
    lines = known.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    counts = lines.mapInPandas(of_lines, "bucket long, n long")
    if features.longest > 1:
        counts = counts.unionByName(known.mapInPandas(across_lines, "bucket long, n long"))
    totals = np.zeros(features.buckets, dtype=np.int64)
    for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row per bucket at most
        totals[r["bucket"]] = r["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target to its share of the corpus, one added to every count."""
    share = (target + 1) * float(corpus.sum() + len(corpus)) / ((corpus + 1) * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def _weigh(docs: DataFrame, gains: np.ndarray, features: Features) -> DataFrame:
    """``doc_id`` with its numbers of words and features and its floored mean gain."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        lines: dict[str, tuple[int, int, int]] = {}  # each different line of the batch once

        def of_line(line: str) -> tuple[int, int, int]:
            if line not in lines:
                buckets = features.of_line(line)
                n_words = len(buckets) if features.longest == 1 else len(plain_words(line))
                lines[line] = n_words, len(buckets), int(gains[buckets].sum())
            return lines[line]

        rows = []
        for text in texts:
            found = [of_line(line) for line in text.split("\n")] if text else []
            n_words, n, gain = (sum(column) for column in zip(*found)) if found else (0, 0, 0)
            if text and features.longest > 1:
                buckets = features.across_lines(text)
                n, gain = n + len(buckets), gain + int(gains[buckets].sum())
            rows.append((n_words, n, gain // n if n else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh("text").alias("_w")).select("doc_id", "_w.*")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, features: Features = Features(), seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents, those most like the texts of ``target`` the likeliest.

    Both tables need ``text``, ``docs`` also ``doc_id``. One row per document: ``doc_id``,
    ``n_words``, ``n_features``, ``weight``, ``score`` (weight plus noise from a hash of seed and
    id) and ``rank``, its place in the draw, null if not drawn. Only documents of at least
    ``min_words`` are drawn; ties go to the smaller id.

    A null or empty text has no words and weight 0, a null id is hashed as an empty one and comes
    last, repeated rows count as separate documents, and other columns are ignored. Without any
    target text all documents still get a weight, and an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, features), bucket_counts(target, features))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = saved(_weigh(docs, gains, features).withColumn("score", F.col("weight") + noise), "importance_scores")

    # Scores are whole numbers of a few tens of thousands, so counts by score fit anywhere,
    # and a place in the draw is the number of higher scores plus the place among equal ones.
    eligible = F.col("n_words") >= min_words
    by_score = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    places = by_score.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("_ahead"), F.sum("n").over(Window.partitionBy()).alias("_all"))
    wanted = F.floor(F.col("_all") * percent / 100)
    drawn = places.where(F.col("_ahead") < wanted).select("score", "_ahead", wanted.alias("_wanted"))
    lowest = drawn.agg(F.min("score")).first()[0]
    if lowest is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    in_reach = eligible & (F.col("score") >= lowest)
    equal = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"), "n_features")
    place = F.col("_ahead") + F.row_number().over(equal)
    ranked = scored.where(in_reach).join(F.broadcast(drawn), "score").withColumn("rank", F.when(place <= F.col("_wanted"), place))
    rest = scored.where(~in_reach).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*rest.columns).unionByName(rest)
