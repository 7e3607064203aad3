"""Removing passages that repeat anywhere in a corpus, by suffix sorting.

Every string of ``length`` bytes is filed under the smallest hash within it, so equal
strings meet wherever they stand. Stretches whose strings share that hash form a segment.
Segments whose hash occurs once hold nothing repeated; the others are dealt to shards by
hash, each different one once, and suffix sorting finds the strings that repeat. A hash
whose different segments are too many for one task, as a passage known to millions of
documents makes, has its strings counted one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oenolytics.llm.common import saved_by_key, set_aside, without
from oenolytics.llm.suffix_order import suffix_order
from oenolytics.session import saved

GRAM = 32  # bytes of a hash
SPLIT = 4096  # strings in a segment at most
SEGMENT = ("_row", "start", "n", "anchor", "checksum", "times")
_PLACE = np.uint64(2**21 - 1)
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93)]


def segments(data: bytes, length: int) -> np.ndarray:
    """Start, number of strings, shared hash, and times that it occurs (1 or more: 2) of each segment of a text.

    The strings that begin in a segment reach ``length`` - 1 bytes beyond its last start.
    """
    if len(data) < length:
        return np.zeros((4, 0), dtype=np.int64)
    hashes = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + _FACTORS[4]
    for step, factor in zip((1, 2, 4, 8, 16), _FACTORS):  # each round doubles the bytes that a hash covers
        hashes = hashes[:-step] * factor + hashes[step:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _FACTORS[1]
    hashes = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE)  # tells occurrences apart
    window, covered = length - GRAM + 1, 1
    while 2 * covered <= window:
        hashes = np.minimum(hashes[:-covered], hashes[covered:])
        covered *= 2
    if covered < window:
        hashes = np.minimum(hashes[:covered - window], hashes[window - covered:])
    occurrence = np.concatenate([[0], np.cumsum(hashes[1:] != hashes[:-1])])
    hashes >>= np.uint64(21)
    starts = np.concatenate([[0], np.flatnonzero(hashes[1:] != hashes[:-1]) + 1])
    counts = np.diff(np.append(starts, len(hashes)))
    if counts.max() > SPLIT:
        pieces = -(-counts // SPLIT)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + within * SPLIT
        counts = np.minimum(np.repeat(counts, pieces) - within * SPLIT, SPLIT)
    several = occurrence[starts + counts - 1] > occurrence[starts]
    return np.stack([starts, counts, hashes[starts].astype(np.int64), 1 + several])


def repeated_strings(parts: list[bytes], copies: list[int], length: int) -> list[list[tuple[int, int]]]:
    """For each different part the ranges of starts whose string of ``length`` bytes is there again.

    A part that stands for several ``copies`` repeats as a whole.
    """
    text = np.frombuffer(b"".join(parts), dtype=np.uint8)
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    starts_here = np.zeros(len(text), dtype=bool)
    repeated = np.zeros(len(text) + 1, dtype=bool)
    for end, size, n in zip(ends.tolist(), sizes.tolist(), copies):
        starts_here[end - size:end - length + 1] = True
        repeated[end - size:end - length + 1] = n > 1
    order, shared = suffix_order(text, length)
    at = np.flatnonzero(starts_here[order])
    if len(at) > 1:
        # Two strings are equal if all suffixes from one to the other share their length.
        equal = np.minimum.reduceat(shared[:at[-1] + 1], at[:-1] + 1) >= length
        repeated[order[at[:-1]][equal]] = True
        repeated[order[at[1:]][equal]] = True
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0))
    found: list[list[tuple[int, int]]] = [[] for _ in parts]
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
        part = int(np.searchsorted(ends, low, "right"))
        found[part].append((low - int(ends[part] - sizes[part]), high - int(ends[part] - sizes[part])))
    return found


def _file_segments(rows: DataFrame, length: int) -> DataFrame:
    """One row per segment: where it is (``_row``, ``start``, ``n``), its hash (``anchor``), a checksum of its bytes, and ``times``."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, waiting = [], 0
            for row, text in zip(batch["_row"], batch["text"]):
                data = (text or "").encode("utf-8", "replace")
                starts, counts, anchors, times = segments(data, length)
                if len(starts):
                    sums = [xxhash.xxh3_64_intdigest(data[s:s + n + length - 1]) for s, n in zip(starts.tolist(), counts.tolist())]
                    out.append((np.full(len(starts), row), starts, counts, anchors, np.array(sums, dtype=np.uint64).view(np.int64), times))
                    waiting += len(starts)
                if waiting > 200_000:
                    yield _columns(out)
                    out, waiting = [], 0
            if out:
                yield _columns(out)

    return rows.select("_row", "text").mapInPandas(file, f"{', '.join(f'{c} long' for c in SEGMENT)}")


def _columns(parts: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(SEGMENT, map(np.concatenate, zip(*parts)))))


def _segment_texts(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of one copy of each wanted segment."""
    fields = ["start", "n", "anchor", "checksum", "copies"]
    per_row = wanted.groupBy("_row").agg(F.flatten(F.collect_list(F.array(*fields))).alias("wanted"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, held = [], 0
            for text, parts in zip(batch["text"], batch["wanted"]):
                data = text.encode("utf-8", "replace")
                for start, n, anchor, checksum, copies in parts.reshape(-1, len(fields)).tolist():
                    out.append((anchor, checksum, copies, data[start:start + n + length - 1]))
                    held += n + length
                if held > 1 << 22:
                    yield pd.DataFrame(out, columns=["anchor", "checksum", "copies", "bytes"])
                    out, held = [], 0
            if out:
                yield pd.DataFrame(out, columns=["anchor", "checksum", "copies", "bytes"])

    return rows.select("_row", "text").join(per_row.hint("shuffle_hash"), "_row").select("text", "wanted").mapInPandas(
        cut, "anchor long, checksum long, copies long, bytes binary")


def _search_shards(parts: DataFrame, shards: int, length: int, load: int = 1 << 20) -> DataFrame:
    """Ranges ``low`` to ``high`` of repeated strings in each segment (``anchor``, ``checksum``).

    A task sorts its shard in loads of at most ``load`` bytes, cut between hashes; only
    segments that share a hash are sorted together whatever their size.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []  # whole groups of equal hash
        group: list[tuple] = []
        size = group_size = 0
        for batch in batches:
            for row in batch[["anchor", "checksum", "copies", "bytes"]].itertuples(index=False):
                if group and row[0] != group[-1][0]:
                    held, size, group, group_size = held + group, size + group_size, [], 0
                group.append(tuple(row))
                group_size += len(row[3])
                if held and size + group_size > load:
                    yield found(held)
                    held, size = [], 0
        if held or group:
            yield found(held + group)

    def found(held: list[tuple]) -> pd.DataFrame:
        ranges = repeated_strings([h[3] for h in held], [h[2] for h in held], length)
        rows = [(h[0], h[1], low, high) for h, found in zip(held, ranges) for low, high in found]
        return pd.DataFrame(rows, columns=["anchor", "checksum", "low", "high"])

    dealt = parts.repartition(shards, "anchor").sortWithinPartitions("anchor")
    return dealt.mapInPandas(search, "anchor long, checksum long, low int, high int")


def _count_strings(parts: DataFrame, length: int) -> DataFrame:
    """The same ranges as :func:`_search_shards`, from counts of all strings by a digest of 128 bits.

    This takes many times the room of the segments, but no task holds more than a few of them.
    A row of equal characters in a common passage makes one string very frequent. The repeated
    strings are saved before the join, so that Spark can broadcast them or split what one string fills.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, checksum, copies, data in batch[["anchor", "checksum", "copies", "bytes"]].itertuples(index=False):
                digests = [xxhash.xxh3_128_digest(data[at:at + length]) for at in range(len(data) - length + 1)]
                yield pd.DataFrame({"anchor": anchor, "checksum": checksum, "at": np.arange(len(digests)), "copies": copies, "digest": digests})

    strings = saved(parts.mapInPandas(digest, "anchor long, checksum long, at int, copies long, digest binary"), "counted_strings")
    again = saved(strings.groupBy("digest").agg(F.sum("copies").alias("all")).where("all > 1").select("digest"), "repeated_strings")
    segment = Window.partitionBy("anchor", "checksum").orderBy("at")
    run = (F.col("at") - F.row_number().over(segment)).alias("run")
    ranges = strings.join(again, "digest").select("anchor", "checksum", "at", run).groupBy("anchor", "checksum", "run")
    return ranges.agg(F.min("at").alias("low"), (F.max("at") + 1).alias("high")).drop("run")


def mark_repeats(docs: DataFrame, length: int = 400, shard_bytes: int = 1 << 25, crowd_bytes: int = 1 << 21) -> DataFrame:
    """Documents with the column ``repeats``: start and end bytes, in turn, of all repeated passages of ``text``.

    A byte counts if a string of ``length`` bytes that covers it also starts anywhere else in
    the corpus, the same document included. Texts are taken as UTF-8; a null text is empty.
    Repeated rows repeat each other. Other columns pass through; one named ``repeats`` is replaced.

    Tasks sort about ``shard_bytes`` each. Segments that share a hash are sorted together up to
    ``crowd_bytes``; beyond that their strings are counted, with the same result.
    """
    if length <= GRAM:
        raise ValueError(f"length must exceed {GRAM} bytes")
    docs, restored = set_aside(without(docs, "repeats"), "text")
    rows = saved_by_key(docs.withColumn("_row", F.monotonically_increasing_id()), "_row", "numbered_documents")
    filed = saved(_file_segments(rows, length), "segments")
    kinds = filed.groupBy("anchor", "checksum").agg(
        F.count("*").alias("copies"), F.sum("times").alias("times"), F.min(F.struct("_row", "start", "n")).alias("first"))
    kinds = saved(kinds, "segment_kinds")
    size = F.sum(F.col("first.n") + length)
    shared = kinds.groupBy("anchor").agg(F.sum("times").alias("all"), (size > crowd_bytes).alias("crowded")).where("all > 1").drop("all")
    wanted = saved(kinds.join(shared, "anchor").select("anchor", "checksum", "copies", "crowded", "first.*"), "shared_segments")
    total, crowds = wanted.agg(F.sum(F.col("n") + length), F.max("crowded")).first()
    ranges = _search_shards(_segment_texts(rows, wanted.where("not crowded"), length), 1 + (total or 0) // shard_bytes, length)
    if crowds:
        ranges = ranges.unionByName(_count_strings(_segment_texts(rows, wanted.where("crowded"), length), length))
    ranges = saved(ranges, "repeated_ranges")

    spans = filed.join(ranges, ["anchor", "checksum"]).select(
        "_row", (F.col("start") + F.col("low")).alias("from"), (F.col("start") + F.col("high") + length - 1).alias("to"))
    per_row = spans.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("repeats"))
    flat = F.flatten(F.transform("repeats", lambda s: F.array(s["from"], s["to"])))
    marked = rows.join(per_row.select("_row", flat.alias("repeats")).hint("shuffle_hash"), "_row", "left")
    return restored(marked, "repeats")


def _runs(repeats: np.ndarray | None) -> list[tuple[int, int]]:
    """Overlapping and touching passages joined."""
    runs: list[tuple[int, int]] = []
    if repeats is not None:
        for low, high in np.asarray(repeats).reshape(-1, 2).tolist():
            if runs and low <= runs[-1][1]:
                runs[-1] = (runs[-1][0], max(high, runs[-1][1]))
            else:
                runs.append((low, high))
    return runs


def _kept(data: bytes, runs: list[tuple[int, int]]) -> list[bytes]:
    cuts = [0, *[edge for run in runs for edge in run], len(data)]
    return [data[a:b] for a, b in zip(cuts[::2], cuts[1::2])]


def removal_digests(marked: DataFrame) -> DataFrame:
    """What removing the repeats leaves: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeats in batches:
            out = []
            for text, marks in zip(texts, repeats):
                data, runs = (text or "").encode("utf-8", "replace"), _runs(marks)
                out.append((len(data), sum(b - a for a, b in runs), len(runs), hashlib.sha256(b"".join(_kept(data, runs))).hexdigest()))
            yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return marked.select("doc_id", digest("text", "repeats").alias("_d")).select("doc_id", "_d.*")


def remove_repeats(marked: DataFrame) -> DataFrame:
    """Documents whose ``text`` has lost its repeats; a character goes with any of its bytes.

    Documents that consist of repeats alone are dropped; a null text stays null.
    """

    @F.pandas_udf("string")
    def rest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, repeats in batches:
            yield pd.Series([
                text if marks is None or text is None
                else "".join(part.decode("utf-8", "ignore") for part in _kept(text.encode("utf-8", "replace"), _runs(marks)))
                for text, marks in zip(texts, repeats)
            ], dtype=object)

    cut = marked.withColumn("text", rest.asNondeterministic()("text", "repeats"))  # else the filter would cut texts again
    return cut.where("repeats is null or length(text) > 0").drop("repeats")
