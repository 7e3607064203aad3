"""Nearest neighbours by inner product, with randomly rotated one-bit codes.

Each vector is rotated at random and kept as the signs of its components, packed into
bits, with two scalars: its length and how well the signs follow it. From these the inner
product with any query is estimated, with a bound on the error. Only vectors whose bound
reaches a query's best ones are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oenolytics.session import saved

FOUND = "query_id long, vec_id long, score double"


def rotation(dimensions: int, seed: int = 29) -> np.ndarray:
    """A random rotation, the same for every run."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, rotate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and the cosines between the vectors and their signs."""
    turned = vectors @ rotate
    lengths = np.linalg.norm(turned, axis=1)
    cosines = np.abs(turned).sum(axis=1) / (lengths * np.sqrt(turned.shape[1]))
    return np.packbits(turned > 0, axis=1), lengths, cosines


def estimate(codes: np.ndarray, lengths: np.ndarray, cosines: np.ndarray, queries: np.ndarray, sureness: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of rotated queries (rows) with coded vectors, and their error bounds."""
    d = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
    scale = lengths / (cosines * np.sqrt(d))
    products = (queries.astype(np.float32) @ signs.T) * scale.astype(np.float32)
    spread = lengths * np.sqrt(np.maximum(1 - cosines**2, 0)) / cosines * (sureness / np.sqrt(max(1, d - 1)))
    return products, np.linalg.norm(queries, axis=1)[:, None].astype(np.float32) * spread.astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that can be compared.

    Null, empty and zero vectors, those with a null or non-finite component, and rows
    without an id take no part.
    """
    wide = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return wide.where(finite & F.exists("embedding", lambda x: x != 0))


def index(vectors: DataFrame, seed: int = 29) -> DataFrame:
    """Every usable vector with its code: ``vec_id``, ``embedding``, ``code``, ``length``, ``cosine``."""

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimensions, rows in batch.groupby(batch["embedding"].map(len)):
                bits, lengths, cosines = encode(np.stack(list(rows["embedding"])), rotation(dimensions, seed))
                yield pd.DataFrame({
                    "vec_id": rows["vec_id"], "embedding": rows["embedding"], "code": [b.tobytes() for b in bits], "length": lengths, "cosine": cosines})

    return usable(vectors).mapInPandas(code, "vec_id long, embedding array<double>, code binary, length double, cosine double")


def search(
    coded: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 4096, sureness: float = 4.0, seed: int = 29
) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``coded`` comes from :func:`index`; ``queries`` has ``vec_id`` and ``embedding``. A query's own
    row is no candidate, and vectors of another length than the query's aren't either. Scores
    are inner products in double precision; ties go to the smaller ``vec_id``. With fewer than
    ``k`` candidates all are returned.

    Queries are broadcast in blocks of about ``block_rows``. Within a block every task keeps the
    candidates that an error of ``sureness`` standard deviations could lift into the best ``k``.
    """
    asked = saved(usable(queries), "ann_queries")
    blocks = max(1, -(-asked.count() // block_rows))
    found = [
        _search_block(coded, asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b), k, sureness, seed) for b in range(blocks)
    ]
    nearest = found[0]
    for more in found[1:]:
        nearest = nearest.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return nearest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(coded: DataFrame, queries: DataFrame, k: int, sureness: float, seed: int) -> DataFrame:
    asked = queries.toPandas()
    by_length = {
        n: (rows["vec_id"].to_numpy(), np.stack(list(rows["embedding"]))) for n, rows in asked.groupby(asked["embedding"].map(len))
    }
    shared = coded.sparkSession.sparkContext.broadcast(by_length)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by query: scores and ids, best first
        for batch in batches:
            for n, rows in batch.groupby(batch["embedding"].map(len)):
                ids, asked = shared.value.get(n, ((), None))
                if not len(ids):
                    continue
                vec_ids, vectors = rows["vec_id"].to_numpy(), np.stack(list(rows["embedding"]))
                codes = np.frombuffer(b"".join(rows["code"]), dtype=np.uint8).reshape(len(rows), -1)
                turned = asked @ rotation(n, seed)
                for start in range(0, len(ids), 256):
                    guess, error = estimate(codes, rows["length"].to_numpy(), rows["cosine"].to_numpy(), turned[start:start + 256], sureness)
                    for query_id, query, middle, around in zip(ids[start:start + 256], asked[start:start + 256], guess, error):
                        _merge(best, query_id, query, vec_ids, vectors, middle, around, k)
        for query_id, (scores, near) in best.items():
            yield pd.DataFrame({"query_id": query_id, "vec_id": near, "score": scores})

    return coded.mapInPandas(compare, FOUND)


def _merge(best: dict, query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, middle: np.ndarray, around: np.ndarray, k: int) -> None:
    """Compare exactly the vectors that may be among the query's best ``k``, and keep those that are."""
    scores, near = best.get(query_id, (np.zeros(0), np.zeros(0, dtype=np.int64)))
    low = middle - around
    floor = np.partition(low, -k - 1)[-k - 1] if len(low) > k else -np.inf  # one more, as the query itself may be there
    if len(scores) == k:
        floor = max(floor, scores[-1])
    chosen = np.flatnonzero((middle + around >= floor) & (ids != query_id))
    exact = (vectors[chosen] * query).sum(axis=1)
    scores, near = np.concatenate([scores, exact]), np.concatenate([near, ids[chosen]])
    order = np.lexsort((near, -scores))[:k]
    best[query_id] = scores[order], near[order]
