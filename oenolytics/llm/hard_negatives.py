"""Hard negatives for contrastive training: rows of another label that are nearly as close as a positive.

Searches run over GNATs, trees of many branches. A node chooses split points far from each other
and hands every row to the nearest one. For each split point it keeps the range of distances to
every branch. A query wants the rows within a window of scores, which is a ring around it; by the
triangle inequality the ranges tell which branches can't reach into the ring. Leaves are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oenolytics.session import fresh_dir, saved

BRANCHES = 12  # of a node
LEAF = 512  # rows of a leaf at most


@dataclass
class Node:
    """Split points, the nearest and furthest distance from each (row) to each branch (column), and the branches."""

    centres: np.ndarray
    nearest: np.ndarray
    furthest: np.ndarray
    branches: list[int]


@dataclass
class Windows:
    """Queries (a row each) that want rows with a score from ``low`` to ``high``."""

    own: np.ndarray  # the query's own id, never an answer
    vectors: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray


class RowTree:
    """A GNAT over the rows of one task. Scores are inner products.

    Every vector gets one more component that makes all of them equally long, so that
    the distance to a query depends on the inner product alone.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, leaf: int = LEAF):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, vectors = ids[order], labels[order], vectors[order]
        squares = (vectors * vectors).sum(axis=1)
        self.square = squares.max(initial=0.0)
        self.points = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.leaf = leaf
        self.compared = 0  # pairs of query and row
        self.nodes: list[Node | np.ndarray] = [np.arange(len(ids))]
        at = 0
        while at < len(self.nodes):
            if len(self.nodes[at]) > leaf:
                self._split(at)
            at += 1

    def _split(self, at: int) -> None:
        """Turn a leaf into a node; rows that are all alike are cut into pieces."""
        rows = self.nodes[at]
        sample = self.points[rows[:: -(-len(rows) // (8 * BRANCHES))]]
        sample = np.vstack([sample, self.points[rows[[_distances(self.points[rows], sample[:1])[:, 0].argmax()]]]])
        chosen = [0]
        apart = _distances(sample, sample)
        while len(chosen) < BRANCHES and apart[chosen].min(axis=0).max() > 1e-6 * np.sqrt(self.square):
            chosen.append(int(apart[chosen].min(axis=0).argmax()))
        distances = _distances(self.points[rows], sample[chosen])
        owner = distances.argmin(axis=1)
        groups = [g for g in (np.flatnonzero(owner == k) for k in range(len(chosen))) if len(g)]
        if len(groups) == 1:
            groups = np.array_split(groups[0], -(-len(rows) // self.leaf))
        nearest = np.column_stack([distances[g].min(axis=0) for g in groups])
        furthest = np.column_stack([distances[g].max(axis=0) for g in groups])
        self.nodes[at] = Node(sample[chosen], nearest, furthest, list(range(len(self.nodes), len(self.nodes) + len(groups))))
        self.nodes += [rows[g] for g in groups]

    def first(self, wanted: Windows, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows in each window: number of the query, id and score; ties go to the smaller id.

        With ``same_label`` only rows with the query's label count, else only the others. A first
        walk to each query's nearest leaf finds a score to beat.
        """
        floor = wanted.low.astype(float)
        self._walk(wanted, k, same_label, floor, True)
        found = self._walk(wanted, k, same_label, floor, False)
        if not found:
            return np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0)
        query, row, score = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[best], self.ids[row[best]], score[best]

    def _walk(self, wanted: Windows, k: int, same_label: bool, floor: np.ndarray, nearest_only: bool) -> list[tuple]:
        """Candidates of all queries; raises ``floor``, the score that a query's k-th best row has at least."""
        vectors = np.column_stack([wanted.vectors, np.zeros(len(floor))])
        squares = (vectors * vectors).sum(axis=1) + self.square
        slack = 1e-6 * np.sqrt(squares)  # distances are rounded, scores aren't
        inner = np.sqrt(np.maximum(squares - 2 * wanted.high, 0)) - slack
        found = []
        none = np.zeros(len(floor))
        todo = [(0, np.arange(len(floor)), none, none + np.inf)]
        while todo:
            at, queries, least, most = todo.pop()
            outer = np.sqrt(np.maximum(squares[queries] - 2 * floor[queries], 0)) + slack[queries]
            meets = (least <= outer) & (most >= inner[queries])
            queries = queries[meets]
            if not len(queries):
                continue
            node = self.nodes[at]
            if isinstance(node, Node):
                away = _distances(vectors[queries], node.centres)
                least = np.maximum(node.nearest - away[:, :, None], away[:, :, None] - node.furthest).max(axis=1)
                most = (away[:, :, None] + node.furthest).min(axis=1)
                closest = least.argmin(axis=1)
                for k_branch, branch in enumerate(node.branches):
                    chosen = closest == k_branch if nearest_only else slice(None)
                    todo.append((branch, queries[chosen], least[chosen, k_branch], most[chosen, k_branch]))
            else:
                found += self._compare(node, wanted, queries, k, same_label, floor)
        return found

    def _compare(self, rows: np.ndarray, wanted: Windows, queries: np.ndarray, k: int, same_label: bool, floor: np.ndarray) -> list[tuple]:
        self.compared += len(rows) * len(queries)
        scores = wanted.vectors[queries] @ self.points[rows, :-1].T
        fits = (wanted.labels[queries][:, None] == self.labels[rows]) == same_label
        fits &= (self.ids[rows] != wanted.own[queries][:, None]) & (scores <= wanted.high[queries][:, None]) & (scores >= floor[queries][:, None])
        some = fits.any(axis=1)
        queries, ranked = queries[some], np.where(fits[some], -scores[some], np.inf)
        best = np.argsort(ranked, axis=1, kind="stable")[:, :k]  # rows are in order of id
        ranked = np.take_along_axis(ranked, best, axis=1)
        if ranked.shape[1] == k:
            floor[queries] = np.maximum(floor[queries], np.where(np.isfinite(ranked[:, -1]), -ranked[:, -1], -np.inf))
        query, place = np.nonzero(np.isfinite(ranked))
        return [(queries[query], rows[best[query, place]], -ranked[query, place])]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` with every component times ``scale``, rounded down, so that scores are exact.

    Rows without a label or a vector and those with a null or non-finite component are left out.
    """
    wide = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return wide.where(F.col("label").isNotNull() & finite).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(scale * x).cast("double")))


def mine(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    block_rows: int = 2048, tree_rows: int = 1 << 15,
) -> DataFrame:
    """The hardest negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Both tables have ``vec_id``, ``label`` and ``embedding``, as from :func:`whole_numbers`. An anchor's
    positives are the ``positives`` other rows of its label with the highest inner product; its negatives for one
    of them are the ``negatives`` best rows of other labels that score within ``window``, in percent of the positive's
    score. Ties go to the smaller id. Where fewer rows qualify, all are returned.

    Rows are compared with anchors of the same number of components. Rows that share an id
    are never each other's positive or negative; repeated anchors are separate ones. Extra
    columns are ignored, and empty tables give no rows.

    Anchors are broadcast ``block_rows`` at a time, and tasks search trees of ``tree_rows`` rows, so memory
    doesn't depend on the size of either table.
    """
    rows = saved(vectors.select("vec_id", "label", "embedding"), "labelled_vectors")
    everything = [F.lit(0).cast("double").alias("goal"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    asked = saved(anchors.select("vec_id", "label", "embedding", F.monotonically_increasing_id().alias("query"), *everything), "anchors")
    near = _search(rows, asked, positives, True, block_rows, tree_rows)
    pairs = near.select("query", F.col("vec_id").alias("positive_id"), F.col("score").alias("goal"))
    pairs = saved(pairs.join(asked.drop("goal", "low", "high"), "query"), "positives")
    low, high = (F.col("goal") * percent / 100 for percent in window)
    rings = saved(pairs.drop("positive_id").dropDuplicates(["query", "goal"]).withColumns({"low": low, "high": high}), "score_windows")
    hard = _search(rows, rings, negatives, False, block_rows, tree_rows).withColumnRenamed("vec_id", "negative_id")
    return pairs.select("query", "goal", "positive_id", F.col("vec_id").alias("anchor_id")).join(hard, ["query", "goal"]).select(
        "anchor_id", "positive_id", "rank", "negative_id",
        F.col("goal").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))


def _search(rows: DataFrame, asked: DataFrame, k: int, same_label: bool, block_rows: int, tree_rows: int) -> DataFrame:
    """The best ``k`` rows of each ``query`` and ``goal``: ``rank``, ``vec_id`` and ``score``. Each block's answers are saved."""
    spark = rows.sparkSession
    schema = "query long, goal double, vec_id long, score double"
    path = fresh_dir(spark, "tree_search")
    blocks = max(1, -(-asked.count() // block_rows))
    for block in range(blocks):
        queries = asked.where(F.pmod(F.xxhash64("query", "goal"), F.lit(blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast({n: (part[["query", "goal"]], _windows(part)) for n, part in _by_length(queries)})

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held: list[pd.DataFrame] = []
            for batch in batches:
                held.append(batch)
                if sum(map(len, held)) >= tree_rows:
                    yield from answers(pd.concat(held))
                    held = []
            if held:
                yield from answers(pd.concat(held))

        def answers(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
            for n, same in _by_length(part):
                if n in shared.value:
                    keys, wanted = shared.value[n]
                    tree = RowTree(same["vec_id"].to_numpy(), np.stack(list(same["embedding"])), same["label"].to_numpy())
                    query, vec_id, score = tree.first(wanted, k, same_label)
                    yield keys.iloc[query].assign(vec_id=vec_id, score=score)

        rows.mapInPandas(compare, schema).write.parquet(f"{path}/block={block}")
        shared.unpersist()
    order = Window.partitionBy("query", "goal").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(schema).parquet(*[f"{path}/block={block}" for block in range(blocks)])
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _by_length(rows: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    return iter(rows.groupby(rows["embedding"].map(len))) if len(rows) else iter(())


def _windows(queries: pd.DataFrame) -> Windows:
    return Windows(queries["vec_id"].to_numpy(), np.stack(list(queries["embedding"])), *[queries[c].to_numpy() for c in ("label", "low", "high")])
