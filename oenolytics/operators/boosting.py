"""Boosted trees fitted to several choices of training rows and depths side by side.

The fits share every pass: a task sorts its rows into the trees grown so far and returns only counts and sums
by node and possible split. So the rows are read as often as the deepest fit asks for, not once more for every fit.
Losses, steps and the choice of splits are those of MLlib's boosted trees with the settings of the jobs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS, STEP = 10, 0.1
BINS = 32  # a measurement is split at one of up to 31 values
DRAWN = 20_000  # rows of each group whose values suggest where to split
BLOCK = 32_768  # rows that are worked on at a time
TOGETHER = 12  # fits that share passes; each adds a score to every row and sums to every task


class Fit(NamedTuple):
    """The groups of rows to learn from, and the depth of each tree."""

    groups: frozenset[int]
    depth: int


class Trees(NamedTuple):
    """One row per tree. Node 1 is the root; rows above its threshold go from node n to 2n + 1, others to 2n."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, features: Column) -> Column:
        """The sum of all trees for a vector column: the predicted number, or half the log-odds of class 1."""

        @F.arrow_udf("double")
        def total(vectors: pa.Array) -> pa.Array:
            columns = np.ascontiguousarray(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).T)
            found = np.zeros(len(vectors))
            for k, (feature, threshold, value) in enumerate(zip(*self)):
                found += (STEP if k else 1.0) * value[_node(columns, feature, threshold, _depth(value))]
            return pa.array(found)

        return total(vector_to_array(features))


def _depth(values: np.ndarray) -> int:
    return len(values).bit_length() - 2


def _node(columns: np.ndarray, feature: np.ndarray, limit: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after so many levels; ``columns`` holds a row per feature."""
    rows = np.arange(columns.shape[1])
    flat, starts, node = columns.ravel(), feature * len(rows), np.ones(len(rows), np.int64)
    for _ in range(levels):
        node = 2 * node + (flat[starts[node] + rows] > limit[node])
    return node


def _thresholds(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Up to 31 values between those given that part them into equally heavy bins."""
    different, place = np.unique(values, return_inverse=True)
    between = (different[:-1] + different[1:]) / 2
    if len(between) < BINS:
        return between
    below = np.cumsum(np.bincount(place, weight))
    wanted = np.searchsorted(below, below[-1] * np.arange(1, BINS) / BINS)
    return between[np.unique(np.minimum(wanted, len(between) - 1))]


def _suggested(rows: DataFrame, fits: dict[Hashable, Fit], seed: int) -> dict[Hashable, list[np.ndarray]]:
    """For each fit the thresholds of each feature, from rows drawn among those that it learns from."""
    sizes = {r["group"]: r["count"] for r in rows.groupBy("group").count().collect()}
    drawn = rows.sampleBy("group", {g: min(1.0, DRAWN / n) for g, n in sizes.items()}, seed).select("group", "features").toArrow()
    group = drawn["group"].to_numpy()
    values = drawn["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1)
    weight = np.array([max(1.0, sizes[g] / DRAWN) for g in group.tolist()])
    found = {}
    for key, fit in fits.items():
        own = np.isin(group, list(fit.groups))
        found[key] = [_thresholds(column, weight[own]) for column in values[own].T]
    return found


def _blocks(rows: DataFrame, grid: list[np.ndarray], users: dict[int, list[Hashable]]) -> RDD:
    """Blocks of rows of one group: group, number of thresholds below each value, label, and a score for each fit that learns from it."""
    small = np.uint8 if max(map(len, grid)) < 256 else np.uint16

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[np.ndarray]] = defaultdict(list)

        def block(group: int) -> pa.RecordBatch:
            held = np.concatenate(waiting.pop(group))
            codes = np.stack([np.searchsorted(g, x).astype(small) for g, x in zip(grid, held[:, 1:].T)])
            return pa.RecordBatch.from_pydict({"group": pa.array([group], pa.int32()), "codes": [codes.tobytes()], "label": [held[:, 0].tobytes()]})

        for batch in batches:
            group = batch.column("group").to_numpy()
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1)
            held = np.column_stack([batch.column("label").to_numpy(), values])
            for g in np.unique(group).tolist():
                waiting[g].append(held[group == g])
                if sum(map(len, waiting[g])) >= BLOCK:
                    yield block(g)
        for g in list(waiting):
            yield block(g)

    def unpacked(row) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        label = np.frombuffer(row["label"])
        scores = np.zeros((len(users[row["group"]]), len(label)), np.float32)
        return row["group"], np.frombuffer(row["codes"], small).reshape(len(grid), -1), label.astype(np.float32), scores

    return rows.where(F.col("group").isin(list(users))).mapInArrow(packed, "group int, codes binary, label binary").rdd.map(unpacked)


def _target(label: np.ndarray, score: np.ndarray, first: bool, logistic: bool) -> np.ndarray:
    """What the next tree is fitted to: first the label, then the downward slope of the loss."""
    if logistic:
        label = 2 * label - 1
        return label if first else 4 * label / (1 + np.exp(2 * label * score))
    return label if first else 2 * (label - score)


def _best_splits(sums: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and limit that lower each node's squared error most, and the means of both sides.

    ``sums`` holds the count and the sum of rows up to each place, by feature and node; the last place takes
    all. A node that no split improves sends every row to the left.
    """
    (count, total), nodes = sums, np.arange(sums.shape[2])
    n, s = count[..., -1:], total[..., -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((count > 0) & (count < n), total**2 / count + (s - total) ** 2 / (n - count) - s**2 / n, 0.0)
        feature, place = np.divmod(gain.transpose(1, 0, 2).reshape(len(nodes), -1).argmax(axis=1), BINS)
        place[gain[feature, nodes, place] <= 0] = BINS - 1
        left_n, left_s = count[feature, nodes, place], total[feature, nodes, place]
        means = np.stack([left_s / left_n, (s[0, :, 0] - left_s) / (n[0, :, 0] - left_n)], axis=1)
    return feature, places[feature, place], np.where(np.isfinite(means), means, 0.0).ravel()


def boosted_trees(rows: DataFrame, fits: dict[Hashable, Fit], logistic: bool = False, seed: int = 0) -> dict[Hashable, Trees]:
    """The boosted trees of each fit, for a ``label`` that is a number or, if ``logistic``, 0 or 1.

    ``rows`` has the columns ``group`` (int), ``label`` (double) and ``features`` (vector). They are read
    three times; cache them if they are costly.
    """
    if len(fits) > TOGETHER:
        keys = list(fits)
        parts = [{key: fits[key] for key in keys[k:k + TOGETHER]} for k in range(0, len(keys), TOGETHER)]
        return {key: trees for part in parts for key, trees in boosted_trees(rows, part, logistic, seed).items()}
    rows = rows.where("group is not null").select("group", "label", vector_to_array("features").alias("features"))
    thresholds = _suggested(rows, fits, seed)
    grid = [np.unique(np.concatenate(columns)) for columns in zip(*thresholds.values())]
    width, codes = len(grid), max(map(len, grid)) + 1
    places = {key: np.full((width, BINS), codes - 1) for key in fits}  # of each fit's thresholds in the grid
    for key, columns in thresholds.items():
        for f, column in enumerate(columns):
            places[key][f, :len(column)] = np.searchsorted(grid[f], column)
    users = {g: [key for key, fit in fits.items() if g in fit.groups] for g in set().union(*(fit.groups for fit in fits.values()))}

    def sums(blocks: RDD, trees: dict, level: int, first: bool) -> dict[Hashable, np.ndarray]:
        growing = [key for key, fit in fits.items() if fit.depth > level]
        nodes = 2**level

        def of_task(held: Iterator[tuple]) -> Iterator[np.ndarray]:
            found = {key: np.zeros((2, width, nodes * codes)) for key in growing}
            for group, columns, label, scores in held:
                for key, score in zip(users[group], scores):
                    if key in found:
                        start = (_node(columns, *trees[key][:2], level) - nodes) * codes
                        target = _target(label, score, first, logistic).astype(float)
                        for f, column in enumerate(columns):
                            at = start + column
                            found[key][0, f] += np.bincount(at, minlength=nodes * codes)
                            found[key][1, f] += np.bincount(at, target, nodes * codes)
            yield np.stack([
                np.take_along_axis(x.reshape(2, width, nodes, codes).cumsum(axis=3), places[key][None, :, None], axis=3) for key, x in found.items()])

        return dict(zip(growing, blocks.mapPartitions(of_task).treeReduce(np.add)))

    def grown(trees: dict, first: bool):
        def scored(block: tuple) -> tuple:
            group, columns, label, scores = block
            added = [trees[key][2][_node(columns, *trees[key][:2], fits[key].depth)] for key in users[group]]
            return group, columns, label, (scores + (1.0 if first else STEP) * np.stack(added)).astype(np.float32)

        return scored

    found = {key: [] for key in fits}
    blocks, before = _blocks(rows, grid, users).persist(StorageLevel.MEMORY_AND_DISK), None
    try:
        for turn in range(ROUNDS):
            trees = {key: (np.zeros(2**fit.depth, int), np.zeros(2**fit.depth, int), np.zeros(2 ** (fit.depth + 1))) for key, fit in fits.items()}
            for level in range(max(fit.depth for fit in fits.values())):
                for key, part in sums(blocks, trees, level, turn == 0).items():
                    own, below = slice(2**level, 2 ** (level + 1)), slice(2 ** (level + 1), 2 ** (level + 2))
                    trees[key][0][own], trees[key][1][own], trees[key][2][below] = _best_splits(part, places[key])
                if before:
                    before.unpersist()
                    before = None
            for key, (feature, limit, value) in trees.items():
                found[key].append((feature, np.array([grid[f][k] if k < len(grid[f]) else np.inf for f, k in zip(feature, limit)]), value))
            if turn < ROUNDS - 1:
                before, blocks = blocks, blocks.map(grown(trees, turn == 0)).persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        for held in filter(None, (before, blocks)):
            held.unpersist()
    return {key: Trees(*map(np.stack, zip(*trees))) for key, trees in found.items()}
