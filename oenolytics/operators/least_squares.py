"""Least squares from sums of products: the rows are read once, whatever is fitted on them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overall_means(rows: DataFrame, columns: list[str]) -> dict[str, float]:
    """Mean of each column, 0 where it has no value."""
    return rows.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in columns]).first().asDict()


def product_sums(rows: DataFrame, by: dict[str, str], columns: list[str]) -> dict[tuple, np.ndarray]:
    """Sums of products of all pairs of columns (the first is 1) in each group that has rows.

    ``by`` names the grouping columns with their types. Tasks return one matrix per group;
    only their sums reach the driver. Columns that hardly vary should be centred before.
    """
    keys = list(by)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for group, part in batch.groupby(keys):
                values = np.column_stack([np.ones(len(part)), part[columns].to_numpy("float64")])
                sums[group] = sums.get(group, 0) + values.T @ values
        for group, products in sums.items():
            yield pd.DataFrame({**dict(zip(keys, group)), "place": range(products.size), "value": products.ravel()})

    schema = ", ".join(f"{name} {kind}" for name, kind in {**by, "place": "int", "value": "double"}.items())
    parts = rows.select(*keys, *columns).mapInPandas(multiply, schema)
    size = len(columns) + 1
    found: dict[tuple, np.ndarray] = {}
    for *group, place, value in parts.groupBy(*keys, "place").agg(F.sum("value")).collect():
        found.setdefault(tuple(group), np.zeros((size, size))).flat[place] = value
    return found


def whitening(scatter: np.ndarray) -> np.ndarray:
    """A matrix W with W'W the inverse of ``scatter``, one row per direction in which the data vary.

    Directions without spread, such as a constant column or one that repeats others, are left out.
    """
    scale = np.sqrt(np.diag(scatter))
    scale = np.where(scale > 0, scale, 1.0)
    spread, directions = np.linalg.eigh(scatter / np.outer(scale, scale))
    varies = spread > 1e-11 * max(len(scatter), 1)
    return (directions[:, varies] / np.sqrt(spread[varies])).T / scale
