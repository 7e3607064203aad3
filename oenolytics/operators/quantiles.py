"""Exact order statistics of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(rows: DataFrame, group: str, value: str, ranks: dict[str, tuple[int, int]], accuracy: int = 10_000) -> dict[str, float]:
    """The k-th smallest value (from 1) of each group, without sorting whole groups.

    ``ranks`` gives k and the number of values of each group, of which there are a few. Approximate
    quantiles on both sides of k bound the value; the values below are counted, and only
    those between, a few in ``accuracy``, are put in order.
    """
    if not ranks:
        return {}
    quantiles = [
        F.percentile_approx(F.when(F.col(group) == g, F.col(value)), [max(k / n - 2 / accuracy, 0.0), min(k / n + 2 / accuracy, 1.0)], accuracy)
        for g, (k, n) in ranks.items()
    ]
    bounds = rows.agg(*[q.alias(f"q{i}") for i, q in enumerate(quantiles)]).first()
    found = rows.sparkSession.createDataFrame(
        [(g, float(low), float(high), k) for (g, (k, _)), (low, high) in zip(ranks.items(), bounds)], "_group string, _low double, _high double, _k long")
    placed = rows.where(F.col(value).isNotNull()).join(F.broadcast(found), F.col(group) == F.col("_group"))
    below = placed.where(F.col(value) < F.col("_low")).groupBy("_group").agg(F.count("*").alias("_below"))
    order = Window.partitionBy("_group").orderBy(value)
    between = placed.where(F.col(value).between(F.col("_low"), F.col("_high"))).select("_group", "_k", value, F.row_number().over(order).alias("_place"))
    kth = between.join(F.broadcast(below), "_group", "left").where(F.col("_place") + F.coalesce("_below", F.lit(0)) == F.col("_k"))
    return {r["_group"]: r[value] for r in kth.collect()}
