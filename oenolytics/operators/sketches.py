"""Approximate aggregates with stated error bounds, all mergeable across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.25, 0.5, 0.75, 0.99]


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each column in one scan: column_name, n, p25, p50, p75, p99.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per partition and
    merges them; each returned value is a column value whose rank is within
    n / accuracy of the exact rank. ``n`` is exact.
    """
    names = [f"p{int(round(p * 100))}" for p in probs]
    entries = []
    for c in cols:
        q = F.percentile_approx(F.col(c).cast("double"), probs, accuracy)
        entries.append(F.struct(F.lit(c).alias("column_name"), F.count(F.col(c)).alias("n"), q.alias("q")))
    flat = df.agg(F.array(*entries).alias("_e")).select(F.explode("_e").alias("_e")).select("_e.*")
    return flat.select("column_name", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01, name: str = "n_distinct") -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values of a column.

    The estimate does not depend on how often a value repeats; with ``rsd``
    0.01 the relative standard deviation is 1%.
    """
    return df.agg(F.approx_count_distinct(F.col(col), rsd).alias(name))
