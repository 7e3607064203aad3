"""Pearson correlations over pairwise-complete rows, all in one aggregate.

A row with a null or NaN on either side is dropped from that pair only (never read as
0). A constant side or fewer than two pairs gives null instead of an error:
the co-moments come from the ``regr_*`` aggregates and the ratio from
``try_divide``. One scan covers every pair, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def known(name: str) -> Column:
    """The column as a double, null where it is not a number."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def pearson(a: str, b: str) -> Column:
    """Aggregate expression: Pearson r of two columns, clamped to [-1, 1]."""
    x, y = known(a), known(b)
    if a == b:
        return F.when(F.regr_sxx(y, x) > 0, F.lit(1.0)).cast("double")
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pair_count(a: str, b: str) -> Column:
    """Aggregate expression: rows where both columns hold a number."""
    return F.regr_count(known(b), known(a))


def target_correlations(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Correlation of each column with a target: column_name, n_pairs, corr."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), pair_count(c, target).alias("n_pairs"), pearson(c, target).alias("corr"))
        for c in cols
    ]
    return df.agg(F.array(*entries).alias("_e")).select(F.explode("_e").alias("_e")).select("_e.*")


def _partial_moments(cols: list[str], shifts: dict):
    """Per-partition moment matrices of centred columns per group, in long form."""
    k = len(cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {}
        for pdf in batches:
            for g, part in pdf.groupby("_g", sort=False, dropna=False):
                x = part[cols].to_numpy(dtype="float64", na_value=np.nan) - np.asarray(shifts[g])
                present = ~np.isnan(x)
                m = present.astype("float64")
                x0 = np.where(present, x, 0.0)
                parts = [m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0]
                lo = np.full((k, k), np.inf)
                hi = np.full((k, k), -np.inf)
                for b in range(k):
                    both = present & present[:, [b]]
                    lo[:, b] = np.where(both, x, np.inf).min(axis=0, initial=np.inf)
                    hi[:, b] = np.where(both, x, -np.inf).max(axis=0, initial=-np.inf)
                if g in acc:
                    prev = acc[g]
                    acc[g] = [prev[i] + parts[i] for i in range(4)] + [np.minimum(prev[4], lo), np.maximum(prev[5], hi)]
                else:
                    acc[g] = parts + [lo, hi]
        a_idx, b_idx = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        a_idx, b_idx = a_idx.ravel(), b_idx.ravel()
        for g, (n, sx, sxx, sxy, lo, hi) in acc.items():
            yield pd.DataFrame({
                "_g": g, "a": a_idx.astype("int32"), "b": b_idx.astype("int32"),
                "n": n.ravel().astype("int64"),
                "sx": sx.ravel(), "sy": sx.T.ravel(), "sxx": sxx.ravel(), "syy": sxx.T.ravel(), "sxy": sxy.ravel(),
                "min_x": lo.ravel(), "max_x": hi.ravel(), "min_y": lo.T.ravel(), "max_y": hi.T.ravel(),
            })

    return run


def correlation_matrix(df: DataFrame, cols: list[str], by: str | None = None, groups: list[str] | None = None) -> DataFrame:
    """Every ordered pair of columns: [by,] col_a, col_b, n_pairs, corr.

    A first aggregate finds each column's mean (per group of ``by``); each
    task then builds the k×k moment matrices of its rows, centred on those
    means (pairwise counts, sums, squares, cross products, and the range of
    each side), as one dense product per Arrow batch and group. Spark adds
    the partial matrices per group and pair. Centring keeps the sums exact
    enough for columns whose spread is tiny next to their mean (density); a
    side whose range is a single value is constant and gives null. Each entry
    is computed once for both orders, so corr(a, b) equals corr(b, a) and the
    diagonal is exactly 1.0 (or null). Every pair of every group in ``groups``
    is listed, even for a group without rows.
    """
    key = F.col(by).cast("string") if by else F.lit("")
    means = df.groupBy(key.alias("_g")).agg(*[F.avg(known(c)).alias(c) for c in cols]).collect()
    shifts = {r["_g"]: [float(r[c]) if r[c] is not None else 0.0 for c in cols] for r in means}
    names = list(groups) if groups is not None else ([""] if not by else sorted(shifts))
    schema = ("_g string, a int, b int, n bigint, sx double, sy double, sxx double, syy double, sxy double, "
              "min_x double, max_x double, min_y double, max_y double")
    rows = df.select(key.alias("_g"), *[known(c).alias(c) for c in cols])
    parts = rows.mapInPandas(_partial_moments(cols, shifts), schema)
    # Every pair of every group is listed once with empty moments, so a group without rows still reports all pairs.
    k = len(cols)
    empty = df.sparkSession.createDataFrame(
        [(g, a, b, 0, 0.0, 0.0, 0.0, 0.0, 0.0, float("inf"), float("-inf"), float("inf"), float("-inf"))
         for g in names for a in range(k) for b in range(k)], schema)
    total = parts.unionByName(empty).groupBy("_g", "a", "b").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in ("sx", "sy", "sxx", "syy", "sxy")],
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"),
    )
    n = F.col("n").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    varies = (F.col("n") >= 2) & (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    r = F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0))
    # The upper triangle is computed once and read out in both orders.
    upper = F.least("a", "b") == F.col("a")
    labels = F.array(*[F.lit(c) for c in cols])
    corr = F.when(varies, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(r))
    tri = total.filter(upper).select("_g", "a", "b", "n", corr.alias("corr"))
    both = tri.unionByName(
        tri.filter(F.col("a") != F.col("b")).select("_g", F.col("b").alias("a"), F.col("a").alias("b"), "n", "corr")
    )
    out = [F.col("_g").alias(by)] if by else []
    return both.select(
        *out, F.element_at(labels, F.col("a") + 1).alias("col_a"), F.element_at(labels, F.col("b") + 1).alias("col_b"),
        F.col("n").alias("n_pairs"), "corr",
    )
