"""Exact profiles of a table: counts, histograms, crosstabs and summaries.

Every operator is a single aggregate, so Spark computes partial results on the
map side and shuffles one row per group and task; a hot group (one producer
holding a tenth of the rows) costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row with the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_count(df: DataFrame, col: str, name: str = "n_distinct") -> DataFrame:
    """Number of distinct values of a column, null counting as one more value."""
    has_null = F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))
    return df.agg((F.count_distinct(F.col(col)) + has_null).cast("bigint").alias(name))


def value_counts(df: DataFrame, *cols: str, name: str = "n") -> DataFrame:
    """Rows per combination of values that occurs, null being its own value."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def crosstab(df: DataFrame, row_col: str, col_expr: Column, values: list, names: list[str]) -> DataFrame:
    """Two-way frequency table with a fixed list of column values; empty cells are 0.

    One row per value of ``row_col`` that occurs (null its own row); column ``names[i]``
    counts the rows whose ``col_expr`` equals ``values[i]``. The value list is
    given up front, so no job is spent discovering the columns.
    """
    cells = [F.count_if(col_expr == F.lit(v)).alias(n) for v, n in zip(values, names)]
    return df.groupBy(row_col).agg(*cells)


def describe_column(df: DataFrame, col: str) -> DataFrame:
    """n, mean, sample stddev, min and max of one column, nulls skipped, typed."""
    c = F.col(col)
    return df.agg(
        F.count(c).alias("n"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def _long_form(df: DataFrame, entries: list[Column]) -> DataFrame:
    """Aggregate a list of structs in one pass and return one row per struct."""
    return df.agg(F.array(*entries).alias("_e")).select(F.explode("_e").alias("_e")).select("_e.*")


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """describe_column for many columns in one scan, one row per column (doubles)."""
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.col(c)).alias("n"),
            F.avg(F.col(c)).cast("double").alias("mean"),
            F.stddev_samp(F.col(c)).cast("double").alias("stddev"),
            F.min(F.col(c)).cast("double").alias("min"),
            F.max(F.col(c)).cast("double").alias("max"),
        )
        for c in cols
    ]
    return _long_form(df, entries)


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows and null values per column, one row per column, in one scan."""
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(c).isNull()).alias("n_null"),
        )
        for c in cols
    ]
    return _long_form(df, entries)


def repeated_rows(df: DataFrame, row_cols: list[str], key: str, vector_cols: list[str]) -> DataFrame:
    """Rows, distinct rows, distinct keys and distinct measurement vectors.

    Null equals null in every comparison: a struct with null fields is itself
    not null, so ``count(DISTINCT struct(...))`` counts each distinct vector once.
    Full rows are shuffled once; the other counts read the distinct rows.
    """
    return df.groupBy(*row_cols).agg(F.count(F.lit(1)).alias("_copies")).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct(F.col(key)).alias("n_sample_ids"),
        F.count_distinct(F.struct(*vector_cols)).alias("n_distinct_vectors"),
    )


def quality_summary_by(df: DataFrame, keys: list[str], score: str, time_col: str, threshold: float = 7) -> DataFrame:
    """Volume and score summary per key: rows, scored rows, mean score, share >= threshold, time span."""
    s = F.col(score)
    n_scored = F.count(s)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        n_scored.alias("n_scored"),
        F.avg(s).cast("double").alias("mean_quality"),
        F.try_divide(F.count_if(s >= F.lit(threshold)), n_scored).cast("double").alias("tasty_share"),
        F.min(time_col).alias("first_measured"),
        F.max(time_col).alias("last_measured"),
    )
