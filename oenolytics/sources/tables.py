"""Reading the sample tables and stacking cohorts.

Every table is a Parquet file ``<data_dir>/<name>.parquet``. Reads are lazy, so
Catalyst pushes projections and filters of later steps into the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from oenolytics.columns import COHORT_TABLES, MEASUREMENTS, QUALITY, RED, WHITE

# Declared schema of a cohort table, used where a reader must not infer it (streams).
SAMPLE_SCHEMA = StructType([
    StructField("sample_id", LongType()),
    StructField("producer_id", LongType()),
    StructField("lab_code", StringType()),
    StructField("vintage", IntegerType()),
    StructField("measured_at", TimestampNTZType()),
    StructField("received_at", TimestampNTZType()),
    *(StructField(m, DoubleType()) for m in MEASUREMENTS),
    StructField(QUALITY, IntegerType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_cohort(spark: SparkSession, data_dir: str, cohort: str) -> DataFrame:
    """The sample table of one cohort ('red' or 'white')."""
    return read_table(spark, data_dir, COHORT_TABLES[cohort])


def read_cohorts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Both cohort tables, keyed by cohort tag, red first."""
    return {RED: read_cohort(spark, data_dir, RED), WHITE: read_cohort(spark, data_dir, WHITE)}


def tag_cohort(df: DataFrame, tag: str, column: str = "cohort") -> DataFrame:
    """Add (or replace) a constant column naming the cohort of every row."""
    return df.withColumn(column, F.lit(tag))


def union_cohorts(*tables: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping every row (bag union, no dedup)."""
    return reduce(lambda a, b: a.unionByName(b), tables)


def stack_cohorts(tables: dict[str, DataFrame], column: str = "cohort") -> DataFrame:
    """Stack cohort tables by column name with a column naming each row's cohort."""
    return union_cohorts(*(tag_cohort(df, tag, column) for tag, df in tables.items()))


def by_cohort(tables: dict[str, DataFrame], build, column: str = "cohort") -> DataFrame:
    """Run ``build`` on each cohort's table and stack the results under a cohort column.

    ``build`` is usually a global aggregate, which returns a row even for an
    empty table, so every cohort appears in the result.
    """
    parts = [build(df).select(F.lit(tag).alias(column), "*") for tag, df in tables.items()]
    return union_cohorts(*parts)
