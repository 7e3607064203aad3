"""Delimited text files with a header (the laboratories' ';'-separated CSV exports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ";", header: bool = True
) -> DataFrame:
    """Read delimited text files with a header line.

    With ``schema`` the columns are typed as declared and no inference pass
    runs; without it Spark infers types from all rows (whole-number columns
    become int), which costs an extra scan.
    """
    reader = spark.read.option("sep", sep).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write delimited text part files with a header line; fails when ``path`` exists."""
    df.write.mode("errorifexists").option("sep", sep).option("header", True).csv(path)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The columns of a frame as (position, name, type), from its schema alone."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")
