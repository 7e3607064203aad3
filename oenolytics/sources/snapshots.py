"""Versioned tables: each merge adds its own rows as a version of the table.

A table is a folder of versions ``v=<n>``; a version counts once Spark's
writer has committed it (its ``_SUCCESS`` marker exists), so a run stopped
half-way leaves nothing a reader would see, and rerunning it rewrites the
same version. Readers take the rows of all versions that count and resolve
which row of a key counts, so a merge costs as much as its batch, not as the
whole table.

A table that grows by many small batches is written with folding: every second
version also takes in the rows of the one before, every fourth those of the
three before, and so on. A table of a thousand batches is then read from ten
versions at most, while each row is rewritten ten times at most. Versions that
were taken in stay in place, so a stopped batch can always be repeated; they no
longer count and may be deleted while no stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from oenolytics.session import list_dirs, path_exists

VERSION = "v"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION}={version:012d}"


def span(version: int) -> int:
    """How many versions, itself included, a folded version holds the rows of."""
    return (version + 1) & -(version + 1)


def committed_versions(spark: SparkSession, root: str, folded: bool = True, below: int | None = None) -> list[int]:
    """Versions that count, oldest first: all committed ones, without those taken in by later ones if ``folded``."""
    numbers = [int(name.partition("=")[2]) for name in list_dirs(spark, root) if name.startswith(f"{VERSION}=")]
    found: list[int] = []
    for v in reversed(numbers):
        taken_in = folded and found and v > found[-1] - span(found[-1])
        if not taken_in and (below is None or v < below) and path_exists(spark, f"{version_path(root, v)}/_SUCCESS"):
            found.append(v)
    return found[::-1]


def next_version(spark: SparkSession, root: str) -> int:
    return max(committed_versions(spark, root), default=-1) + 1


def with_earlier(df: DataFrame, root: str, version: int, committed: list[int] | None = None) -> DataFrame:
    """Rows of a new version and of those that it takes in, each with its version in ``v``.

    ``committed`` are the versions before it that count, if another table marks them.
    """
    spark = df.sparkSession
    if committed is None:
        committed = committed_versions(spark, root, below=version)
    earlier = read_versions(spark, root, df.schema, [v for v in committed if v > version - span(version)])
    return df.withColumn(VERSION, F.lit(version).cast("bigint")).unionByName(earlier)


def read_versions(spark: SparkSession, root: str, schema: StructType, versions: list[int] | None = None) -> DataFrame:
    """Rows of the given versions (default: all committed ones), with the version of each row in ``v``."""
    numbered = StructType([*schema, StructField(VERSION, LongType())])
    if versions is None:
        versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], numbered)
    paths = [version_path(root, v) for v in versions]
    return spark.read.schema(numbered).option("basePath", root).parquet(*paths)


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] = ()) -> None:
    """Write (or rewrite, after a stop) one complete version of a table."""
    df.write.mode("overwrite").parquet(version_path(root, version), partitionBy=list(partition_by) or None)
