"""Reading laboratory export lines and classifying each one.

Lines arrive as rows (line_id, source_file, line_no, received_at, value), one
per line of a delivered file; they are read with an explicit schema so a
damaged file cannot change the column types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from oenolytics.functions import export as X
from oenolytics.sources.tables import table_path

LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("source_file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("received_at", TimestampNTZType()),
    StructField("value", StringType()),
])


def read_lines(spark: SparkSession, data_dir: str, name: str = "sample_lines") -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, name))


def classify(lines: DataFrame) -> DataFrame:
    """Every line with its cohort, cleaned text (``line``), ``kind`` and ``reason``.

    ``kind`` is blank, header, good or bad; ``reason`` is the first rule a bad
    line breaks (null otherwise). Lines are parsed where they are scanned.
    """
    staged = lines.select(
        "*", X.cohort_of("source_file").alias("cohort"), X.clean_line("value").alias("line")
    )
    line = F.col("line")
    # The reason is computed once and read twice (for the kind and as a column).
    with_reason = staged.select("*", X.reason_of(line).alias("_reason"))
    return with_reason.select(
        *staged.columns,
        X.kind_of(line, F.col("_reason")).alias("kind"),
        F.when(~line.rlike(X.BLANK_LINE_PATTERN) & ~line.rlike(X.HEADER_LINE_PATTERN), F.col("_reason")).alias("reason"),
    )


def rows_where(classified: DataFrame, condition: Column, cols: list[Column]) -> DataFrame:
    """One row of ``cols`` for every line meeting ``condition``, none for the others.

    Written as a generator over a one-row array rather than a filter: Catalyst
    would push a filter on the line kind towards the scan and evaluate every
    parsing rule there again, while a generator evaluates them once per line.
    """
    return classified.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def good_rows(classified: DataFrame, keep: list[str]) -> DataFrame:
    """Typed sample rows of the good lines: kept columns, 11 measurements, score."""
    return rows_where(classified, F.col("kind") == X.GOOD, [F.col(k) for k in keep] + X.typed_columns(F.col("line")))
