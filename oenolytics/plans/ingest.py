"""Ingest of laboratory export files: parse, quarantine, infer types, report, merge.

Deliveries are the lines sharing ``source_file`` and ``received_at``. Files
are sometimes delivered twice under the same path; only the earliest delivery
of a path counts, and merges keyed by (source_file, line_no) make reruns and
repeated batches add nothing twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from oenolytics.columns import EXPORT_HEADER, MEASUREMENTS, QUALITY
from oenolytics.functions import export as X
from oenolytics.session import fresh_dir
from oenolytics.sources import snapshots
from oenolytics.sources.export_lines import classify, good_rows, read_lines, rows_where

SAMPLE_FIELDS = [*(StructField(m, DoubleType()) for m in MEASUREMENTS), StructField(QUALITY, IntegerType())]

# Stored sample rows keep the delivery time, so a later merge can tell which delivery counts.
STORED_SCHEMA = StructType([
    StructField("source_file", StringType()), StructField("line_no", IntegerType()),
    StructField("received_at", TimestampNTZType()), *SAMPLE_FIELDS, StructField("cohort", StringType()),
])
QUARANTINE_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("source_file", StringType()), StructField("line_no", IntegerType()),
    StructField("received_at", TimestampNTZType()), StructField("value", StringType()), StructField("reason", StringType()),
])
DELIVERY_SCHEMA = StructType([StructField("source_file", StringType()), StructField("received_at", TimestampNTZType())])

SAMPLES, QUARANTINE, DELIVERIES = "samples", "quarantine", "deliveries"
RESULT_COLUMNS = ["source_file", "line_no", "cohort", *MEASUREMENTS, QUALITY]


def parse_sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every good data line of every delivery."""
    return good_rows(classify(read_lines(spark, data_dir)), ["line_id", "cohort"])


def quarantined(classified: DataFrame) -> DataFrame:
    """Data lines that cannot become sample rows, with the first rule each breaks."""
    cols = ["line_id", "source_file", "line_no", "received_at", "value", "reason"]
    return rows_where(classified, F.col("kind") == X.BAD, [F.col(c) for c in cols])


def quarantine_sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad export data lines with their reason, written to a quarantine table of their own."""
    out = fresh_dir(spark, "quarantine")
    quarantined(classify(read_lines(spark, data_dir))).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("line_id", "source_file", "line_no", "value", "reason")


def infer_schema(classified: DataFrame) -> DataFrame:
    """Narrowest type of each export column per cohort, from every 12-field data line.

    'int' when every non-empty field is a whole number within 32 bits, else
    'bigint' within 64 bits, else 'double' when all are decimal numbers, else
    'string'; a column with no non-empty field is 'string'.
    """
    line = F.col("line")
    twelve_field_data = F.col("kind").isin(X.GOOD, X.BAD) & (X.field_count(line) == X.N_FIELDS)
    # The fields of a qualifying line, none for the others (a generator, see rows_where).
    cells = classified.select("cohort", F.posexplode(F.when(twelve_field_data, F.split(line, ";", -1))).alias("pos", "raw"))
    cells = cells.select("cohort", "pos", X.unquote(F.col("raw")).alias("f"))
    f = F.col("f")
    empty = f == ""
    whole = f.rlike(X.INTEGER_PATTERN)
    agg = cells.groupBy("cohort", "pos").agg(
        F.count_if(~empty).alias("n_values"),
        F.count_if(empty).alias("n_empty"),
        F.bool_and(empty | (whole & f.try_cast("int").isNotNull())).alias("all_int"),
        F.bool_and(empty | (whole & f.try_cast("bigint").isNotNull())).alias("all_bigint"),
        F.bool_and(empty | X.is_decimal(f)).alias("all_double"),
    )
    inferred = (
        F.when(F.col("n_values") == 0, "string").when(F.col("all_int"), "int")
        .when(F.col("all_bigint"), "bigint").when(F.col("all_double"), "double").otherwise("string")
    )
    names = F.array(*[F.lit(h) for h in EXPORT_HEADER])
    return agg.select(
        "cohort", (F.col("pos") + 1).cast("int").alias("position"),
        F.element_at(names, F.col("pos") + 1).alias("column_name"), inferred.alias("inferred_type"),
        "n_values", "n_empty",
    )


def infer_sample_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of each export column per cohort, as a typed schema report."""
    return infer_schema(classify(read_lines(spark, data_dir)))


def delivery_report(classified: DataFrame) -> DataFrame:
    """Per delivery: line counts by kind and whether the path was delivered earlier."""
    per = classified.groupBy("source_file", "received_at").agg(
        F.first("cohort").alias("cohort"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == X.HEADER).alias("n_header"),
        F.count_if(F.col("kind") == X.BLANK).alias("n_blank"),
        F.count_if(F.col("kind") == X.GOOD).alias("n_good"),
        F.count_if(F.col("kind") == X.BAD).alias("n_bad"),
    )
    first = F.min("received_at").over(Window.partitionBy("source_file"))
    return per.withColumn("redelivery", F.col("received_at") > first)


def file_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header, blank, good and bad line counts of every delivered file, flagging redeliveries."""
    return delivery_report(classify(read_lines(spark, data_dir)))


def merge_deliveries(spark: SparkSession, lines: DataFrame, root: str, version: int | None = None) -> int:
    """Add a batch of export lines to the sample, quarantine and delivery tables under ``root``.

    The rows of the batch are written as version ``version`` (default: next),
    which is returned; small versions are folded into later ones. Readers decide which delivery of a path counts,
    so batches may come in any order and more than once. The delivery table
    is written last and marks the version.
    """
    if version is None:
        version = snapshots.next_version(spark, f"{root}/{DELIVERIES}")
    batch = classify(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = good_rows(batch, ["source_file", "line_no", "received_at", "cohort"]).select(*STORED_SCHEMA.names)
        deliveries = batch.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
        committed = snapshots.committed_versions(spark, f"{root}/{DELIVERIES}", below=version)
        for table, added, by in [(SAMPLES, rows, ["cohort"]), (QUARANTINE, quarantined(batch), []), (DELIVERIES, deliveries, [])]:
            whole = snapshots.with_earlier(added, f"{root}/{table}", version, committed).drop(snapshots.VERSION)
            snapshots.write_version(whole, f"{root}/{table}", version, partition_by=by)
    finally:
        batch.unpersist()
    return version


def _merged(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """Rows of each path's earliest delivery, one per (source_file, line_no).

    The list of deliveries has one row per path; the adaptive planner broadcasts
    it when its measured size is small and otherwise joins by sort-merge,
    splitting a path that holds a large share of the lines.
    """
    versions = snapshots.committed_versions(spark, f"{root}/{DELIVERIES}")
    seen = snapshots.read_versions(spark, f"{root}/{DELIVERIES}", DELIVERY_SCHEMA, versions)
    earliest = seen.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    rows = snapshots.read_versions(spark, f"{root}/{table}", schema, versions).drop(snapshots.VERSION)
    return rows.join(earliest, ["source_file", "received_at"], "left_semi").dropDuplicates(["source_file", "line_no"])


def current_samples_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed sample rows under ``root``."""
    return _merged(spark, root, SAMPLES, STORED_SCHEMA).select(*RESULT_COLUMNS)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """The rejected lines under ``root``, with the reason."""
    return _merged(spark, root, QUARANTINE, QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.names)


def ingest_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the delivered export lines into a typed sample table, partitioned by cohort."""
    root = fresh_dir(spark, "ingest")
    merge_deliveries(spark, read_lines(spark, data_dir), root)
    return current_samples_table(spark, root)


# Reference SQL: every line classified with the same rules, in DuckDB's dialect.
_TRIM = "' ' || chr(9)"
_CLASSIFIED = f"""
(WITH a AS (
   SELECT *, CASE WHEN prefix(value, chr(65279)) THEN value[2:] ELSE value END AS v0 FROM sample_lines),
 b AS (SELECT *, CASE WHEN suffix(v0, chr(13)) THEN v0[1:-2] ELSE v0 END AS line FROM a),
 c AS (SELECT *, trim(line, {_TRIM}) = '' AS blank,
          list_transform(string_split(line, ';'), lambda x:
            CASE WHEN length(trim(x, {_TRIM})) >= 2 AND prefix(trim(x, {_TRIM}), '"') AND suffix(trim(x, {_TRIM}), '"')
                 THEN trim(x, {_TRIM})[2:-2] ELSE trim(x, {_TRIM}) END) AS fields,
          string_split(source_file, '/')[3] AS cohort
       FROM b),
 d AS (SELECT *, NOT blank AND fields = {"[" + ", ".join(f"'{h}'" for h in EXPORT_HEADER) + "]"} AS header,
          CASE WHEN len(fields) <> 12 THEN 'field_count'
               WHEN NOT list_bool_and(list_transform(fields, lambda x:
                        x = '' OR regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))) THEN 'not_a_number'
               WHEN NOT (list_bool_and(list_transform(fields[1:11], lambda x: x = '' OR TRY_CAST(x AS DOUBLE) >= 0))
                         AND (fields[12] = '' OR (TRY_CAST(fields[12] AS DOUBLE) = floor(TRY_CAST(fields[12] AS DOUBLE))
                              AND TRY_CAST(fields[12] AS DOUBLE) BETWEEN 0 AND 10))) THEN 'out_of_range'
          END AS problem
       FROM c)
 SELECT *, CASE WHEN blank THEN 'blank' WHEN header THEN 'header' WHEN problem IS NULL THEN 'good' ELSE 'bad' END AS kind
 FROM d)
"""

_TYPED = ", ".join(f"TRY_CAST(fields[{i + 1}] AS DOUBLE) AS {m}" for i, m in enumerate(MEASUREMENTS)) + \
    ", CAST(TRY_CAST(fields[12] AS DOUBLE) AS INTEGER) AS quality"

PARSE_SAMPLE_LINES_SQL = f"SELECT line_id, cohort, {_TYPED} FROM {_CLASSIFIED} WHERE kind = 'good'"

QUARANTINE_SAMPLE_LINES_SQL = f"""
SELECT line_id, source_file, line_no, value, problem AS reason FROM {_CLASSIFIED} WHERE kind = 'bad'
"""

INFER_SAMPLE_SCHEMA_SQL = f"""
WITH cells AS (
  SELECT cohort, unnest(range(1, 13)) AS position, unnest(fields) AS f
  FROM {_CLASSIFIED} WHERE kind IN ('good', 'bad') AND len(fields) = 12),
g AS (
  SELECT cohort, CAST(position AS INTEGER) AS position,
         count(*) FILTER (WHERE f <> '') AS n_values, count(*) FILTER (WHERE f = '') AS n_empty,
         bool_and(f = '' OR (regexp_full_match(f, '[+-]?[0-9]+') AND TRY_CAST(f AS INTEGER) IS NOT NULL)) AS all_int,
         bool_and(f = '' OR (regexp_full_match(f, '[+-]?[0-9]+') AND TRY_CAST(f AS BIGINT) IS NOT NULL)) AS all_bigint,
         bool_and(f = '' OR regexp_full_match(f, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS all_double
  FROM cells GROUP BY cohort, position)
SELECT cohort, position, {"[" + ", ".join(f"'{h}'" for h in EXPORT_HEADER) + "]"}[position] AS column_name,
       CASE WHEN n_values = 0 THEN 'string' WHEN all_int THEN 'int' WHEN all_bigint THEN 'bigint'
            WHEN all_double THEN 'double' ELSE 'string' END AS inferred_type,
       n_values, n_empty
FROM g
"""

FILE_INGEST_REPORT_SQL = f"""
WITH per AS (
  SELECT source_file, received_at, any_value(cohort) AS cohort, count(*) AS n_lines,
         count(*) FILTER (WHERE kind = 'header') AS n_header, count(*) FILTER (WHERE kind = 'blank') AS n_blank,
         count(*) FILTER (WHERE kind = 'good') AS n_good, count(*) FILTER (WHERE kind = 'bad') AS n_bad
  FROM {_CLASSIFIED} GROUP BY source_file, received_at)
SELECT *, received_at > min(received_at) OVER (PARTITION BY source_file) AS redelivery FROM per
"""

INGEST_SAMPLE_FILES_SQL = f"""
WITH first AS (SELECT source_file, min(received_at) AS received_at FROM sample_lines GROUP BY source_file)
SELECT DISTINCT source_file, line_no, cohort, {_TYPED}
FROM {_CLASSIFIED} JOIN first USING (source_file, received_at) WHERE kind = 'good'
"""
