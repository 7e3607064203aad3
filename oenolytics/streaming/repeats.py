"""Measurements passed on once, however often they are delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from oenolytics.session import fresh_dir
from oenolytics.sources import snapshots
from oenolytics.sources.tables import SAMPLE_SCHEMA
from oenolytics.streaming.common import run_to_end
from oenolytics.streaming.jobs import cohort_sources, cohort_streams

MEASURED_SCHEMA = StructType([StructField("cohort", StringType()), *SAMPLE_SCHEMA])
KEYS = ["cohort", "sample_id", "measured_at"]
REMEMBERED = "7 days"


def _instant(time: str) -> Column:
    """A timestamp without zone as the same moment in UTC, whatever the session's zone."""
    return F.expr(f"timestamp '1970-01-01 00:00:00Z' + ({time} - timestamp_ntz '1970-01-01 00:00:00')")


def distinct_stream(spark: SparkSession, sources: dict[str, str], root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Each measurement of the streams once, as a table under ``root`` that grows by a version per batch.

    The stream remembers the keys of measurements received in the last 7 days before the newest.
    A row that it doesn't let through is a repeat or came late; only these rows are
    looked up in the table, in the months in which they were received. Copies are
    equal in every column, so a copy of a forgotten measurement is itself late.
    Rows are read and dealt by key once, for the stream's memory and for the
    comparison with what it lets through.
    """
    rows = cohort_streams(spark, sources, files_per_batch).select(*MEASURED_SCHEMA.names, _instant("received_at").alias("_at"))
    dealt = rows.withWatermark("_at", REMEMBERED).repartition(*KEYS, "_at")
    fresh = dealt.dropDuplicates([*KEYS, "_at"])
    both = fresh.withColumn("_fresh", F.lit(True)).unionByName(dealt.withColumn("_fresh", F.lit(False))).drop("_at")

    def write(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id == 0:  # Nothing came before, so only rows from before 1970, where the watermark starts, can be late.
            batch = batch.where("_fresh or received_at <= timestamp_ntz '1970-01-01 00:00:00'")
        rest = [c for c in batch.columns if c not in KEYS]
        once = batch.groupBy(*KEYS).agg(F.max(F.struct("_fresh", *[c for c in rest if c != "_fresh"])).alias("_row"))
        arrived = once.select(*KEYS, "_row.*").withColumn("received_in", F.trunc(F.to_date("received_at"), "month")).persist()
        try:
            held_back = arrived.where("not _fresh")
            months = [r[0] for r in held_back.select("received_in").distinct().collect()]
            late = held_back.join(_passed(batch.sparkSession, root, epoch_id).where(F.col("received_in").isin(months)), KEYS, "left_anti")
            passed = arrived.where("_fresh").unionByName(late) if months else arrived
            # A task writes few months, and one with many rows is shared by several tasks.
            dealt = passed.select(*MEASURED_SCHEMA.names, "received_in").repartitionByRange("received_in", "sample_id")
            snapshots.write_version(dealt, root, epoch_id, partition_by=["received_in"])
        finally:
            arrived.unpersist()

    run_to_end(both.writeStream.foreachBatch(write), checkpoint)
    return _passed(spark, root).select(*MEASURED_SCHEMA.names)


def _passed(spark: SparkSession, root: str, below: int | None = None) -> DataFrame:
    """Measurements passed on so far, or before a batch."""
    versions = snapshots.committed_versions(spark, root, folded=False, below=below)
    return snapshots.read_versions(spark, root, StructType([*MEASURED_SCHEMA]).add("received_in", "date"), versions)


def streaming_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement once, from streams that carry some of them repeatedly."""
    base = fresh_dir(spark, "streams")
    return distinct_stream(spark, cohort_sources(data_dir), f"{base}/table", f"{base}/checkpoint")


STREAMING_DROP_REPEATS_SQL = f"""
SELECT DISTINCT {", ".join(MEASURED_SCHEMA.names)}
FROM (SELECT 'red' AS cohort, * FROM wine_red UNION ALL SELECT 'white' AS cohort, * FROM wine_white)
"""
