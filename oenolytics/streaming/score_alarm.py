"""An alarm when a laboratory's scores of a week depart from all it scored before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from oenolytics.columns import QUALITY
from oenolytics.functions.labels import clean_lab_code
from oenolytics.plans.presentation import rounded, rounded_sql
from oenolytics.plans.sql_parts import STACKED
from oenolytics.session import fresh_dir
from oenolytics.sources import snapshots
from oenolytics.streaming.common import append_versions, read_latest, run_to_end
from oenolytics.streaming.jobs import cohort_sources, cohort_streams

FEWEST_BEFORE = 100
ALARM_AT = 3.0

KEYS = ["cohort", "lab_code", "week"]
WEEK_KEYS = [StructField("cohort", StringType()), StructField("lab_code", StringType()), StructField("week", DateType())]
WEEKS_SCHEMA = StructType([
    *WEEK_KEYS, StructField("n", LongType()), StructField("total", LongType()), StructField("squares", LongType()),
    StructField("newest", TimestampNTZType()),
])
REPORT_SCHEMA = StructType([
    *WEEK_KEYS, StructField("n_scored", LongType()), StructField("mean_quality", DoubleType()), StructField("n_prior", LongType()),
    StructField("shift", DoubleType()), StructField("alarm", BooleanType()),
])


def judge_weeks(weeks: DataFrame) -> DataFrame:
    """Each week's mean score against all that the laboratory scored in the weeks before.

    ``shift`` counts standard errors; it is null with under 100 scores before, or if all of them are equal.
    """
    before = Window.partitionBy("cohort", "lab_code").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    n, total, squares = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("n", "total", "squares"))
    rows = weeks.select(*KEYS, F.col("n").alias("n_scored"), (F.col("total") / F.col("n")).alias("mean_quality"),
                        n.alias("n_prior"), total.alias("_total"), squares.alias("_squares"))
    count, whole = F.col("n_prior").cast("decimal(19,0)"), F.col("_total").cast("decimal(19,0)")
    spread = (count * F.col("_squares").cast("decimal(19,0)") - whole * whole).cast("double")  # n² times the variance, exactly
    deviation = F.sqrt(spread / F.col("n_prior") / (F.col("n_prior") - 1))
    error = deviation * F.sqrt(1 / F.col("n_scored") + 1 / F.col("n_prior"))
    shift = F.when((F.col("n_prior") >= FEWEST_BEFORE) & (spread > 0), (F.col("mean_quality") - F.col("_total") / F.col("n_prior")) / error)
    judged = rows.withColumn("shift", shift)
    return judged.select(*KEYS, "n_scored", "mean_quality", "n_prior", "shift", F.coalesce(F.abs("shift") > ALARM_AT, F.lit(False)).alias("alarm"))


def alarm_stream(spark: SparkSession, sources: dict[str, str], root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """All weeks scored so far, judged; weeks that are over are reported as the stream runs (see :func:`reports`).

    A week is over once any laboratory's rows have reached the next one, so a silent laboratory's
    last week is reported too. The state is three sums per laboratory and week, small enough to keep for
    good: rows may come late by any time, and the weeks that they change are reported again.
    """
    scored = cohort_streams(spark, sources, files_per_batch).where(F.col(QUALITY).isNotNull() & F.col("lab_code").isNotNull())
    score = F.col(QUALITY).cast("bigint")
    weeks = scored.groupBy("cohort", clean_lab_code().alias("lab_code"), F.trunc(F.to_date("received_at"), "week").alias("week")).agg(
        F.count("*").alias("n"), F.sum(score).alias("total"), F.sum(score * score).alias("squares"), F.max("received_at").alias("newest"))
    keep = append_versions(f"{root}/weeks", WEEKS_SCHEMA, KEYS)

    def report(batch: DataFrame, epoch_id: int) -> None:
        keep(batch, epoch_id)
        known = read_latest(spark, f"{root}/weeks", WEEKS_SCHEMA, KEYS)
        newest = known.agg(F.max("newest")).first()[0]
        over = judge_weeks(known).where(F.date_add("week", 7) <= F.lit(newest).cast("date"))
        earlier = snapshots.committed_versions(spark, f"{root}/reports", folded=False, below=epoch_id)
        told = reports(spark, root, earlier)
        snapshots.write_version(over.exceptAll(told), f"{root}/reports", epoch_id)

    run_to_end(weeks.writeStream.outputMode("update").foreachBatch(report), checkpoint)
    return judge_weeks(read_latest(spark, f"{root}/weeks", WEEKS_SCHEMA, KEYS))


def reports(spark: SparkSession, root: str, versions: list[int] | None = None) -> DataFrame:
    """The latest report of each week that is over. Each batch's new and corrected reports are a version of their own."""
    if versions is None:
        versions = snapshots.committed_versions(spark, f"{root}/reports", folded=False)
    told = snapshots.read_versions(spark, f"{root}/reports", REPORT_SCHEMA, versions)
    newest = told.groupBy(*KEYS).agg(F.max_by(F.struct(*REPORT_SCHEMA.names[3:]), snapshots.VERSION).alias("_row"))
    return newest.select(*KEYS, "_row.*")


def streaming_lab_score_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks of each laboratory with an alarm where its scores depart from all it gave before, from streams."""
    base = fresh_dir(spark, "streams")
    return rounded(alarm_stream(spark, cohort_sources(data_dir), f"{base}/table", f"{base}/checkpoint"))


STREAMING_LAB_SCORE_ALARM_SQL = rounded_sql(f"""
WITH scored AS (
  SELECT cohort, replace(upper(trim(lab_code, ' ')), ' ', '-') AS lab_code, CAST(date_trunc('week', received_at) AS DATE) AS week, quality
  FROM {STACKED} WHERE quality IS NOT NULL AND lab_code IS NOT NULL),
weeks AS (SELECT cohort, lab_code, week, count(*) AS n_scored, avg(quality) AS mean_quality FROM scored GROUP BY ALL),
history AS (
  SELECT w.*, count(s.quality) AS n_prior, avg(s.quality) AS m, stddev_samp(s.quality) AS s
  FROM weeks AS w LEFT JOIN scored AS s ON s.cohort = w.cohort AND s.lab_code = w.lab_code AND s.week < w.week GROUP BY ALL),
judged AS (
  SELECT * EXCLUDE (m, s), CASE WHEN n_prior >= {FEWEST_BEFORE} AND s > 0 THEN (mean_quality - m) / (s * sqrt(1 / n_scored + 1 / n_prior)) END AS shift
  FROM history)
SELECT *, coalesce(abs(shift) > {ALARM_AT}, false) AS alarm FROM judged
""", ["mean_quality", "shift"])
