"""Data-quality jobs over the cohort tables: unit slips and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolytics.functions.labels import clean_lab_code
from oenolytics.plans.presentation import rounded, rounded_sql
from oenolytics.plans.sql_parts import STACKED
from oenolytics.sources.tables import by_cohort, read_cohorts, stack_cohorts

# Readings no real wine reaches in the documented units: alcohol above 50 % by
# volume (a reading ten times too large), density above 10 g/cm³ (kg/m³ entered)
# and a pH of exactly 0 (a missing reading stored as zero).
ALCOHOL_LIMIT = 50.0
DENSITY_LIMIT = 10.0
LATE_AFTER_DAYS = 3


def unit_slips(df: DataFrame) -> DataFrame:
    """Rows and rows with each kind of unit slip, in one aggregate."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("alcohol") > ALCOHOL_LIMIT).alias("n_alcohol_slip"),
        F.count_if(F.col("density") > DENSITY_LIMIT).alias("n_density_slip"),
        F.count_if(F.col("ph") == 0.0).alias("n_ph_zero"),
    )


def unit_slip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, rows whose alcohol, density or pH carries a unit slip."""
    return by_cohort(read_cohorts(spark, data_dir), unit_slips)


UNIT_SLIP_REPORT_SQL = f"""
SELECT cohort, count(*) AS n_rows,
       count(*) FILTER (WHERE alcohol > {ALCOHOL_LIMIT}) AS n_alcohol_slip,
       count(*) FILTER (WHERE density > {DENSITY_LIMIT}) AS n_density_slip,
       count(*) FILTER (WHERE ph = 0.0) AS n_ph_zero
FROM {STACKED} GROUP BY cohort
"""


def arrival_delays(df: DataFrame) -> DataFrame:
    """Rows, approximate delay quantiles (hours), the longest delay (days) and the late share."""
    hours = F.timestamp_diff("MICROSECOND", F.col("measured_at"), F.col("received_at")) / 3.6e9
    q = F.percentile_approx(hours, [0.5, 0.95, 0.99], 10000)
    late = F.count_if(hours > LATE_AFTER_DAYS * 24)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        q[0].alias("p50_hours"), q[1].alias("p95_hours"), q[2].alias("p99_hours"),
        (F.max(hours) / 24).alias("max_days"),
        late.alias("n_late"),
        F.try_divide(late, F.count(F.lit(1))).cast("double").alias("late_share"),
    )


def arrival_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, how long samples take from measurement to arrival, to size stream watermarks."""
    return by_cohort(read_cohorts(spark, data_dir), arrival_delays)


def lab_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly samples, scored samples and mean score per cohort and cleaned laboratory code.

    A laboratory whose mean drifts away from the others' in the same months
    is scoring differently; one aggregate with map-side partial counts.
    """
    stacked = stack_cohorts(read_cohorts(spark, data_dir))
    monthly = stacked.select(
        "cohort", clean_lab_code("lab_code").alias("lab"),
        F.trunc(F.to_date("measured_at"), "month").alias("month"), F.col("quality"),
    )
    return rounded(monthly.groupBy("cohort", "lab", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("quality").alias("n_scored"),
        F.avg("quality").cast("double").alias("mean_quality"),
    ))


LAB_QUALITY_DRIFT_SQL = rounded_sql(f"""
SELECT cohort, replace(upper(trim(lab_code)), ' ', '-') AS lab, CAST(date_trunc('month', measured_at) AS DATE) AS month,
       count(*) AS n_rows, count(quality) AS n_scored, avg(quality) AS mean_quality
FROM {STACKED} GROUP BY ALL
""", ["mean_quality"])
