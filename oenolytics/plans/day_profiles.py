"""Small profiles of each day's measurements, merged to describe any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolytics.columns import PROFILED
from oenolytics.operators.correlation import known
from oenolytics.plans.presentation import rounded
from oenolytics.session import fresh_dir
from oenolytics.sources.tables import read_cohorts, stack_cohorts

#: Size of a quantile sketch. At 400, ranks are off by 0.7% of the rows in 99 of 100 cases, merged or not.
SKETCH_SIZE = 400


def day_profiles(rows: DataFrame) -> DataFrame:
    """One profile per cohort, day of measurement and column: count, extremes, total and a quantile sketch.

    Several profiles of one day, such as one per delivery, describe it together.
    """
    profiles = []
    for name in PROFILED:
        value = known(name)
        profiles.append(F.struct(
            F.lit(name).alias("column_name"), F.count(value).alias("n"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
            F.sum(value).alias("total"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch")))
    days = rows.groupBy("cohort", F.to_date("measured_at").alias("day")).agg(F.array(*profiles).alias("profiles"))
    return days.select("cohort", "day", F.inline("profiles"))


def add_profiles(rows: DataFrame, root: str) -> None:
    """Add the profiles of newly arrived rows to the table under ``root``; earlier ones stay as they are."""
    day_profiles(rows).write.mode("append").parquet(root)


def describe(profiles: DataFrame, *keys: str) -> DataFrame:
    """What the profiles of each group of ``keys`` say together; everything but ``n`` is null where no value is known."""
    total = profiles.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.sum("total").alias("total"), F.kll_merge_agg_double("sketch").alias("sketch"))
    some = F.col("n") > 0
    return total.select(
        *keys, "n", "min_value", "max_value", F.when(some, F.col("total") / F.col("n")).alias("mean_value"),
        *[F.when(some, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name) for name, p in {"p50": 0.5, "p99": 0.99}.items()])


def daily_measurement_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month and year described from stored profiles of single days, without reading the samples again."""
    root = fresh_dir(spark, "day_profiles")
    add_profiles(stack_cohorts(read_cohorts(spark, data_dir)), root)
    day = F.col("day")
    ranges = F.array(
        F.struct(F.trunc(day, "month").alias("first_day"), F.last_day(day).alias("last_day")),
        F.struct(F.trunc(day, "year").alias("first_day"), F.make_date(F.year(day), F.lit(12), F.lit(31)).alias("last_day")))
    return rounded(describe(spark.read.parquet(root).select("*", F.inline(ranges)), "cohort", "first_day", "last_day", "column_name"))
