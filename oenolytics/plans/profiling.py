"""Profiling jobs over the two cohort tables.

Each job reads ``wine_red`` and ``wine_white`` from a data folder and returns a
small result table; the heavy lifting is one aggregate per cohort. Every job
has a reference SQL statement next to it that states the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oenolytics.columns import PROFILED, QUALITY, RED, SAMPLE_COLUMNS, WHITE
from oenolytics.functions.labels import clean_lab_code, is_train, threshold_label
from oenolytics.operators import correlation, profile, sketches
from oenolytics.plans.presentation import rounded, rounded_sql
from oenolytics.plans.sql_parts import STACKED, TRAIN_PREDICATE
from oenolytics.sources.tables import by_cohort, read_cohort, read_cohorts, stack_cohorts


def sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each cohort table; an empty table still gets its row (0)."""
    return by_cohort(read_cohorts(spark, data_dir), profile.row_count)


SAMPLE_COUNTS_SQL = """
SELECT 'red' AS cohort, count(*) AS n_rows FROM wine_red
UNION ALL
SELECT 'white' AS cohort, count(*) AS n_rows FROM wine_white
"""


def distinct_quality_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sensory scores per cohort; a null score counts as one more value."""
    return by_cohort(read_cohorts(spark, data_dir), lambda df: profile.distinct_count(df, QUALITY))


DISTINCT_QUALITY_COUNT_SQL = """
SELECT 'red' AS cohort, (SELECT count(*) FROM (SELECT DISTINCT quality FROM wine_red)) AS n_distinct
UNION ALL
SELECT 'white' AS cohort, (SELECT count(*) FROM (SELECT DISTINCT quality FROM wine_white)) AS n_distinct
"""


def quality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per cohort and score that occurs (null its own group)."""
    stacked = stack_cohorts(read_cohorts(spark, data_dir))
    return profile.value_counts(stacked, "cohort", QUALITY)


QUALITY_HISTOGRAM_SQL = f"""
SELECT cohort, quality, count(*) AS n FROM {STACKED} GROUP BY cohort, quality
"""


def tasty_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per cohort with and without a score of at least 7 (null counts as 0)."""
    stacked = stack_cohorts(read_cohorts(spark, data_dir)).withColumn("tasty", threshold_label(QUALITY))
    return profile.value_counts(stacked, "cohort", "tasty")


TASTY_BALANCE_SQL = f"""
SELECT cohort, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS tasty, count(*) AS n
FROM {STACKED} GROUP BY ALL
"""


def quality_tasty_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red scores against the score-at-least-7 flag; a cell that never occurs is 0."""
    red = read_cohort(spark, data_dir, RED)
    return profile.crosstab(red, QUALITY, threshold_label(QUALITY), [0, 1], ["n_tasty_0", "n_tasty_1"])


QUALITY_TASTY_CROSSTAB_SQL = """
SELECT quality,
       count(*) FILTER (WHERE NOT coalesce(quality >= 7, false)) AS n_tasty_0,
       count(*) FILTER (WHERE quality >= 7) AS n_tasty_1
FROM wine_red GROUP BY quality
"""


def describe_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the score per cohort, as typed numbers."""
    return rounded(by_cohort(read_cohorts(spark, data_dir), lambda df: profile.describe_column(df, QUALITY)))


DESCRIBE_QUALITY_SQL = rounded_sql("""
SELECT 'red' AS cohort, count(quality) AS n, avg(quality) AS mean, stddev_samp(quality) AS stddev,
       min(quality) AS min, max(quality) AS max FROM wine_red
UNION ALL
SELECT 'white' AS cohort, count(quality) AS n, avg(quality) AS mean, stddev_samp(quality) AS stddev,
       min(quality) AS min, max(quality) AS max FROM wine_white
""", ["mean", "stddev"])


def describe_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every measurement and the score over each cohort's training rows."""
    tables = {tag: df.filter(is_train()) for tag, df in read_cohorts(spark, data_dir).items()}
    return rounded(by_cohort(tables, lambda df: profile.describe_columns(df, PROFILED)))


_UNPIVOT_TRAIN = f"""
(SELECT * FROM (SELECT cohort, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in PROFILED)}
                FROM {STACKED} WHERE {TRAIN_PREDICATE})
 UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(PROFILED)})))
"""

DESCRIBE_MEASUREMENTS_SQL = rounded_sql(f"""
SELECT cohort, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM {_UNPIVOT_TRAIN} GROUP BY cohort, column_name
""", ["mean", "stddev", "min", "max"])


def quality_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each measurement (and the score itself) with the score, per cohort."""
    return rounded(by_cohort(
        read_cohorts(spark, data_dir), lambda df: correlation.target_correlations(df, PROFILED, QUALITY)
    ))


def _corr_with_quality_sql(source: str, grouped: bool) -> str:
    key = "cohort, " if grouped else ""
    parts = []
    for c in PROFILED:
        parts.append(
            f"SELECT {key}'{c}' AS column_name, regr_count(quality, {c}) AS n_pairs, "
            f"CASE WHEN regr_count(quality, {c}) >= 2 AND regr_sxx(quality, {c}) > 0 "
            f"AND regr_syy(quality, {c}) > 0 THEN corr(quality, {c}) END AS corr "
            f"FROM {source}" + (" GROUP BY cohort" if grouped else "")
        )
    return "\nUNION ALL\n".join(parts)


QUALITY_CORRELATIONS_SQL = rounded_sql(_corr_with_quality_sql(STACKED, grouped=True), ["corr"])


def pooled_quality_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each measurement with the score over both cohorts stacked."""
    stacked = stack_cohorts(read_cohorts(spark, data_dir))
    return rounded(correlation.target_correlations(stacked, PROFILED, QUALITY))


POOLED_QUALITY_CORRELATIONS_SQL = rounded_sql(_corr_with_quality_sql(STACKED, grouped=False), ["corr"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of measurements and the score, per cohort."""
    stacked = stack_cohorts(read_cohorts(spark, data_dir))
    return rounded(correlation.correlation_matrix(stacked, PROFILED, by="cohort", groups=[RED, WHITE]))


CORRELATION_MATRIX_SQL = rounded_sql(f"""
WITH s AS (SELECT row_number() OVER () AS rid, * FROM {STACKED}),
u AS (SELECT * FROM (SELECT rid, cohort, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in PROFILED)} FROM s)
      UNPIVOT INCLUDE NULLS (v FOR name IN ({", ".join(PROFILED)})))
SELECT a.cohort, a.name AS col_a, b.name AS col_b, regr_count(b.v, a.v) AS n_pairs,
       CASE WHEN regr_count(b.v, a.v) >= 2 AND regr_sxx(b.v, a.v) > 0 AND regr_syy(b.v, a.v) > 0
            THEN corr(b.v, a.v) END AS corr
FROM u a JOIN u b ON a.rid = b.rid
GROUP BY a.cohort, a.name, b.name
""", ["corr"])


def measurement_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and nulls of each of the 18 columns per cohort, zeros included."""
    return by_cohort(read_cohorts(spark, data_dir), lambda df: profile.null_counts(df, SAMPLE_COLUMNS))


MEASUREMENT_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tag}' AS cohort, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {table}"
    for tag, table in (("red", "wine_red"), ("white", "wine_white"))
    for c in SAMPLE_COLUMNS
)


def repeated_rows_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, distinct sample ids and distinct measurement vectors per cohort."""
    return by_cohort(
        read_cohorts(spark, data_dir),
        lambda df: profile.repeated_rows(df, SAMPLE_COLUMNS, "sample_id", PROFILED),
    )


REPEATED_ROWS_BY_COHORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{tag}' AS cohort,
       (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows,
       (SELECT count(DISTINCT sample_id) FROM {t}) AS n_sample_ids,
       (SELECT count(*) FROM (SELECT DISTINCT {", ".join(PROFILED)} FROM {t})) AS n_distinct_vectors"""
    for tag, t in (("red", "wine_red"), ("white", "wine_white"))
)


def producer_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and scores per cohort and producer (null its own producer).

    Partial aggregation on the map side keeps the producer that holds a tenth
    of the rows from landing on one task.
    """
    stacked = stack_cohorts(read_cohorts(spark, data_dir))
    return rounded(profile.quality_summary_by(stacked, ["cohort", "producer_id"], QUALITY, "measured_at"))


PRODUCER_QUALITY_SUMMARY_SQL = rounded_sql(f"""
SELECT cohort, producer_id, count(*) AS n_rows, count(quality) AS n_scored,
       avg(quality) AS mean_quality,
       CAST(count(*) FILTER (WHERE quality >= 7) AS DOUBLE) / nullif(count(quality), 0) AS tasty_share,
       min(measured_at) AS first_measured, max(measured_at) AS last_measured
FROM {STACKED} GROUP BY cohort, producer_id
""", ["mean_quality", "tasty_share"])


def rank_producers(stacked: DataFrame, min_scored: int = 20, threshold: int = 7) -> DataFrame:
    """Producers of each cohort by the share of their scored samples of at least ``threshold``.

    Samples without a producer or score don't count, and producers with fewer than
    ``min_scored`` others take no rank. Ties go to more samples, then to the smaller id.
    """
    scored = stacked.where(F.col("producer_id").isNotNull() & F.col(QUALITY).isNotNull())
    shares = scored.groupBy("cohort", "producer_id").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(F.col(QUALITY) >= threshold).alias("n_tasty"))
    ranked = shares.where(F.col("n_scored") >= min_scored).withColumn("tasty_share", F.col("n_tasty") / F.col("n_scored"))
    order = Window.partitionBy("cohort").orderBy(F.desc("tasty_share"), F.desc("n_scored"), "producer_id")
    return ranked.select("cohort", F.row_number().over(order).alias("rank"), "producer_id", "n_scored", "n_tasty", "tasty_share")


def tasty_by_producer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producers with at least 20 scored samples, ranked by their share of scores of at least 7."""
    return rank_producers(stack_cohorts(read_cohorts(spark, data_dir)))


TASTY_BY_PRODUCER_LEADERBOARD_SQL = """
SELECT cohort, row_number() OVER (PARTITION BY cohort ORDER BY n_tasty / n_scored DESC, n_scored DESC, producer_id)::INT AS rank,
       producer_id, n_scored, n_tasty, n_tasty / n_scored AS tasty_share
FROM (SELECT cohort, producer_id, count(*) AS n_scored, count(*) FILTER (quality >= 7) AS n_tasty
      FROM (SELECT 'red' AS cohort, * FROM wine_red UNION ALL SELECT 'white' AS cohort, * FROM wine_white)
      WHERE producer_id IS NOT NULL AND quality IS NOT NULL GROUP BY ALL)
WHERE n_scored >= 20
"""


def vintage_quality_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per cohort, harvest year and score combination that occurs."""
    stacked = stack_cohorts(read_cohorts(spark, data_dir))
    return profile.value_counts(stacked, "cohort", "vintage", QUALITY)


VINTAGE_QUALITY_CROSSTAB_SQL = f"""
SELECT cohort, vintage, quality, count(*) AS n FROM {STACKED} GROUP BY cohort, vintage, quality
"""


def cohort_quality_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score against cohort over both tables stacked; a missing cell is 0."""
    stacked = stack_cohorts(read_cohorts(spark, data_dir))
    return profile.crosstab(stacked, QUALITY, F.col("cohort"), [RED, WHITE], ["n_red", "n_white"])


COHORT_QUALITY_CROSSTAB_SQL = f"""
SELECT quality, count(*) FILTER (WHERE cohort = 'red') AS n_red,
       count(*) FILTER (WHERE cohort = 'white') AS n_white
FROM {STACKED} GROUP BY quality
"""


def lab_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per cohort and laboratory, with spelling variants of a code merged."""
    stacked = stack_cohorts(read_cohorts(spark, data_dir)).withColumn("lab", clean_lab_code("lab_code"))
    return profile.value_counts(stacked, "cohort", "lab")


LAB_CODE_COUNTS_SQL = f"""
SELECT cohort, replace(upper(trim(lab_code)), ' ', '-') AS lab, count(*) AS n
FROM {STACKED} GROUP BY ALL
"""



def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of every measurement and the score, per cohort."""
    return by_cohort(read_cohorts(spark, data_dir), lambda df: sketches.approx_quantiles(df, PROFILED))


def approx_distinct_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct producers per cohort (nulls not counted)."""
    return by_cohort(
        read_cohorts(spark, data_dir), lambda df: sketches.approx_distinct(df, "producer_id", name="n_producers")
    )
