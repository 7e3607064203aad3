"""Projection, tagging, labelling, splitting and feature jobs.

These are the steps every learning job starts with, offered on their own so a
user can inspect what a model will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolytics.columns import MEASUREMENTS, PROFILED, QUALITY, RED, SAMPLE_COLUMNS, WHITE
from oenolytics.functions.labels import category_label, clean_lab_code, split_side, threshold_label
from oenolytics.operators import features as feat
from oenolytics.operators.profile import value_counts
from oenolytics.plans.sql_parts import COMPLETE_PREDICATE, MEASUREMENT_LIST, SAMPLE_LIST, STACKED, TRAIN_PREDICATE
from oenolytics.sources.tables import read_cohort, read_cohorts, stack_cohorts, union_cohorts


def project_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red samples reduced to sample_id, the 11 measurements and the score, in that order."""
    return read_cohort(spark, data_dir, RED).select("sample_id", *PROFILED)


PROJECT_MEASUREMENTS_SQL = f"SELECT sample_id, {MEASUREMENT_LIST}, quality FROM wine_red"


def tag_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red and white samples stacked by column name, each row tagged with its winetype."""
    return stack_cohorts(read_cohorts(spark, data_dir), column="winetype")


TAG_COHORTS_SQL = f"""
SELECT {SAMPLE_LIST}, 'red' AS winetype FROM wine_red
UNION ALL SELECT {SAMPLE_LIST}, 'white' AS winetype FROM wine_white
"""


def union_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red and white samples stacked by column name, duplicates kept, no cohort column."""
    tables = read_cohorts(spark, data_dir)
    return union_cohorts(tables[RED], tables[WHITE]).select(*SAMPLE_COLUMNS)


UNION_COHORTS_SQL = f"SELECT {SAMPLE_LIST} FROM wine_red UNION ALL SELECT {SAMPLE_LIST} FROM wine_white"


def tasty_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """White samples flagged 1 when the score is at least 7 (a null score gives 0)."""
    white = read_cohort(spark, data_dir, WHITE)
    return white.select("sample_id", "measured_at", QUALITY, threshold_label(QUALITY).alias("tasty"))


TASTY_LABEL_SQL = """
SELECT sample_id, measured_at, quality, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS tasty FROM wine_white
"""


def red_flag_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked samples with a numeric cohort flag: 1 for red, 0 for white."""
    tagged = stack_cohorts(read_cohorts(spark, data_dir), column="winetype")
    return tagged.select("sample_id", "measured_at", "winetype", category_label("winetype", RED).alias("numericaltype"))


RED_FLAG_LABEL_SQL = """
SELECT sample_id, measured_at, 'red' AS winetype, 1 AS numericaltype FROM wine_red
UNION ALL SELECT sample_id, measured_at, 'white' AS winetype, 0 AS numericaltype FROM wine_white
"""


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """White samples reduced to their numeric columns, chosen from the schema."""
    return feat.numeric_projection(read_cohort(spark, data_dir, WHITE))


NUMERIC_COLUMNS_SQL = f"SELECT sample_id, producer_id, vintage, {MEASUREMENT_LIST}, quality FROM wine_white"


def head_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten red samples by sample_id, measured_at, received_at (a distributed top-k)."""
    red = read_cohort(spark, data_dir, RED)
    return red.orderBy("sample_id", "measured_at", "received_at").limit(10)


HEAD_SAMPLES_SQL = f"SELECT {SAMPLE_LIST} FROM wine_red ORDER BY sample_id, measured_at, received_at LIMIT 10"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stacked row with its side of the repeatable 70/30 split."""
    stacked = stack_cohorts(read_cohorts(spark, data_dir))
    return stacked.select("sample_id", "cohort", "measured_at", split_side().alias("split"))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT sample_id, cohort, measured_at, CASE WHEN {TRAIN_PREDICATE} THEN 'train' ELSE 'test' END AS split
FROM {STACKED}
"""


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cohort, split side and score-at-least-7 flag over the learnable rows."""
    stacked = feat.complete_rows(stack_cohorts(read_cohorts(spark, data_dir)), PROFILED)
    labelled = stacked.select("cohort", split_side().alias("split"), threshold_label(QUALITY).alias("tasty"))
    return value_counts(labelled, "cohort", "split", "tasty")


SPLIT_BALANCE_SQL = f"""
SELECT cohort, CASE WHEN {TRAIN_PREDICATE} THEN 'train' ELSE 'test' END AS split,
       CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS tasty, count(*) AS n
FROM {STACKED} WHERE {COMPLETE_PREDICATE} GROUP BY ALL
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red samples with their 11 measurements packed into one ordered vector.

    Rows with a missing measurement are skipped by the assembler.
    """
    red = read_cohort(spark, data_dir, RED)
    assembled = feat.assemble(red, MEASUREMENTS, "features_vec", handle_invalid="skip")
    return assembled.select("sample_id", "measured_at", QUALITY, feat.as_array("features_vec").alias("features"))


ASSEMBLE_FEATURES_SQL = f"""
SELECT sample_id, measured_at, quality, [{MEASUREMENT_LIST}] AS features
FROM wine_red WHERE {" AND ".join(f"{c} IS NOT NULL" for c in MEASUREMENTS)}
"""


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learnable stacked rows with the score-at-least-7 flag indexed on training rows only.

    The frequency index is fitted on the training side, so the test side never
    leaks into it; the more frequent flag value there becomes label 0.0.
    """
    rows = feat.complete_rows(stack_cohorts(read_cohorts(spark, data_dir)), PROFILED).select(
        "sample_id", "cohort", split_side().alias("split"), threshold_label(QUALITY).alias("tasty"), *MEASUREMENTS
    )
    pipeline = feat.feature_pipeline("tasty", MEASUREMENTS, output="features_vec")
    assembled = pipeline.fit(rows.filter(F.col("split") == "train")).transform(rows)
    return assembled.select("sample_id", "cohort", "split", "tasty", "label", feat.as_array("features_vec").alias("features"))


PREPARE_FEATURES_SQL = f"""
WITH r AS (
  SELECT sample_id, cohort, CASE WHEN {TRAIN_PREDICATE} THEN 'train' ELSE 'test' END AS split,
         CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS tasty, [{MEASUREMENT_LIST}] AS features
  FROM {STACKED} WHERE {COMPLETE_PREDICATE}),
f AS (SELECT tasty, count(*) AS n FROM r WHERE split = 'train' GROUP BY tasty),
i AS (SELECT tasty, CAST(row_number() OVER (ORDER BY n DESC, CAST(tasty AS VARCHAR)) - 1 AS DOUBLE) AS label FROM f)
SELECT r.sample_id, r.cohort, r.split, r.tasty, i.label, r.features FROM r JOIN i USING (tasty)
"""


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw white lab_code with its rows and its index by falling frequency."""
    codes = read_cohort(spark, data_dir, WHITE).select("lab_code").filter(F.col("lab_code").isNotNull())
    counts = value_counts(codes, "lab_code")
    return feat.index_by_frequency(codes, counts, "lab_code", "label_index")


INDEX_LABEL_SQL = """
SELECT lab_code, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, lab_code) - 1 AS DOUBLE) AS label_index
FROM wine_white WHERE lab_code IS NOT NULL GROUP BY lab_code
"""


def one_hot_lab_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """White samples with their cleaned lab code, its frequency index and one-hot vector.

    The number of levels comes from the fitted index (one entry per laboratory).
    """
    white = read_cohort(spark, data_dir, WHITE).select(
        "sample_id", "measured_at", clean_lab_code("lab_code").alias("lab")
    ).filter(F.col("lab").isNotNull())
    indexer = feat.fit_frequency_index(white, "lab", "lab_index")
    encoded = feat.one_hot_array(indexer.transform(white), "lab_index", "lab_vector", len(indexer.labels))
    return encoded.select("sample_id", "measured_at", "lab", "lab_index", "lab_vector")


ONE_HOT_LAB_CODE_SQL = """
WITH w AS (SELECT sample_id, measured_at, replace(upper(trim(lab_code)), ' ', '-') AS lab
           FROM wine_white WHERE lab_code IS NOT NULL),
f AS (SELECT lab, count(*) AS n FROM w GROUP BY lab),
i AS (SELECT lab, row_number() OVER (ORDER BY n DESC, lab) - 1 AS idx, count(*) OVER () AS k FROM f)
SELECT w.sample_id, w.measured_at, w.lab, CAST(i.idx AS DOUBLE) AS lab_index,
       list_transform(range(i.k - 1), lambda p: CASE WHEN p = i.idx THEN 1.0 ELSE 0.0 END) AS lab_vector
FROM w JOIN i USING (lab)
"""
