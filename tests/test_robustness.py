"""Cases in which a job once lost rows or figures: uneven streams, flat vocabularies, NaN, storage layout."""

import glob
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from oenolytics.columns import MEASUREMENTS, PROFILED, QUALITY
from oenolytics.operators import correlation, models, text
from oenolytics.plans import classification, profiling, regression
from oenolytics.session import shared_work_root
from oenolytics.sources.tables import read_cohorts
from oenolytics.streaming import jobs as streams
from tests.compare import check_against_sql
from tests.test_streaming import split_into_files


def test_intake_keeps_all_rows_of_uneven_streams(spark, sf_small):
    sources = {}
    for cohort, files in (("red", 2), ("white", 5)):
        sources[cohort] = tempfile.mkdtemp(prefix="run-")
        split_into_files(f"{sf_small}/wine_{cohort}.parquet", sources[cohort], files)
    work = tempfile.mkdtemp(prefix="run-")
    intake = streams.intake_stream(spark, sources, f"{work}/t", f"{work}/c", files_per_batch=1)
    check_against_sql(intake, streams.STREAMING_DAILY_INTAKE_SQL, sf_small)


def test_top_words_of_a_flat_vocabulary(spark):
    words = spark.range(4000).select(F.concat(F.lit("w"), "id").alias("value"))
    assert text.approx_top_words(words.repartition(3), 100).count() == 100


def test_nan_is_missing(spark):
    rows = [(float(i), float((i * 7) % 11)) for i in range(30)] + [(math.nan, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    known = np.array(rows[:-1])
    expected = np.corrcoef(known[:, 0], known[:, 1])[0, 1]
    one = correlation.target_correlations(df, ["a"], "b").first()
    both = correlation.correlation_matrix(df, ["a", "b"]).where("col_a = 'a' and col_b = 'b'").first()
    for row in (one, both):
        assert row["n_pairs"] == 30 and row["corr"] == pytest.approx(expected, abs=1e-12)


def test_models_do_not_depend_on_input_partitions(spark, sf_small):
    tables = read_cohorts(spark, sf_small)
    found = []
    for parts in (3, 7):
        dealt = {tag: df.repartition(parts) for tag, df in tables.items()}
        results, _ = classification.fit_classifiers(classification.task_frame(dealt, "tasty"), ["forest"])
        found.append(results[0]["auc"])
    assert found[0] == pytest.approx(found[1], abs=1e-9)


def test_job_saves_its_side_tables(spark, sf_small):
    pattern = f"{shared_work_root(spark).removeprefix('file:')}/oenolytics/regress_quality_red/*"
    before = set(glob.glob(pattern))
    main = regression.regress_quality_red(spark, sf_small)
    assert {r["model"] for r in main.collect()} == {"linear", "tree", "gbt"}
    (folder,) = set(glob.glob(pattern)) - before
    assert spark.read.parquet(f"{folder}/quality_correlations").count() == len(PROFILED)
    assert spark.read.parquet(f"{folder}/linear_coefficients").count() == len(MEASUREMENTS) + 1
    for side in ("describe_training_rows", "linear_training_summary", "linear_objective_history", "tree_feature_importances", "training_residuals"):
        assert spark.read.parquet(f"{folder}/{side}").count() > 0


def test_producer_ranks_break_ties_and_need_enough_samples(spark):
    def rows(producer, tasty, others):
        return [("red", producer, 7)] * tasty + [("red", producer, 5)] * others

    data = rows(1, 10, 10) + rows(2, 10, 10) + rows(3, 20, 20) + rows(4, 19, 0) + [("red", None, 9), ("red", 4, None)]
    ranked = profiling.rank_producers(spark.createDataFrame(data, f"cohort string, producer_id long, {QUALITY} int"))
    assert [r["producer_id"] for r in ranked.orderBy("rank").collect()] == [3, 1, 2]


@pytest.mark.parametrize("job", [f"{kind}_{task}" for task in ("tasty", "wine_type") for kind in models.CLASSIFIER_KINDS])
def test_single_classifiers(spark, sf_mid, job):
    (row,) = getattr(classification, job)(spark, sf_mid).collect()
    total = sum(df.dropna(subset=PROFILED).count() for df in read_cohorts(spark, sf_mid).values())
    assert row["n_train"] + row["n_test"] == total and row["auc"] + row["one_minus_auc"] == pytest.approx(1)
    assert row["auc"] > (0.9 if "wine" in job else 0.65)


@pytest.mark.parametrize("job", ["linear_quality", "tree_quality", "forest_quality", "gbt_quality"])
def test_single_regressors_beat_the_mean(spark, sf_mid, job):
    (row,) = getattr(regression, job)(spark, sf_mid).collect()
    mean = next(r for r in regression.baseline_rmse(spark, sf_mid).collect() if "pooled" in tuple(r))
    assert row["test_rmse"] < mean["test_rmse"] and row["test_r2"] > 0


def test_leaderboards_are_in_order(spark, sf_mid):
    aucs = [r["auc"] for r in classification.classifier_leaderboard(spark, sf_mid).orderBy("rank").collect()]
    errors = [r["test_rmse"] for r in regression.regressor_leaderboard(spark, sf_mid).orderBy("rank").collect()]
    assert aucs == sorted(aucs, reverse=True) and errors == sorted(errors) and len(errors) == 5
