"""Learning jobs: exact metrics against brute force and SQL, fitted models against
independent solutions, and the properties every fit must keep."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from oenolytics.columns import MEASUREMENTS, PROFILED, QUALITY
from oenolytics.operators import models as M
from oenolytics.operators.features import assemble
from oenolytics.operators.metrics import roc_auc, with_positive_share
from oenolytics.plans import classification as C
from oenolytics.plans import regression as R
from tests.compare import check_against_sql


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_counts_ties_half(spark):
    rng = np.random.default_rng(7)
    scores = [float(x) for x in rng.integers(0, 12, 300)]
    labels = [int(x) for x in rng.integers(0, 2, 300)]
    df = spark.createDataFrame(list(zip(scores, [float(y) for y in labels])), "s double, label double")
    assert roc_auc(df, "s") == pytest.approx(brute_auc(scores, labels), abs=1e-12)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.2, 1.0)], "s double, label double")
    assert roc_auc(df, "s") is None


def test_auc_by_probability_not_by_leaf_count(spark):
    # A tree leaf's raw score is a class count; only probabilities rank across leaves.
    df = spark.createDataFrame([(0.1, 0.0), (0.8, 1.0)], "p1 double, label double")
    assert roc_auc(df, "p1") == 1.0


@pytest.mark.parametrize("job,sql", [
    (R.alcohol_auc_tasty, R.ALCOHOL_AUC_TASTY_SQL),
    (R.baseline_rmse, R.BASELINE_RMSE_SQL),
    (R.alcohol_elastic_net_line, R.ALCOHOL_ELASTIC_NET_LINE_SQL),
], ids=["alcohol_auc_tasty", "baseline_rmse", "alcohol_elastic_net_line"])
def test_closed_form_jobs_match_sql(spark, sf_mid, job, sql):
    check_against_sql(job(spark, sf_mid), sql, sf_mid)


def test_elastic_net_closed_form_matches_a_converged_fit(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 7), [3, 5, 4, 6, 8, 7])], "x double, y double")
    line = R.elastic_net_line(df, "x", "y").first()
    assert line["slope"] == pytest.approx(0.719893, abs=1e-6)
    assert line["intercept"] == pytest.approx(2.980374, abs=1e-6)
    fit = LinearRegression(regParam=0.3, elasticNetParam=0.8, maxIter=200, tol=1e-12, labelCol="y").fit(assemble(df, ["x"]))
    assert float(fit.coefficients[0]) == pytest.approx(line["slope"], abs=1e-6)
    assert float(fit.intercept) == pytest.approx(line["intercept"], abs=1e-6)


def test_logistic_link_and_polarity(spark, sf_small):
    scored = C.score_classifier(spark, sf_small).collect()
    assert scored
    for r in scored:
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-r["raw_score"])), abs=1e-12)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
    # Positive class is 'score at least 7': higher probability for those rows on average.
    pos = [r["probability"] for r in scored if r["label"] == 1]
    neg = [r["probability"] for r in scored if r["label"] == 0]
    assert sum(pos) / len(pos) > sum(neg) / len(neg)


def test_logistic_matches_newton_solution_when_converged(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=400)
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.5 + 1.5 * x)))).astype(float)
    df = assemble(spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, label double"), ["x"])
    est = M.classifier("logistic").setMaxIter(100).setTol(1e-12)
    model = est.fit(df)
    X = np.column_stack([np.ones_like(x), x])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ w))
        w += np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
    assert float(model.intercept) == pytest.approx(w[0], abs=1e-5)
    assert float(model.coefficients[0]) == pytest.approx(w[1], abs=1e-5)


def test_classify_tasty_pooled(spark, sf_mid):
    rows = {r["model"]: r for r in C.classify_tasty_pooled(spark, sf_mid).collect()}
    assert set(rows) == {"logistic", "tree", "forest", "gbt"}
    for r in rows.values():
        assert r["auc"] > 0.7
        assert r["one_minus_auc"] == pytest.approx(1 - r["auc"])


def test_classify_wine_type_counts_add_up(spark, sf_mid):
    red = spark.read.parquet(f"{sf_mid}/wine_red.parquet").dropna(subset=M.PROFILED).count()
    white = spark.read.parquet(f"{sf_mid}/wine_white.parquet").dropna(subset=M.PROFILED).count()
    rows = C.classify_wine_type(spark, sf_mid).collect()
    for r in rows:
        assert r["n_train"] + r["n_test"] == red + white
        assert r["auc"] > 0.9


def test_leaky_feature_would_be_perfect_but_is_excluded(spark, sf_small):
    _, features = C.task_spec(C.TASTY)
    assert "quality" not in features


def test_regress_red_beats_the_mean_and_has_diagnostics(spark, sf_mid):
    red = spark.read.parquet(f"{sf_mid}/wine_red.parquet")
    result = R.regress_job(spark, R.stack_cohorts({"red": red}), residual_rows=True)
    floor = R.baseline_errors(R.score_frame(R.stack_cohorts({"red": red}))).first()["test_rmse"]
    for r in result.main.collect():
        assert r["test_rmse"] < floor
    imp = result.sides["tree_feature_importances"].collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    summary = result.sides["linear_training_summary"].first()
    res = result.sides["training_residuals"].agg(F.sqrt(F.avg(F.col("residual") ** 2)), F.avg("residual")).first()
    assert res[0] == pytest.approx(summary["train_rmse"], rel=1e-9)
    assert abs(res[1]) < 0.05
    hist = [r["objective"] for r in result.sides["linear_objective_history"].orderBy("step").collect()]
    assert hist[-1] <= hist[0] and len(hist) <= 11


def test_regressor_leaderboard_ranks_the_mean_last(spark, sf_mid):
    rows = R.regressor_leaderboard(spark, sf_mid).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[-1]["model"] == "mean"


def test_training_summary_identity(spark, sf_small):
    for r in R.linear_training_summary(spark, sf_small).collect():
        assert 1 <= r["total_iterations"] <= 11
        assert r["train_r2"] <= 1.0


def test_empty_training_side_is_rejected():
    with pytest.raises(ValueError):
        M.check_trainable({("test", 0.0): 3})
    with pytest.raises(ValueError):
        M.check_trainable({("train", 0.0): 3})


def golden_scores(spark):
    counts = {3: 10, 4: 53, 5: 681, 6: 638, 7: 199, 8: 18}
    rows = [(q,) for q, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "quality int")


def test_golden_score_profile(spark):
    from oenolytics.functions.labels import threshold_label
    from oenolytics.operators import profile
    df = golden_scores(spark)
    d = profile.describe_column(df, "quality").first()
    assert d["n"] == 1599 and d["min"] == 3 and d["max"] == 8
    assert d["mean"] == pytest.approx(5.6360225140712945, abs=1e-12)
    assert d["stddev"] == pytest.approx(0.8075694397347051, abs=1e-12)
    assert profile.distinct_count(df, "quality").first()[0] == 6
    flags = {r["t"]: r["n"] for r in profile.value_counts(df.select(threshold_label("quality").alias("t")), "t").collect()}
    assert flags == {1: 217, 0: 1382}


def test_golden_boosted_trees_on_separable_scores(spark):
    from oenolytics.functions.labels import threshold_label
    df = golden_scores(spark).select(F.col("quality").cast("double").alias("q"), threshold_label("quality").cast("double").alias("label"))
    model = M.classifier("gbt").fit(assemble(df, ["q"]))
    neg = model.transform(assemble(df.filter("label = 0").limit(1), ["q"])).first()
    assert float(neg["rawPrediction"][0]) == pytest.approx(1.32590267922033, abs=1e-9)
    assert float(neg["probability"][0]) == pytest.approx(0.93412217565278, abs=1e-9)


def test_forest_probability_is_mean_of_tree_shares(spark, sf_small):
    frame = C.task_frame(C.read_cohorts(spark, sf_small), C.TASTY)
    model = M.classifier("forest").fit(frame.filter("split = 'train'"))
    for r in with_positive_share(model, frame.filter("split = 'test'"), "p1").limit(20).collect():
        shares = [tree.predict(r["features"]) for tree in model.trees]
        assert len(shares) == 20 and r["p1"] == pytest.approx(sum(shares) / 20.0, abs=1e-12)


def test_every_leaf_of_a_tree_classifier_keeps_its_share(spark):
    # Made-up scores: both halves are mostly 0, yet not equally often.
    rows = spark.createDataFrame([(float(x), float(k < 1 + 3 * x)) for x in (0, 1) for k in range(10)], "x double, label double")
    frame = assemble(rows, ["x"])
    scored = with_positive_share(M.classifier("tree").fit(frame), frame, "p1")
    assert {(r["x"], r["p1"]) for r in scored.collect()} == {(0.0, 0.1), (1.0, 0.4)}


def test_multi_step_jobs_produce_their_side_tables(spark, sf_small):
    red = {"red": C.read_cohort(spark, sf_small, "red")}
    result = C.classify_job(spark, red, C.TASTY, profile_cohort=True)
    assert set(result.sides) == {
        "ranked_logistic_coefficients", "logistic_objective_history", "distinct_quality_count",
        "quality_histogram", "quality_tasty_crosstab", "describe_quality",
    }
    for df in result.sides.values():
        assert df.count() > 0
    ranks = [r["rank"] for r in result.sides["ranked_logistic_coefficients"].orderBy("rank").collect()]
    assert ranks == list(range(1, 12))
    regress = R.regress_job(spark, R.stack_cohorts(red), residual_rows=True)
    assert {"quality_correlations", "describe_training_rows", "linear_training_summary", "linear_coefficients",
            "linear_objective_history", "tree_feature_importances", "training_residuals"} == set(regress.sides)
    assert regress.sides["linear_coefficients"].count() == 12


def test_concurrent_fits_keep_order_and_raise_failures(spark):
    got = M.run_concurrently(spark, {"b": 2, "a": 1, "c": 3}, lambda k, v: (k, v * 10))
    assert list(got) == ["b", "a", "c"] and got["a"] == ("a", 10)

    def fail(k, v):
        if k == "bad":
            raise ValueError("no rows")
        return v

    with pytest.raises(ValueError, match="no rows"):
        M.run_concurrently(spark, {"ok": 1, "bad": 2}, fail)


def test_large_learning_frames_get_more_partitions(spark, monkeypatch):
    rows = spark.range(2000).selectExpr("id AS sample_id", "'red' AS cohort", "id AS measured_at", *[f"double(id) AS {c}" for c in PROFILED])
    assert M.learning_frame(rows, MEASUREMENTS, F.col(QUALITY)).rdd.getNumPartitions() == 16
    monkeypatch.setattr(M, "PARTITION_ROWS", 100)
    frame = M.learning_frame(rows, MEASUREMENTS, F.col(QUALITY))
    assert frame.rdd.getNumPartitions() == 20 and frame.count() == 2000
