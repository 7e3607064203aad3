"""Regression jobs: predict the sensory score from the 11 measurements.

As for classification, one persisted learning frame per job feeds every fit.
Errors are unrounded and unclipped; R² takes SST about the mean of the rows
it is measured on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolytics.columns import MEASUREMENTS, POOLED, PROFILED, QUALITY, RED, WHITE
from oenolytics.functions.labels import is_train, threshold_label
from oenolytics.operators import correlation, diagnostics as diag, models as M, profile
from oenolytics.operators.metrics import errors_by_side, roc_auc
from oenolytics.plans.presentation import rounded, rounded_sql
from oenolytics.plans.results import JobResult
from oenolytics.plans.sql_parts import STACKED, TRAIN_PREDICATE
from oenolytics.sources.tables import by_cohort, read_cohort, read_cohorts, stack_cohorts


def score_frame(stacked: DataFrame) -> DataFrame:
    """Learning frame with the score as a real-valued label."""
    return M.learning_frame(stacked, MEASUREMENTS, F.col(QUALITY))


def inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three inputs the per-input diagnostics report on: red, white and pooled."""
    tables = read_cohorts(spark, data_dir)
    return {RED: stack_cohorts({RED: tables[RED]}), WHITE: stack_cohorts({WHITE: tables[WHITE]}), POOLED: stack_cohorts(tables)}


def fit_regressors(frame: DataFrame, kinds: list[str], seed: int = M.SEED) -> tuple[list[dict], dict]:
    """Fit each regressor on the training side; errors on both sides from one aggregate each."""
    frame = M.persist(frame)
    try:
        counts = M.side_counts(frame)
        M.check_trainable(counts, classes=None)
        n_train = sum(n for (s, _), n in counts.items() if s == "train")
        n_test = sum(n for (s, _), n in counts.items() if s == "test")
        train = frame.filter(F.col("split") == "train")

        def fit_one(kind, _):
            model = M.regressor(kind, seed=seed).fit(train)
            return model, errors_by_side(model.transform(frame), "label", "prediction")

        done = M.run_concurrently(frame.sparkSession, {k: None for k in kinds}, fit_one)
        results, fitted = [], {}
        for kind in kinds:
            model, sides = done[kind]
            fitted[kind] = model
            tr, te = sides.get("train", {}), sides.get("test", {})
            results.append({
                "model": kind, "n_train": n_train, "n_test": n_test,
                "train_rmse": tr.get("rmse"), "test_rmse": te.get("rmse"), "test_r2": te.get("r2"),
            })
        return results, fitted
    finally:
        frame.unpersist()


def regress_job(spark: SparkSession, stacked: DataFrame, residual_rows: bool = False) -> JobResult:
    """Correlate, summarise, then compare linear, tree and boosted regressors.

    Side tables: correlations with the score, a summary of each column over
    the training rows, the linear model's training summary, coefficients and
    objective history, the tree's feature importances and, on request, the
    linear model's training residuals.
    """
    results, fitted = fit_regressors(score_frame(stacked), M.REGRESSOR_KINDS)
    linear, tree = fitted["linear"], fitted["tree"]
    fields = [("model", "string"), ("n_train", "bigint"), ("n_test", "bigint"), ("test_rmse", "double"), ("test_r2", "double")]
    main = diag.frame(spark, [tuple(r[k] for k, _ in fields) for r in results], fields)
    summary = diag.training_summary_row(linear)
    sides = {
        "quality_correlations": correlation.target_correlations(stacked, PROFILED, QUALITY),
        "describe_training_rows": profile.describe_columns(stacked.filter(is_train()), PROFILED),
        "linear_training_summary": diag.frame(
            spark, [(results[0]["n_train"], summary["train_rmse"], summary["train_r2"], summary["total_iterations"])],
            [("n_train", "bigint"), ("train_rmse", "double"), ("train_r2", "double"), ("total_iterations", "int")]),
        "linear_coefficients": diag.frame(spark, diag.coefficient_rows(linear, MEASUREMENTS), [("term", "string"), ("coefficient", "double")]),
        "linear_objective_history": diag.frame(spark, diag.objective_rows(linear), [("step", "int"), ("objective", "double")]),
        "tree_feature_importances": diag.frame(spark, diag.importance_rows(tree, MEASUREMENTS), [("feature", "string"), ("importance", "double")]),
    }
    if residual_rows:
        train = score_frame(stacked).filter(F.col("split") == "train")
        sides["training_residuals"] = diag.residuals(linear, train)
    return JobResult(main, sides)


def regress_quality_red(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate red measurements with the score, then compare three regressors."""
    return regress_job(spark, stack_cohorts({RED: read_cohort(spark, data_dir, RED)}), residual_rows=True).saved(spark, "regress_quality_red")


def regress_quality_white(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate white measurements with the score, then compare three regressors."""
    return regress_job(spark, stack_cohorts({WHITE: read_cohort(spark, data_dir, WHITE)})).saved(spark, "regress_quality_white")


def regress_quality_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack both cohorts, then compare three regressors of the score."""
    return regress_job(spark, stack_cohorts(read_cohorts(spark, data_dir))).saved(spark, "regress_quality_pooled")


def _single(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    results, _ = fit_regressors(score_frame(stack_cohorts(read_cohorts(spark, data_dir))), [kind])
    fields = [("n_train", "bigint"), ("n_test", "bigint"), ("train_rmse", "double"), ("test_rmse", "double"), ("test_r2", "double")]
    return diag.frame(spark, [tuple(results[0][k] for k, _ in fields)], fields)


def linear_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out error of the elastic-net model on stacked cohorts."""
    return _single(spark, data_dir, "linear")


def tree_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out error of a regression tree on stacked cohorts."""
    return _single(spark, data_dir, "tree")


def gbt_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out error of boosted regression trees on stacked cohorts."""
    return _single(spark, data_dir, "gbt")


def forest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out error of a random-forest regression on stacked cohorts."""
    return _single(spark, data_dir, "forest")


def regressor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four regressors and the training-mean floor on one shared split, ranked by held-out RMSE."""
    stacked = stack_cohorts(read_cohorts(spark, data_dir))
    results, _ = fit_regressors(score_frame(stacked), M.ALL_REGRESSOR_KINDS)
    floor = baseline_errors(score_frame(stacked).withColumn("cohort", F.lit(POOLED)))
    scores = [(r["model"], r["test_rmse"]) for r in results]
    scores.append(("mean", floor.filter(F.col("cohort") == POOLED).first()["test_rmse"]))
    ordered = sorted(scores, key=lambda p: (p[1] if p[1] is not None else float("inf"), p[0]))
    rows = [(i + 1, m, v) for i, (m, v) in enumerate(ordered)]
    return diag.frame(spark, rows, [("rank", "int"), ("model", "string"), ("test_rmse", "double")])


def score_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out stacked sample with its boosted-trees score prediction."""
    frame = score_frame(stack_cohorts(read_cohorts(spark, data_dir)))
    M.check_trainable(M.side_counts(frame), classes=None)
    model = M.regressor("gbt").fit(frame.filter(F.col("split") == "train"))
    scored = model.transform(frame.filter(F.col("split") == "test"))
    return scored.select("sample_id", "cohort", F.col("label").cast("int").alias(QUALITY), "prediction")


def _per_input(spark: SparkSession, data_dir: str, kind: str) -> list[tuple[str, object]]:
    """Fit one model kind on each input (red, white, pooled), the three fits side by side."""

    def fit_one(name, stacked):
        frame = M.persist(score_frame(stacked))
        try:
            M.check_trainable(M.side_counts(frame), classes=None)
            return M.regressor(kind).fit(frame.filter(F.col("split") == "train"))
        finally:
            frame.unpersist()

    fitted = M.run_concurrently(spark, inputs(spark, data_dir), fit_one)
    return list(fitted.items())


def linear_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE, R² and iteration count of the elastic-net fit per input."""
    rows = []
    for name, model in _per_input(spark, data_dir, "linear"):
        s = diag.training_summary_row(model)
        rows.append((name, model.summary.numInstances, s["train_rmse"], s["train_r2"], s["total_iterations"]))
    return diag.frame(spark, rows, [("input", "string"), ("n_train", "bigint"), ("train_rmse", "double"),
                                    ("train_r2", "double"), ("total_iterations", "int")])


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net weight of each measurement and the intercept, in input units, per input."""
    rows = []
    for name, model in _per_input(spark, data_dir, "linear"):
        rows += [(name, t, c) for t, c in diag.coefficient_rows(model, MEASUREMENTS)]
    return diag.frame(spark, rows, [("input", "string"), ("term", "string"), ("coefficient", "double")])


def linear_objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net training objective at each optimizer step, per input."""
    rows = []
    for name, model in _per_input(spark, data_dir, "linear"):
        rows += [(name, s, o) for s, o in diag.objective_rows(model)]
    return diag.frame(spark, rows, [("input", "string"), ("step", "int"), ("objective", "double")])


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measurement's share of a regression tree's impurity reduction, per input."""
    rows = []
    for name, model in _per_input(spark, data_dir, "tree"):
        rows += [(name, f, v) for f, v in diag.importance_rows(model, MEASUREMENTS)]
    return diag.frame(spark, rows, [("input", "string"), ("feature", "string"), ("importance", "double")])


def training_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score minus elastic-net prediction for every red training row."""
    frame = score_frame(stack_cohorts({RED: read_cohort(spark, data_dir, RED)}))
    M.check_trainable(M.side_counts(frame), classes=None)
    train = frame.filter(F.col("split") == "train")
    model = M.regressor("linear").fit(train)
    out = diag.residuals(model, train)
    return out.select("sample_id", F.col("label").cast("int").alias(QUALITY), "prediction", "residual")


def baseline_errors(frame: DataFrame) -> DataFrame:
    """Held-out error of predicting the training mean, per cohort of ``frame``.

    The per-cohort training means form a table of one row per cohort, joined
    back by broadcast (its size is the number of cohorts, not of rows).
    """
    means = frame.filter(F.col("split") == "train").groupBy("cohort").agg(F.avg("label").alias("train_mean"))
    test = frame.filter(F.col("split") == "test").join(F.broadcast(means), "cohort")
    err = F.col("label") - F.col("train_mean")
    return test.groupBy("cohort").agg(
        F.first("train_mean").alias("train_mean"),
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("test_rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.count(F.lit(1)) * F.var_pop("label"))).alias("test_r2"),
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the training-mean prediction for red, white and pooled.

    Each row is read once and counted under its cohort and under 'pooled'.
    """
    stacked = stack_cohorts(read_cohorts(spark, data_dir)).filter(F.col(QUALITY).isNotNull())
    rows = stacked.select(
        F.explode(F.array(F.col("cohort"), F.lit(POOLED))).alias("cohort"),
        F.when(is_train(), "train").otherwise("test").alias("split"),
        F.col(QUALITY).cast("double").alias("label"),
    )
    return rounded(baseline_errors(rows).select("cohort", "train_mean", "n_test", "test_rmse", "test_r2"))


BASELINE_RMSE_SQL = rounded_sql(f"""
WITH s AS (SELECT cohort, sample_id, CAST(quality AS DOUBLE) AS y FROM {STACKED} WHERE quality IS NOT NULL),
r AS (SELECT cohort, sample_id, y FROM s UNION ALL SELECT 'pooled' AS cohort, sample_id, y FROM s),
m AS (SELECT cohort, avg(y) AS train_mean FROM r WHERE {TRAIN_PREDICATE} GROUP BY cohort)
SELECT cohort, m.train_mean, count(*) AS n_test, sqrt(avg((y - m.train_mean) ^ 2)) AS test_rmse,
       1 - sum((y - m.train_mean) ^ 2) / (count(*) * var_pop(y)) AS test_r2
FROM r JOIN m USING (cohort) WHERE NOT ({TRAIN_PREDICATE}) GROUP BY cohort, m.train_mean
""", ["train_mean", "test_rmse", "test_r2"])


def alcohol_auc_tasty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well alcohol alone ranks samples with a score of at least 7 above the rest, per cohort."""
    rows = []
    for tag, df in read_cohorts(spark, data_dir).items():
        scored = df.filter(F.col("alcohol").isNotNull() & F.col(QUALITY).isNotNull()).select(
            F.col("alcohol"), threshold_label(QUALITY).cast("double").alias("label")
        )
        c = scored.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
        auc = roc_auc(scored, "alcohol", class_counts=(c["p"], c["n"]))
        rows.append((tag, c["p"], c["n"], auc, None if auc is None else 1.0 - auc))
    return rounded(diag.frame(spark, rows, [("cohort", "string"), ("n_pos", "bigint"), ("n_neg", "bigint"),
                                            ("auc", "double"), ("one_minus_auc", "double")]))


ALCOHOL_AUC_TASTY_SQL = rounded_sql(f"""
WITH s AS (SELECT cohort, alcohol AS x, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS y
           FROM {STACKED} WHERE alcohol IS NOT NULL AND quality IS NOT NULL),
g AS (SELECT cohort, x, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY cohort, x),
c AS (SELECT cohort, pos, neg,
             coalesce(sum(neg) OVER (PARTITION BY cohort ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g),
t AS (SELECT cohort, sum(pos) AS n_pos, sum(neg) AS n_neg, sum(pos * (below + neg / 2.0)) AS u FROM c GROUP BY cohort)
SELECT cohort, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc,
       1 - CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS one_minus_auc
FROM t
""", ["auc", "one_minus_auc"])


def elastic_net_line(df: DataFrame, x: str, y: str, reg: float = 0.3, mix: float = 0.8) -> DataFrame:
    """Closed form of the converged elastic-net line of y on one standardized x.

    slope = sign(r)·max(|r| - λα/σy, 0) / (1 + λ(1-α)/σy) · σy/σx, intercept =
    mean(y) - slope·mean(x), with Pearson r and population deviations; one
    aggregate over complete (x, y) pairs.
    """
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(F.col(y).cast("double")).alias("my"),
        F.stddev_pop(x).alias("sx"), F.stddev_pop(F.col(y).cast("double")).alias("sy"),
        F.try_divide(F.regr_sxy(F.col(y), F.col(x)), F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x)))).alias("r"),
    )
    shrunk = F.greatest(F.abs("r") - F.lit(reg * mix) / F.col("sy"), F.lit(0.0))
    slope = F.when(
        shrunk > 0, F.signum("r") * shrunk / (F.lit(1.0) + F.lit(reg * (1 - mix)) / F.col("sy")) * F.col("sy") / F.col("sx")
    ).otherwise(F.lit(0.0))
    return stats.select("n", slope.alias("slope"), "mx", "my").select(
        "n", "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept")
    )


def alcohol_elastic_net_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged elastic-net line of score on alcohol alone, per cohort, over training rows."""
    tables = {tag: df.filter(is_train()) for tag, df in read_cohorts(spark, data_dir).items()}
    return rounded(by_cohort(tables, lambda df: elastic_net_line(df, "alcohol", QUALITY)))


ALCOHOL_ELASTIC_NET_LINE_SQL = rounded_sql(f"""
WITH s AS (SELECT cohort, alcohol AS x, CAST(quality AS DOUBLE) AS y FROM {STACKED}
           WHERE {TRAIN_PREDICATE} AND alcohol IS NOT NULL AND quality IS NOT NULL),
a AS (SELECT cohort, count(*) AS n, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
             corr(y, x) AS r FROM s GROUP BY cohort),
b AS (SELECT *, coalesce(sign(r) * greatest(abs(r) - 0.3 * 0.8 / sy, 0) / (1 + 0.3 * 0.2 / sy) * sy / sx, 0) AS slope FROM a)
SELECT cohort, n, slope, my - slope * mx AS intercept FROM b
""", ["slope", "intercept"])
