"""Classification jobs: predict a score of at least 7, or tell red from white.

Every job builds one learning frame (complete rows, hash split, label and
feature vector), persists it once and fits all of its models on the same
training rows; AUC is measured on the held-out rows by probability of class 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolytics.columns import MEASUREMENTS, QUALITY, RED, WHITE
from oenolytics.functions.labels import category_label, threshold_label
from oenolytics.operators import diagnostics as diag
from oenolytics.operators import models as M
from oenolytics.operators import profile
from oenolytics.operators.metrics import positive_probability, positive_raw_score, roc_auc, with_positive_share
from oenolytics.plans.results import JobResult
from oenolytics.sources.tables import read_cohort, read_cohorts, stack_cohorts

TASTY = "tasty"
WINE_TYPE = "wine_type"


def task_spec(task: str) -> tuple[Column, list[str]]:
    """Label expression and feature list of a task.

    'tasty': 1 when the score is at least 7; the score itself is never a feature.
    'wine_type': 1 for red rows; the score is a fair feature there.
    """
    if task == TASTY:
        return threshold_label(QUALITY), MEASUREMENTS
    if task == WINE_TYPE:
        return category_label("cohort", RED), MEASUREMENTS + [QUALITY]
    raise ValueError(f"unknown task {task!r}")


def task_frame(tables: dict[str, DataFrame], task: str) -> DataFrame:
    label, features = task_spec(task)
    return M.learning_frame(stack_cohorts(tables), features, label)


def fit_classifiers(frame: DataFrame, kinds: list[str], seed: int = M.SEED) -> tuple[list[dict], dict]:
    """Fit each classifier on the training side and measure its held-out AUC.

    Returns one dict per model (model, n_train, n_test, auc, one_minus_auc)
    and the fitted models by kind.
    """
    frame = M.persist(frame)
    try:
        counts = M.side_counts(frame)
        M.check_trainable(counts)
        n_train = sum(n for (s, _), n in counts.items() if s == "train")
        n_test = sum(n for (s, _), n in counts.items() if s == "test")
        train = frame.filter(F.col("split") == "train")
        test = frame.filter(F.col("split") == "test")
        test_classes = (counts.get(("test", 1.0), 0), counts.get(("test", 0.0), 0))

        def fit_one(kind, _):
            model = M.classifier(kind, seed=seed).fit(train)
            return model, roc_auc(with_positive_share(model, test, "p1"), "p1", class_counts=test_classes)

        done = M.run_concurrently(frame.sparkSession, {k: None for k in kinds}, fit_one)
        results, fitted = [], {}
        for kind in kinds:
            model, auc = done[kind]
            fitted[kind] = model
            results.append({
                "model": kind, "n_train": n_train, "n_test": n_test,
                "auc": auc, "one_minus_auc": None if auc is None else 1.0 - auc,
            })
        return results, fitted
    finally:
        frame.unpersist()


COMPARISON_FIELDS = [("model", "string"), ("n_train", "bigint"), ("n_test", "bigint"), ("auc", "double"), ("one_minus_auc", "double")]
SINGLE_FIELDS = COMPARISON_FIELDS[1:]


def _comparison(spark, results) -> DataFrame:
    return diag.frame(spark, [tuple(r[k] for k, _ in COMPARISON_FIELDS) for r in results], COMPARISON_FIELDS)


def _history(spark, model) -> DataFrame:
    return diag.frame(spark, diag.objective_rows(model), [("step", "int"), ("objective", "double")])


def classify_job(spark: SparkSession, tables: dict[str, DataFrame], task: str, profile_cohort: bool = False) -> JobResult:
    """Compare four classifiers on one task; side tables hold the diagnostics.

    With ``profile_cohort`` (a single cohort), the score profile comes along:
    distinct score count, score histogram, score by label crosstab and score summary.
    """
    results, fitted = fit_classifiers(task_frame(tables, task), M.CLASSIFIER_KINDS)
    _, features = task_spec(task)
    sides = {
        "ranked_logistic_coefficients": diag.ranked_coefficients(spark, fitted["logistic"], features),
        "logistic_objective_history": _history(spark, fitted["logistic"]),
    }
    if profile_cohort:
        (df,) = tables.values()
        sides.update({
            "distinct_quality_count": profile.distinct_count(df, QUALITY),
            "quality_histogram": profile.value_counts(df, QUALITY),
            "quality_tasty_crosstab": profile.crosstab(df, QUALITY, threshold_label(QUALITY), [0, 1], ["n_tasty_0", "n_tasty_1"]),
            "describe_quality": profile.describe_column(df, QUALITY),
        })
    return JobResult(_comparison(spark, results), sides)


def classify_tasty_red(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile red samples, then compare four classifiers for a score of at least 7."""
    return classify_job(spark, {RED: read_cohort(spark, data_dir, RED)}, TASTY, profile_cohort=True).saved(spark, "classify_tasty_red")


def classify_tasty_white(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile white samples, then compare four classifiers for a score of at least 7."""
    return classify_job(spark, {WHITE: read_cohort(spark, data_dir, WHITE)}, TASTY, profile_cohort=True).saved(spark, "classify_tasty_white")


def classify_tasty_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack both cohorts and compare four classifiers for a score of at least 7."""
    return classify_job(spark, read_cohorts(spark, data_dir), TASTY).saved(spark, "classify_tasty_pooled")


def classify_wine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four classifiers telling red (1) from white (0), each row tagged by its own table."""
    return classify_job(spark, read_cohorts(spark, data_dir), WINE_TYPE).saved(spark, "classify_wine_type")


def _single(spark: SparkSession, data_dir: str, task: str, kind: str) -> DataFrame:
    results, _ = fit_classifiers(task_frame(read_cohorts(spark, data_dir), task), [kind])
    return diag.frame(spark, [tuple(results[0][k] for k, _ in SINGLE_FIELDS)], SINGLE_FIELDS)


def logistic_tasty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of logistic regression for a score of at least 7 on stacked cohorts."""
    return _single(spark, data_dir, TASTY, "logistic")


def tree_tasty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of a decision tree for a score of at least 7 on stacked cohorts."""
    return _single(spark, data_dir, TASTY, "tree")


def forest_tasty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of a random forest for a score of at least 7 on stacked cohorts."""
    return _single(spark, data_dir, TASTY, "forest")


def gbt_tasty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of boosted trees for a score of at least 7 on stacked cohorts."""
    return _single(spark, data_dir, TASTY, "gbt")


def logistic_wine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of logistic regression telling red from white."""
    return _single(spark, data_dir, WINE_TYPE, "logistic")


def tree_wine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of a decision tree telling red from white."""
    return _single(spark, data_dir, WINE_TYPE, "tree")


def forest_wine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of a random forest telling red from white."""
    return _single(spark, data_dir, WINE_TYPE, "forest")


def gbt_wine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of boosted trees telling red from white."""
    return _single(spark, data_dir, WINE_TYPE, "gbt")


def classifier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four classifiers for a score of at least 7 on one shared split, ranked by held-out AUC."""
    results, _ = fit_classifiers(task_frame(read_cohorts(spark, data_dir), TASTY), M.CLASSIFIER_KINDS)
    ordered = sorted(results, key=lambda r: (-(r["auc"] if r["auc"] is not None else float("-inf")), r["model"]))
    rows = [(i + 1, r["model"], r["auc"]) for i, r in enumerate(ordered)]
    return diag.frame(spark, rows, [("rank", "int"), ("model", "string"), ("auc", "double")])


def _fit_logistic(spark: SparkSession, data_dir: str, task: str):
    frame = M.persist(task_frame(read_cohorts(spark, data_dir), task))
    try:
        M.check_trainable(M.side_counts(frame))
        model = M.classifier("logistic").fit(frame.filter(F.col("split") == "train"))
    finally:
        frame.unpersist()
    return model


def ranked_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic weights for a score of at least 7, most negative first, with odds ratios."""
    return diag.ranked_coefficients(spark, _fit_logistic(spark, data_dir, TASTY), MEASUREMENTS)


def logistic_objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss per optimizer step for the 'tasty' and 'wine_type' tasks."""
    rows = []
    for task in (TASTY, WINE_TYPE):
        rows += [(task, step, obj) for step, obj in diag.objective_rows(_fit_logistic(spark, data_dir, task))]
    return diag.frame(spark, rows, [("task", "string"), ("step", "int"), ("objective", "double")])


def score_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out stacked sample scored by the logistic model: raw score, probability, class."""
    frame = task_frame(read_cohorts(spark, data_dir), TASTY)
    M.check_trainable(M.side_counts(frame))
    model = M.classifier("logistic").fit(frame.filter(F.col("split") == "train"))
    scored = model.transform(frame.filter(F.col("split") == "test"))
    return scored.select(
        "sample_id", "cohort", F.col("label").cast("int").alias("label"),
        positive_raw_score().alias("raw_score"), positive_probability().alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )
