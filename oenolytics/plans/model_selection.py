"""Jobs that choose and question a model: which measurements, which tree depth, and whether it ages."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolytics.columns import MEASUREMENTS, POOLED, PROFILED, QUALITY, RED, WHITE
from oenolytics.functions.labels import is_train, key_hash
from oenolytics.operators import diagnostics as diag
from oenolytics.operators import models as M
from oenolytics.operators.boosting import Fit, Trees, boosted_trees
from oenolytics.operators.features import complete_rows
from oenolytics.operators.least_squares import overall_means, product_sums
from oenolytics.operators.metrics import error_aggregates, positive_probability, roc_auc
from oenolytics.plans.classification import TASTY, task_frame
from oenolytics.plans.samples import correct_units
from oenolytics.session import fresh_dir
from oenolytics.sources.tables import read_cohorts, stack_cohorts

FOLDS = 3
DEPTHS = [3, 5, 7]
DEPTH = 5  # of the trees that predict the score


def _quarter(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "quarter")


def _quarter_number(first_day: date) -> int:
    return 4 * first_day.year + (first_day.month + 2) // 3


def backtest_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of boosted trees on each quarter's samples, fitted on what had arrived before the quarter.

    ``mean_rmse`` is the error of always predicting the mean score of the same training rows.
    Quarters before the first arrivals are left out.
    """
    stacked = stack_cohorts(read_cohorts(spark, data_dir))
    frame = M.persist(M.learning_frame(stacked, MEASUREMENTS, F.col(QUALITY), keep=["measured_at", "received_at"]))
    try:
        totals = [F.count("*").alias("n"), F.sum("label").alias("total"), F.sum(F.col("label") * F.col("label")).alias("squares")]
        arrived = frame.groupBy(_quarter("received_at").alias("quarter")).agg(*totals).collect()
        measured = frame.groupBy(_quarter("measured_at").alias("quarter")).agg(*totals).orderBy("quarter").collect()
        baselines = {}
        for test in measured:
            before = [r for r in arrived if r["quarter"] < test["quarter"]]
            if before:
                n_train = sum(r["n"] for r in before)
                mean = sum(r["total"] for r in before) / n_train
                error = test["squares"] / test["n"] - 2 * mean * test["total"] / test["n"] + mean * mean
                baselines[test["quarter"]] = (n_train, test["n"], math.sqrt(max(error, 0.0)))

        earlier = {q: frozenset(_quarter_number(r["quarter"]) for r in arrived if r["quarter"] < q) for q in baselines}
        grouped = frame.select((4 * F.year("received_at") + F.quarter("received_at")).alias("group"), "label", "features")
        models = boosted_trees(grouped, {q: Fit(known, DEPTH) for q, known in earlier.items()}, seed=M.SEED) if earlier else {}

        def test_error(quarter: date, model: Trees) -> float:
            tested = frame.where(_quarter("measured_at") == F.lit(quarter))
            return tested.select("label", model.score(F.col("features")).alias("prediction")).agg(*error_aggregates("label", "prediction")).first()["rmse"]

        errors = M.run_concurrently(spark, models, test_error)
    finally:
        frame.unpersist()
    fields = [("quarter", "date"), ("n_train", "bigint"), ("n_test", "bigint"), ("mean_rmse", "double"), ("test_rmse", "double")]
    return diag.frame(spark, [(q, *baselines[q], errors[q]) for q in baselines], fields)


def tune_tasty_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated AUC of boosted trees by depth; the best is refitted, saved, loaded and tested.

    Folds come from the hash of ``sample_id``, so copies of a sample never stand on both
    sides. Of equal depths the smaller is chosen.
    """
    frame = M.persist(task_frame(read_cohorts(spark, data_dir), TASTY).withColumn("fold", key_hash("sample_id") % FOLDS))
    try:
        counts = M.side_counts(frame)
        M.check_trainable(counts)
        sizes = [sum(n for (side, _), n in counts.items() if side == wanted) for wanted in ("train", "test")]
        train = frame.where("split = 'train'")

        folds = {(d, k): Fit(frozenset(range(FOLDS)) - {k}, d) for d in DEPTHS for k in range(FOLDS)}
        models = boosted_trees(train.select(F.col("fold").cast("int").alias("group"), "label", "features"), folds, logistic=True, seed=M.SEED)

        def fold_auc(key: tuple[int, int], model: Trees) -> float | None:
            return roc_auc(train.where(F.col("fold") == key[1]).select("label", model.score(F.col("features")).alias("score")), "score")

        found = M.run_concurrently(spark, models, fold_auc)
        means = {}
        for depth in DEPTHS:
            known = [found[depth, k] for k in range(FOLDS) if found[depth, k] is not None]
            means[depth] = sum(known) / len(known) if known else None
        best = max(DEPTHS, key=lambda d: (means[d] is not None, means[d] or 0.0, -d))
        path = fresh_dir(spark, "tasty_classifier")
        M.classifier("gbt").setMaxDepth(best).fit(train).save(path)
        tested = GBTClassificationModel.load(path).transform(frame.where("split = 'test'"))
        test_auc = roc_auc(tested.select("label", positive_probability().alias("p1")), "p1")
    finally:
        frame.unpersist()
    fields = [("depth", "int"), ("n_train", "bigint"), ("n_test", "bigint"), ("cv_auc", "double"), ("chosen", "boolean"), ("test_auc", "double")]
    return diag.frame(spark, [(d, *sizes, means[d], d == best, test_auc if d == best else None) for d in DEPTHS], fields)


def _product_sums(rows: DataFrame, columns: list[str]) -> dict[tuple[str, bool], np.ndarray]:
    """Sums of products of all pairs of columns (the first is 1), by cohort and side.

    Columns are centred on their overall means, so that nearly constant ones keep their
    precision.
    """
    means = overall_means(rows, columns)
    centred = rows.select("cohort", "trains", *[(F.col(c) - means[c]).alias(c) for c in columns])
    found = product_sums(centred, {"cohort": "string", "trains": "boolean"}, columns)
    nothing = np.zeros((len(columns) + 1,) * 2)
    return {(c, t): found.get((c, t), nothing) for c in (RED, WHITE) for t in (True, False)}


def _fit_line(products: np.ndarray, chosen: list[int]) -> np.ndarray:
    """Weights that turn a row (1, inputs, target) into its residual, by least squares on the chosen inputs."""
    used = [0, *chosen]
    scale = np.sqrt(np.diag(products)[used])
    scale[scale == 0] = 1.0
    weights = np.linalg.lstsq(products[np.ix_(used, used)] / np.outer(scale, scale), products[used, -1] / scale, rcond=1e-13)[0]
    residual = np.zeros(len(products))
    residual[used], residual[-1] = -weights / scale, 1.0
    return residual


def _r2(products: np.ndarray, residual: np.ndarray) -> float | None:
    spread = products[-1, -1] - products[0, -1] ** 2 / products[0, 0] if products[0, 0] else 0.0
    return float(1 - residual @ products @ residual / spread) if spread > 0 else None


def forward_selection(train: np.ndarray, test: np.ndarray) -> list[tuple[int, float | None, float | None]]:
    """Inputs in the order in which each lowers the squared error most, with R² on both sides so far."""
    chosen: list[int] = []
    steps = []
    left = list(range(1, len(train) - 1))
    while left:
        fits = {k: _fit_line(train, [*chosen, k]) for k in left}
        errors = {k: residual @ train @ residual for k, residual in fits.items()}
        limit = min(errors.values()) + 1e-12 * train[-1, -1]
        best = next(k for k in left if errors[k] <= limit)  # of equal ones the first
        chosen.append(best)
        left.remove(best)
        steps.append((best, _r2(train, fits[best]), _r2(test, fits[best])))
    return steps


def select_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements in the order of what each adds to a linear fit of the score, per cohort and pooled.

    Unit slips are corrected first. All fits follow from sums of products, so the tables are
    read twice, however many measurements there are.
    """
    corrected = complete_rows(correct_units(stack_cohorts(read_cohorts(spark, data_dir))), PROFILED)
    sums = _product_sums(corrected.select("cohort", is_train().alias("trains"), *PROFILED), PROFILED)
    rows = []
    for name, cohorts in {RED: [RED], WHITE: [WHITE], POOLED: [RED, WHITE]}.items():
        train, test = (sum(sums[c, side] for c in cohorts) for side in (True, False))
        if not train[0, 0]:
            raise ValueError(f"the training side of {name} is empty")
        for step, (k, train_r2, test_r2) in enumerate(forward_selection(train, test), 1):
            rows.append((name, step, MEASUREMENTS[k - 1], train_r2, test_r2))
    fields = [("cohort", "string"), ("step", "int"), ("measurement", "string"), ("train_r2", "double"), ("test_r2", "double")]
    return diag.frame(spark, rows, fields)
