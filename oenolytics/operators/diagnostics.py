"""Model diagnostics as small DataFrames: weights, losses, importances, summaries.

The values come from fitted models (model-sized, never data-sized), named by
feature so no entry is identified by position alone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def coefficient_rows(model, names: list[str]) -> list[tuple[str, float]]:
    """(term, weight) in input units for each feature, then ('intercept', b)."""
    weights = [float(w) for w in model.coefficients.toArray()]
    return list(zip(names, weights)) + [("intercept", float(model.intercept))]


def ranked_coefficients(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """Weights from most negative to most positive (ties by name), with odds ratios exp(w)."""
    pairs = sorted(zip(names, (float(w) for w in model.coefficients.toArray())), key=lambda p: (p[1], p[0]))
    rows = [(i + 1, n, w, math.exp(w) if w < 700 else float("inf")) for i, (n, w) in enumerate(pairs)]
    return frame(spark, rows, [("rank", "int"), ("feature", "string"), ("coefficient", "double"), ("odds_ratio", "double")])


def objective_rows(model) -> list[tuple[int, float]]:
    """(step, objective) from 0 for each recorded optimizer step."""
    return [(i, float(v)) for i, v in enumerate(model.summary.objectiveHistory)]


def importance_rows(model, names: list[str]) -> list[tuple[str, float]]:
    """(feature, share of impurity reduction) for every feature, zeros included."""
    dense = model.featureImportances.toArray()
    return [(n, float(dense[i])) for i, n in enumerate(names)]


def training_summary_row(model) -> dict:
    """Training RMSE, R² and iteration count reported by a linear fit."""
    s = model.summary
    return {"train_rmse": float(s.rootMeanSquaredError), "train_r2": float(s.r2), "total_iterations": int(s.totalIterations)}


def residuals(model, train: DataFrame, label: str = "label", keep: list[str] = ("sample_id",)) -> DataFrame:
    """Each training row's label, prediction and residual = label - prediction."""
    scored = model.transform(train)
    return scored.select(*keep, F.col(label), F.col("prediction"), (F.col(label) - F.col("prediction")).alias("residual"))


def frame(spark: SparkSession, rows: list[tuple], fields: list[tuple[str, str]]) -> DataFrame:
    """A small typed DataFrame from driver-side values."""
    schema = ", ".join(f"{name} {kind}" for name, kind in fields)
    return spark.createDataFrame(rows, schema)
