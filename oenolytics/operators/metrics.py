"""Held-out metrics: ROC AUC by exact ranks, RMSE and R²."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive_probability(col: str = "probability") -> Column:
    """P(label = 1) from a classifier's probability vector."""
    return vector_to_array(F.col(col))[1]


def with_positive_share(model: Model, rows: DataFrame, name: str) -> DataFrame:
    """Rows scored by a fitted classifier, with P(label = 1) in the column ``name``."""
    scored = model.transform(rows)
    return scored.withColumn(name, positive_probability() if "probability" in scored.columns else F.col("prediction"))


def positive_raw_score(col: str = "rawPrediction") -> Column:
    """The raw score of class 1 (the margin for logistic regression)."""
    return vector_to_array(F.col(col))[1]


def roc_auc(scored: DataFrame, score: str, label: str = "label", class_counts: tuple[int, int] | None = None) -> float | None:
    """Area under the ROC curve: ties count half; null with only one class.

    Uses MLlib's evaluator without down-sampling (``numBins=0``): scores are
    grouped, range-sorted across partitions and scanned with per-partition
    prefix counts, so no step holds all scores in one task. ``class_counts``
    (positives, negatives), when already known, saves a counting pass.
    """
    if class_counts is None:
        row = scored.agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")).first()
        class_counts = (row["pos"], row["neg"])
    if not class_counts[0] or not class_counts[1]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    pairs = scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return float(evaluator.evaluate(pairs))


def error_aggregates(label: str, prediction: str) -> list[Column]:
    """n, rmse and R² (SST about the mean of the same rows) as aggregate expressions."""
    err = F.col(label).cast("double") - F.col(prediction)
    sse = F.sum(err * err)
    n = F.count(F.lit(1))
    return [
        n.alias("n"),
        F.sqrt(F.try_divide(sse, n)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(sse, n * F.var_pop(F.col(label).cast("double")))).alias("r2"),
    ]


def errors_by_side(scored: DataFrame, label: str, prediction: str, side: str = "split") -> dict[str, dict]:
    """n, rmse and R² of each split side, from one aggregate."""
    rows = scored.groupBy(side).agg(*error_aggregates(label, prediction)).collect()
    return {r[side]: r.asDict() for r in rows}
