"""Model factories with the settings the jobs use, and the learning frame.

All fitting is MLlib's distributed training: linear models aggregate gradients
over partitions, trees aggregate split histograms per level. Only model-sized
values (weights, trees, metrics) ever reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.util import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame

from oenolytics.columns import PROFILED
from oenolytics.functions.labels import split_side
from oenolytics.operators.features import assemble, complete_rows

SEED = 2018

#: Session settings: partitions of a learning frame, and fits of one job that run side by side.
PARTITIONS_SETTING, DEFAULT_PARTITIONS = "oenolytics.learning.partitions", 16
PARTITION_ROWS = 500_000  # larger tables get more partitions than the default
PARALLEL_FITS_SETTING, DEFAULT_PARALLEL_FITS = "oenolytics.learning.parallelFits", 2

CLASSIFIER_KINDS = ["logistic", "tree", "forest", "gbt"]
REGRESSOR_KINDS = ["linear", "tree", "gbt"]
ALL_REGRESSOR_KINDS = ["linear", "tree", "forest", "gbt"]


def classifier(kind: str, features: str = "features", label: str = "label", seed: int = SEED):
    """A binary classifier: logistic (no penalty, 10 steps), tree (Gini, depth 3),
    forest (20 trees, depth 5, sqrt feature subsets) or gbt (10 rounds, depth 5, step 0.1).

    Tree and forest average the 0/1 label, so that each leaf predicts its own share of ones.
    MLlib's classification trees merge sibling leaves of the same majority, and all rows
    there would rank alike. Splits are the same: the variance of a 0/1 label is half its
    Gini impurity. ``metrics.with_positive_share`` reads the probability of any kind.
    """
    common = {"featuresCol": features, "labelCol": label}
    if kind == "logistic":
        return LogisticRegression(
            maxIter=10, regParam=0.0, elasticNetParam=0.0, standardization=True, fitIntercept=True,
            threshold=0.5, family="binomial", **common,
        )
    if kind == "tree":
        return DecisionTreeRegressor(maxDepth=3, impurity="variance", maxBins=32, seed=seed, **common)
    if kind == "forest":
        return RandomForestRegressor(
            numTrees=20, maxDepth=5, impurity="variance", maxBins=32, featureSubsetStrategy="sqrt",
            bootstrap=True, seed=seed, **common,
        )
    if kind == "gbt":
        return GBTClassifier(maxIter=10, maxDepth=5, stepSize=0.1, lossType="logistic", maxBins=32, seed=seed, **common)
    raise ValueError(f"unknown classifier {kind!r}")


def regressor(kind: str, features: str = "features", label: str = "label", seed: int = SEED):
    """A regressor: linear (elastic net 0.3 / 0.8, 10 steps), tree (variance, depth 5),
    forest (20 trees, depth 5, one-third feature subsets) or gbt (10 rounds, depth 5, step 0.1)."""
    common = {"featuresCol": features, "labelCol": label}
    if kind == "linear":
        return LinearRegression(
            maxIter=10, regParam=0.3, elasticNetParam=0.8, standardization=True, fitIntercept=True, **common
        )
    if kind == "tree":
        return DecisionTreeRegressor(maxDepth=5, maxBins=32, impurity="variance", seed=seed, **common)
    if kind == "forest":
        return RandomForestRegressor(
            numTrees=20, maxDepth=5, maxBins=32, featureSubsetStrategy="onethird", bootstrap=True, seed=seed, **common
        )
    if kind == "gbt":
        return GBTRegressor(maxIter=10, maxDepth=5, stepSize=0.1, lossType="squared", maxBins=32, seed=seed, **common)
    raise ValueError(f"unknown regressor {kind!r}")


def learning_frame(
    stacked: DataFrame,
    features: list[str],
    label: Column,
    keep: list[str] = ("sample_id", "cohort"),
    required: list[str] = PROFILED,
) -> DataFrame:
    """Rows fit for learning with split side, double label and assembled feature vector.

    Rows missing the score or any measurement are left out first, so the
    assembler never meets a null. The label is cast directly (1 stays the
    positive class); the split comes from the key's hash, not from row order.

    Rows are dealt by the hash of ``sample_id`` and sorted, so that samples and
    split points of tree models don't depend on how the input was stored. There are
    16 partitions, or more where each would hold over ``PARTITION_ROWS`` rows, so that no
    task's share grows with the table. ``oenolytics.learning.partitions`` sets another
    number; keep it for fits that must be comparable.
    """
    parts = int(stacked.sparkSession.conf.get(PARTITIONS_SETTING, None) or max(DEFAULT_PARTITIONS, -(-stacked.count() // PARTITION_ROWS)))
    dealt = complete_rows(stacked, list(required)).repartition(parts, "sample_id")
    rows = dealt.sortWithinPartitions("cohort", "sample_id", "measured_at").select(
        *keep, split_side().alias("split"), label.cast("double").alias("label"), *features
    )
    return assemble(rows, list(features), "features").select(*keep, "split", "label", "features")


def persist(df: DataFrame) -> DataFrame:
    """Keep a frame that several fits share; spills to disk rather than failing."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def side_counts(frame: DataFrame) -> dict[tuple[str, float], int]:
    """Rows per split side and label, in one small aggregate."""
    rows = frame.groupBy("split", "label").count().collect()
    return {(r["split"], r["label"]): r["count"] for r in rows}


def check_trainable(counts: dict[tuple[str, float], int], classes: tuple[float, ...] | None = (0.0, 1.0)) -> None:
    """Reject an empty training side, or one lacking a class, with a clear error."""
    n_train = sum(n for (s, _), n in counts.items() if s == "train")
    if n_train == 0:
        raise ValueError("the training side is empty")
    if classes:
        missing = [c for c in classes if counts.get(("train", c), 0) == 0]
        if missing:
            raise ValueError(f"the training side has no rows of class {missing}")


def run_concurrently(spark, tasks: dict, work, parallelism: int | None = None) -> dict:
    """Run ``work(key, value)`` for every task on a pool of driver threads.

    Independent fits of one job (four classifiers, three inputs) are many
    small Spark jobs each; submitting them side by side, as MLlib's own
    model selection does, lets their stages share the executors instead of
    waiting on each other's scheduling. Each fit caches its own training data, so
    only ``oenolytics.learning.parallelFits`` (2) run at a time unless
    ``parallelism`` is given. Results come back by key, in order.
    """
    if not tasks:
        return {}
    size = parallelism or int(spark.conf.get(PARALLEL_FITS_SETTING, str(DEFAULT_PARALLEL_FITS)))
    with ThreadPoolExecutor(max_workers=size) as pool:
        target = inheritable_thread_target(spark)(work)
        futures = {k: pool.submit(target, k, v) for k, v in tasks.items()}
        return {k: futures[k].result() for k in tasks}
