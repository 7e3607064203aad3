"""How strictly laboratories score, once the wines' measurements are taken into account."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolytics.columns import MEASUREMENTS, PROFILED, QUALITY
from oenolytics.operators.features import complete_rows
from oenolytics.operators.least_squares import product_sums, whitening
from oenolytics.plans.samples import correct_units
from oenolytics.session import saved
from oenolytics.sources.tables import read_cohorts, stack_cohorts


def scoring_effects(rows: DataFrame) -> DataFrame:
    """Each laboratory's constant in a linear model of the score, against the average scored wine of its cohort.

    ``rows`` has ``cohort``, ``lab_code``, the measurements and the score, none of them null. The model
    is fitted on differences from each laboratory's own means, so its size doesn't grow with the
    number of laboratories. ``std_error`` is null if there are no more rows than
    constants and weights, and ``t_value`` if the error is null or 0.
    """
    means = [F.avg(c).alias(f"mean_{c}") for c in PROFILED]
    labs = saved(rows.groupBy("cohort", "lab_code").agg(F.count("*").alias("n_scored"), *means), "laboratory_means")
    inside = rows.join(labs, ["cohort", "lab_code"]).select("cohort", *[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in PROFILED])
    products = product_sums(inside, {"cohort": "string"}, PROFILED)
    weighted = [(F.sum(F.col(f"mean_{c}") * F.col("n_scored")) / F.sum("n_scored")).alias(c) for c in PROFILED]
    totals = labs.groupBy("cohort").agg(F.count("*").alias("labs"), *weighted).collect()
    parts = [_effects(labs.where(F.col("cohort") == t["cohort"]), t.asDict(), products[t["cohort"],]) for t in totals]
    nothing = labs.where("false").select("cohort", "lab_code", "n_scored", *[F.lit(0.0).alias(c) for c in ("effect", "std_error")])
    effects = reduce(DataFrame.unionByName, parts, nothing)
    return effects.withColumn("t_value", F.try_divide("effect", "std_error"))


def _effects(labs: DataFrame, overall: dict, products: np.ndarray) -> DataFrame:
    """Effects and standard errors of one cohort's laboratories from their means and the products inside them."""
    n_rows, scatter, with_score = products[0, 0], products[1:-1, 1:-1], products[1:-1, -1]
    white = whitening(scatter)
    weights = white.T @ (white @ with_score)
    left = products[-1, -1] - weights @ with_score
    free = n_rows - overall["labs"] - len(white)
    off = [F.col(f"mean_{m}") - overall[m] for m in MEASUREMENTS]

    def combined(factors: np.ndarray) -> Column:
        return reduce(Column.__add__, [x * float(f) for x, f in zip(off, factors)])

    effect = F.col(f"mean_{QUALITY}") - overall[QUALITY] - combined(weights)
    distance = reduce(Column.__add__, [F.pow(combined(w), 2) for w in white], F.lit(0.0))
    variance = (1 / F.col("n_scored") - 1 / n_rows + distance) * (max(left, 0.0) / free if free > 0 else None)
    if overall["labs"] == 1:  # a laboratory alone is its own average
        effect, variance = F.lit(0.0), F.lit(0.0)
    return labs.select("cohort", "lab_code", "n_scored", effect.alias("effect"), F.sqrt(variance).alias("std_error"))


def lab_scoring_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much higher or lower each laboratory scores wines that measure alike, per cohort."""
    corrected = correct_units(stack_cohorts(read_cohorts(spark, data_dir)))
    return scoring_effects(complete_rows(corrected, ["lab_code", *PROFILED]))
