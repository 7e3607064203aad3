"""Missing measurements filled from the ones that a sample has."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolytics.columns import MEASUREMENTS, SAMPLE_COLUMNS
from oenolytics.operators.features import complete_rows
from oenolytics.operators.least_squares import overall_means, product_sums, whitening
from oenolytics.plans.samples import correct_units
from oenolytics.session import fresh_dir, saved
from oenolytics.sources.tables import read_cohorts, stack_cohorts

KEYS = ["cohort", "sample_id", "measured_at"]


def fill_gaps(values: np.ndarray, means: np.ndarray, scatter: np.ndarray) -> np.ndarray:
    """Rows with each NaN replaced by its least-squares prediction from the row's other values.

    ``means`` and ``scatter`` (sums of products of differences from the means) describe the rows to learn from.
    """
    filled = values.copy()
    patterns, kind = np.unique(np.isnan(values), axis=0, return_inverse=True)
    for k, gaps in enumerate(patterns):
        rows, given = kind.ravel() == k, ~gaps
        white = whitening(scatter[np.ix_(given, given)])
        weights = white.T @ (white @ scatter[np.ix_(given, gaps)])
        filled[np.ix_(rows, gaps)] = means[gaps] + (values[np.ix_(rows, given)] - means[given]) @ weights
    return filled


def fill_measurements(rows: DataFrame) -> DataFrame:
    """Rows with their missing measurements filled in, and the names of those in ``filled``.

    Each cohort learns from its own complete rows; without any, its gaps stay null.
    """
    complete = complete_rows(rows, MEASUREMENTS)
    centre = overall_means(complete, MEASUREMENTS)
    centred = complete.select("cohort", *[(F.col(m) - centre[m]).alias(m) for m in MEASUREMENTS])
    known = {}
    for (cohort,), products in product_sums(centred, {"cohort": "string"}, MEASUREMENTS).items():
        off = products[0, 1:] / products[0, 0]
        known[cohort] = (off + [centre[m] for m in MEASUREMENTS], products[1:, 1:] - products[0, 0] * np.outer(off, off))

    @F.pandas_udf("array<double>")
    def predicted(cohort: pd.Series, *measured: pd.Series) -> pd.Series:
        values = np.column_stack([m.to_numpy("float64") for m in measured])
        for name in cohort.unique():
            here = (cohort == name).to_numpy()
            if name in known:
                values[here] = fill_gaps(values[here], *known[name])
        return pd.Series(list(values))

    gaps = F.array_compact(F.array(*[F.when(F.col(m).isNull(), F.lit(m)) for m in MEASUREMENTS]))
    listed = rows.withColumn("filled", gaps)
    whole, partial = listed.where(F.size("filled") == 0), listed.where(F.size("filled") > 0)
    guessed = partial.withColumn("_all", predicted("cohort", *MEASUREMENTS))
    values = {m: F.coalesce(m, F.nullif(F.col("_all")[i], F.lit(float("nan")))) for i, m in enumerate(MEASUREMENTS)}
    return whole.unionByName(guessed.withColumns(values).drop("_all"))


def fill_missing_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing measurement with its filled value; the completed samples are saved by cohort."""
    corrected = correct_units(stack_cohorts(read_cohorts(spark, data_dir))).select("cohort", *SAMPLE_COLUMNS)
    completed = fill_measurements(saved(corrected.dropDuplicates(KEYS), "measured_samples"))
    path = fresh_dir(spark, "completed_samples")
    completed.write.partitionBy("cohort").parquet(path)
    values = F.create_map(*[x for m in MEASUREMENTS for x in (F.lit(m), F.col(m))])
    listed = spark.read.schema(completed.schema).parquet(path).select(*KEYS, values.alias("values"), F.explode("filled").alias("measurement"))
    return listed.select(*KEYS, "measurement", F.col("values")[F.col("measurement")].alias("filled_value"))
