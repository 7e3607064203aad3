"""Bootstrap draws, calibration and prediction ranges against plain calculations."""

import math
import tempfile

import numpy as np
import pytest
from oenolytics.operators.quantiles import kth_smallest
from oenolytics.sources.tables import read_cohorts

DRAWS = 30


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up scores of two models, many of them tied, several rows a key."""
    chance = np.random.default_rng(2)
    rows = [(m, int(k), float(chance.integers(0, 2)), float(chance.integers(0, 9))) for m in ("a", "b") for k in chance.integers(0, 900, 5000)]
    return rows + [("one class", 1, 1.0, 0.5)]


@pytest.mark.parametrize("n", [1, 7, 30_000])
def test_kth_smallest(spark, n):
    chance = np.random.default_rng(n)
    values = {g: np.round(chance.exponential(3, n), 3).tolist() for g in ("x", "y")}
    rows = spark.createDataFrame([(g, v) for g in values for v in values[g]] + [("x", None), ("z", 1.0)], "g string, v double")
    for k in {1, -(-9 * n // 10), n}:
        assert kth_smallest(rows, "g", "v", {g: (k, n) for g in values}) == {g: sorted(v)[k - 1] for g, v in values.items()}
