"""Boosted trees fitted side by side, against MLlib's fits one by one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from oenolytics.operators import boosting
from oenolytics.operators import models as M
from oenolytics.operators.features import assemble
from oenolytics.operators.metrics import positive_raw_score
from oenolytics.plans import model_selection as S


@pytest.fixture(scope="module")
def rows(spark):
    chance = np.random.default_rng(5)
    x = chance.integers(0, 20, (3000, 3)).astype(float)  # few values, so that both learners choose among the same splits
    y = np.round(x[:, 0] / 4 + np.sin(x[:, 1]) + (x[:, 2] > 11) * x[:, 0] / 7 + chance.normal(size=3000), 1)
    made = [(k % 3, *map(float, r), float(t)) for k, (r, t) in enumerate(zip(x, y))]
    return assemble(spark.createDataFrame(made, "group int, a double, b double, c double, y double"), ["a", "b", "c"]).cache()


FITS = {"all": boosting.Fit(frozenset({0, 1, 2}), 5), "some": boosting.Fit(frozenset({0, 2}), 3)}


@pytest.mark.parametrize("logistic", [False, True])
@pytest.mark.parametrize("together", [12, 1])
def test_fits_side_by_side_equal_single_ones(rows, monkeypatch, logistic, together):
    monkeypatch.setattr(boosting, "TOGETHER", together)
    labelled = rows.withColumn("label", (F.col("y") > 4).cast("double") if logistic else F.col("y"))
    found = boosting.boosted_trees(labelled, FITS, logistic)
    for key, fit in FITS.items():
        single = (M.classifier("gbt") if logistic else M.regressor("gbt")).setMaxDepth(fit.depth)
        scored = single.fit(labelled.where(F.col("group").isin(list(fit.groups)))).transform(labelled)
        expected = positive_raw_score() if logistic else F.col("prediction")
        both = scored.select(found[key].score(F.col("features")).alias("score"), expected.alias("expected")).toPandas()
        assert (both["score"] - both["expected"]).abs().quantile(0.99) < 1e-4  # equally good splits may be taken in another order


def test_thresholds_part_values_evenly():
    values = np.repeat(np.arange(1000.0), 2)
    found = boosting._thresholds(values, np.ones(2000))
    assert len(found) == 31
    assert np.diff(np.searchsorted(np.arange(1000.0), found)).tolist() == pytest.approx([1000 / 32] * 30, abs=1)
    assert boosting._thresholds(np.array([3.0, 1.0, 1.0]), np.ones(3)).tolist() == [2.0]
    assert boosting._thresholds(np.array([]), np.array([])).tolist() == []


def test_quarters_share_the_passes_over_the_samples(spark, sf_small):
    spark.sparkContext.setJobGroup("backtest", "")
    try:
        quarters = S.backtest_quality_model(spark, sf_small).count()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert quarters > 5
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("backtest")) < 150
