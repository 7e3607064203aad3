"""Model selection jobs against plain least squares and counts over the same rows."""

import numpy as np
import pytest

from oenolytics.columns import MEASUREMENTS, QUALITY
from oenolytics.plans import model_selection as S
from tests.conftest import duck_views

COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in [*MEASUREMENTS, QUALITY])


def squared_error(x, y, columns):
    design = np.column_stack([np.ones(len(y)), x[:, columns]])
    weights = np.linalg.lstsq(design, y, rcond=None)[0]
    return weights, ((y - design @ weights) ** 2).sum()


def test_selected_measurements_equal_plain_least_squares(spark, sf_small):
    numbers = ", ".join({
        "alcohol": "if(alcohol >= 50, alcohol / 10, alcohol) AS alcohol",
        "density": "if(density >= 100, density / 1000, density) AS density", "ph": "nullif(ph, 0) AS ph",
    }.get(c, c) for c in MEASUREMENTS)
    side = "('0x' || md5('2018:' || sample_id)[:8])::BIGINT % 10000 < 7000 AS trains"
    red = duck_views(sf_small).execute(
        f"SELECT * FROM (SELECT {numbers}, quality, {side} FROM wine_red) WHERE {COMPLETE}").df()
    x, y, trains = red[MEASUREMENTS].to_numpy(), red[QUALITY].to_numpy(float), red["trains"].to_numpy(bool)
    steps = S.select_measurements(spark, sf_small).where("cohort = 'red'").orderBy("step").collect()
    chosen = []
    for r in steps:
        left = [k for k in range(11) if k not in chosen]
        chosen.append(min(left, key=lambda k: squared_error(x[trains], y[trains], [*chosen, k])[1]))
        weights, error = squared_error(x[trains], y[trains], chosen)
        assert r["measurement"] == MEASUREMENTS[chosen[-1]]
        assert r["train_r2"] == pytest.approx(1 - error / (y[trains].var() * trains.sum()), abs=1e-9)
        missed = y[~trains] - np.column_stack([np.ones((~trains).sum()), x[~trains][:, chosen]]) @ weights
        assert r["test_r2"] == pytest.approx(1 - (missed ** 2).mean() / y[~trains].var(), abs=1e-9)
    assert len(steps) == 11


def test_equal_measurements_are_taken_in_table_order():
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 50))
    rows = np.column_stack([np.ones(50), b, a, a, np.zeros(50), 2 * a + 0.1 * b])
    products = rows.T @ rows
    steps = S.forward_selection(products, products)
    assert [k for k, _, _ in steps] == [2, 1, 3, 4]
    assert steps[-1][1] == pytest.approx(1.0)


def test_backtest_trains_on_earlier_arrivals_only(spark, sf_mid):
    rows = S.backtest_quality_model(spark, sf_mid).orderBy("quarter").collect()
    expected = duck_views(sf_mid).execute(f"""
        WITH s AS (SELECT * FROM (FROM wine_red UNION ALL FROM wine_white) WHERE {COMPLETE}),
        q AS (SELECT DISTINCT date_trunc('quarter', measured_at)::DATE AS quarter FROM s),
        t AS (SELECT quarter, count(*) AS n_train, avg(quality) AS mean FROM q JOIN s ON received_at < quarter GROUP BY quarter)
        SELECT quarter, n_train, count(*), sqrt(avg((quality - mean) ** 2))
        FROM t JOIN s ON date_trunc('quarter', measured_at)::DATE = quarter GROUP BY ALL ORDER BY quarter""").fetchall()
    assert [(r["quarter"], r["n_train"], r["n_test"]) for r in rows] == [e[:3] for e in expected]
    for r, e in zip(rows, expected):
        assert r["mean_rmse"] == pytest.approx(e[3], abs=1e-9)
        assert r["test_rmse"] < r["mean_rmse"] or r["n_train"] < 1000


def test_tuned_depth_has_the_best_cross_validated_auc(spark, sf_mid):
    rows = S.tune_tasty_classifier(spark, sf_mid).orderBy("depth").collect()
    assert [r["depth"] for r in rows] == [3, 5, 7]
    (best,) = [r for r in rows if r["chosen"]]
    assert best["cv_auc"] == max(r["cv_auc"] for r in rows) and best["test_auc"] > 0.7
    assert all(r["cv_auc"] > 0.7 and (r["chosen"] or r["test_auc"] is None) for r in rows)
