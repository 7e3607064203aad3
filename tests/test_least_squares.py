"""Laboratory effects and filled measurements against plain least squares over the rows."""

import numpy as np
import pandas as pd
import pytest

from oenolytics.columns import MEASUREMENTS, QUALITY
from oenolytics.plans import lab_scoring, missing_values
from tests.conftest import duck_views

SAMPLE_TYPES = "cohort string, lab_code string, quality int, " + ", ".join(f"{m} double" for m in MEASUREMENTS)


def corrected(folder, cohort):
    rows = duck_views(folder).execute(f"SELECT * FROM wine_{cohort}").df()
    rows["alcohol"] = rows["alcohol"].where(~(rows["alcohol"] >= 50), rows["alcohol"] / 10)
    rows["density"] = rows["density"].where(~(rows["density"] >= 100), rows["density"] / 1000)
    rows["ph"] = rows["ph"].where(rows["ph"] != 0)
    rows["lab_code"] = rows["lab_code"].str.strip(" ").str.upper().str.replace(" ", "-")
    return rows


def plain_effects(rows):
    labs = sorted(rows["lab_code"].unique())
    x = rows[MEASUREMENTS].to_numpy(float)
    design = np.column_stack([*[(rows["lab_code"] == lab).to_numpy(float) for lab in labs], (x - x.mean(0)) / x.std(0)])
    score = rows[QUALITY].to_numpy(float)
    weights = np.linalg.lstsq(design, score, rcond=None)[0]
    noise = ((score - design @ weights) ** 2).sum() / (len(score) - design.shape[1])
    covariance = noise * np.linalg.inv(design.T @ design)
    sizes = design[:, :len(labs)].sum(0)
    for i, lab in enumerate(labs):
        contrast = np.zeros(design.shape[1])
        contrast[:len(labs)] = -sizes / sizes.sum()
        contrast[i] += 1
        yield lab, int(sizes[i]), contrast @ weights, np.sqrt(contrast @ covariance @ contrast)


def test_laboratory_effects(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        found = {(r["cohort"], r["lab_code"]): r for r in lab_scoring.lab_scoring_effects(spark, folder).collect()}
        count = 0
        for cohort in ("red", "white"):
            rows = corrected(folder, cohort).dropna(subset=["lab_code", QUALITY, *MEASUREMENTS])
            for lab, n, effect, error in plain_effects(rows):
                r = found[cohort, lab]
                count += 1
                assert r["n_scored"] == n and r["effect"] == pytest.approx(effect, abs=1e-8)
                assert r["std_error"] == pytest.approx(error, rel=1e-7) and r["t_value"] == pytest.approx(effect / error, rel=1e-5)
        assert count == len(found)


def test_a_laboratory_alone_has_no_effect(spark):
    chance = np.random.default_rng(4)
    rows = [("red", "A", int(q), *map(float, x)) for q, x in zip(chance.integers(3, 9, 40), chance.normal(size=(40, 11)))]
    few = [("white", lab, q, *[1.0] * 11) for lab, q in (("A", 5), ("B", 7))]
    table = spark.createDataFrame(rows + few, SAMPLE_TYPES)
    found = {tuple(r[:2]): tuple(r[2:]) for r in lab_scoring.scoring_effects(table).collect()}
    assert found == {("red", "A"): (40, 0.0, 0.0, None), ("white", "A"): (1, -1.0, None, None), ("white", "B"): (1, 1.0, None, None)}
    assert lab_scoring.scoring_effects(table.where("false")).count() == 0


def test_filled_measurements(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        found = {(r["cohort"], r["sample_id"], r["measured_at"], r["measurement"]): r["filled_value"]
                 for r in missing_values.fill_missing_measurements(spark, folder).collect()}
        count = 0
        for cohort in ("red", "white"):
            rows = corrected(folder, cohort).drop_duplicates(["sample_id", "measured_at"])
            x = rows[MEASUREMENTS].to_numpy(float)
            whole = x[~np.isnan(x).any(1)]
            for key, row in zip(zip(rows["sample_id"], rows["measured_at"]), x):
                gaps = np.isnan(row)
                if not gaps.any():
                    continue
                scale = whole[:, ~gaps].std(0)
                design = np.column_stack([np.ones(len(whole)), (whole[:, ~gaps] - whole[:, ~gaps].mean(0)) / scale])
                weights = np.linalg.lstsq(design, whole[:, gaps], rcond=None)[0]
                values = np.concatenate([[1.0], (row[~gaps] - whole[:, ~gaps].mean(0)) / scale]) @ weights
                for name, value in zip(np.array(MEASUREMENTS)[gaps], values):
                    count += 1
                    assert found[cohort, key[0], pd.Timestamp(key[1]).to_pydatetime(), str(name)] == pytest.approx(value, rel=1e-7, abs=1e-9)
        assert count == len(found) > 0


def test_gaps_without_anything_to_learn_from(spark):
    known = [("red", None, None, *map(float, range(i, i + 11))) for i in (1, 4)]
    rows = known + [("red", None, None, *[None] * 11), ("white", None, None, None, *[1.0] * 10)]
    found = missing_values.fill_measurements(spark.createDataFrame(rows, SAMPLE_TYPES)).collect()
    filled = {(r["cohort"], len(r["filled"])): [r[m] for m in MEASUREMENTS] for r in found}
    assert filled["red", 11] == pytest.approx([i + 2.5 for i in range(11)])  # the means
    assert filled["white", 1] == [None, *[1.0] * 10] and len(found) == 4
