"""Merged day profiles against exact figures of the samples themselves."""

import calendar
import math
import tempfile
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from oenolytics.columns import PROFILED
from oenolytics.plans import day_profiles as D
from oenolytics.sources.tables import read_cohorts, stack_cohorts
from tests.conftest import duck_views


def exact(folder):
    """Known values by cohort and column, with their days."""
    con = duck_views(folder)
    found = {}
    for cohort in ("red", "white"):
        for name in PROFILED:
            rows = con.execute(f"SELECT CAST(measured_at AS DATE), CAST({name} AS DOUBLE) FROM wine_{cohort}").fetchall()
            found[cohort, name] = [(day, v) for day, v in rows]
    return found


def check(row, values):
    known = np.sort([v for v in values if v is not None and not math.isnan(v)])
    assert row["n"] == len(known)
    if not len(known):
        assert all(row[c] is None for c in ("min_value", "max_value", "mean_value", "p50", "p99"))
        return
    assert (row["min_value"], row["max_value"]) == (pytest.approx(known[0], abs=1e-9), pytest.approx(known[-1], abs=1e-9))
    assert row["mean_value"] == pytest.approx(known.mean(), abs=1e-8)
    for name, p in (("p50", 0.5), ("p99", 0.99)):
        low, high = np.searchsorted(known, row[name] - 1e-9) + 1, np.searchsorted(known, row[name] + 1e-9, side="right")
        wanted, error = math.ceil(p * len(known)), 0.02 * len(known) + 1
        assert low <= high and low - error <= wanted <= high + error


def test_months_and_years(spark, sf_mid, sf_odd):
    for folder in (sf_mid, sf_odd):
        values = exact(folder)
        rows = D.daily_measurement_profiles(spark, folder).collect()
        ranges = set()
        for (cohort, name), found in values.items():
            for day, _ in found:
                month_end = calendar.monthrange(day.year, day.month)[1]
                ranges |= {(cohort, day.replace(day=1), day.replace(day=month_end), name), (cohort, date(day.year, 1, 1), date(day.year, 12, 31), name)}
        assert {tuple(r[:4]) for r in rows} == ranges and len(rows) == len(ranges)
        for r in rows:
            check(r, [v for day, v in values[r["cohort"], r["column_name"]] if r["first_day"] <= day <= r["last_day"]])


def test_profiles_of_several_deliveries_describe_any_range(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-") + "/profiles"
    rows = stack_cohorts(read_cohorts(spark, sf_small))
    for part in range(3):
        D.add_profiles(rows.where(F.col("sample_id") % 3 == part), root)
    first, last = date(2025, 1, 17), date(2025, 9, 3)
    values = exact(sf_small)
    found = D.describe(spark.read.parquet(root).where(F.col("day").between(first, last)), "cohort", "column_name").collect()
    assert len(found) == 24
    for r in found:
        check(r, [v for day, v in values[r["cohort"], r["column_name"]] if first <= day <= last])
    assert D.describe(D.day_profiles(rows.where("false")), "cohort").count() == 0
