"""Delimited-text round trip, schema report, data-quality jobs and job result saving."""

import os
import tempfile

from oenolytics.columns import EXPORT_HEADER, PROFILED
from oenolytics.plans import quality_checks as Q
from oenolytics.sources.delimited import read_delimited, schema_report, write_delimited
from oenolytics.sources.tables import read_cohort
from tests.compare import assert_rows_match, check_against_sql


def test_delimited_round_trip_with_and_without_schema(spark, sf_small):
    red = read_cohort(spark, sf_small, "red").select(*PROFILED).dropna()
    export = red.toDF(*EXPORT_HEADER)
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "red_csv")
    write_delimited(export, out)
    typed = read_delimited(spark, out, schema=export.schema)
    assert_rows_match([tuple(r) for r in typed.collect()], [tuple(r) for r in export.collect()], rel=0, abs_=0)
    inferred = read_delimited(spark, out)
    types = {r["name"]: r["type"] for r in schema_report(spark, inferred).collect()}
    assert types["quality"] == "int" and types["pH"] == "double" and list(types) == EXPORT_HEADER


def test_unit_slip_report_matches_sql(spark, sf_mid):
    check_against_sql(Q.unit_slip_report(spark, sf_mid), Q.UNIT_SLIP_REPORT_SQL, sf_mid)


def test_arrival_delay_summary_against_brute_force(spark, sf_small):
    got = {r["cohort"]: r for r in Q.arrival_delay_summary(spark, sf_small).collect()}
    for cohort in ("red", "white"):
        df = read_cohort(spark, sf_small, cohort)
        delays = sorted((r[1] - r[0]).total_seconds() / 3600 for r in df.select("measured_at", "received_at").collect())
        row = got[cohort]
        assert row["n_rows"] == len(delays)
        assert abs(row["max_days"] - delays[-1] / 24) < 1e-9
        assert row["n_late"] == sum(1 for d in delays if d > 72)
        assert delays[0] <= row["p50_hours"] <= row["p95_hours"] <= row["p99_hours"] <= delays[-1]


def test_lab_quality_drift_matches_sql(spark, sf_odd):
    check_against_sql(Q.lab_quality_drift(spark, sf_odd), Q.LAB_QUALITY_DRIFT_SQL, sf_odd, rel=0.0, abs_=0.0)
