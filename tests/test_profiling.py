"""Profiling jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from oenolytics.plans import profiling as P
from tests.compare import check_against_sql

JOBS = [
    (P.sample_counts, P.SAMPLE_COUNTS_SQL),
    (P.distinct_quality_count, P.DISTINCT_QUALITY_COUNT_SQL),
    (P.quality_histogram, P.QUALITY_HISTOGRAM_SQL),
    (P.tasty_balance, P.TASTY_BALANCE_SQL),
    (P.quality_tasty_crosstab, P.QUALITY_TASTY_CROSSTAB_SQL),
    (P.describe_quality, P.DESCRIBE_QUALITY_SQL),
    (P.describe_measurements, P.DESCRIBE_MEASUREMENTS_SQL),
    (P.quality_correlations, P.QUALITY_CORRELATIONS_SQL),
    (P.pooled_quality_correlations, P.POOLED_QUALITY_CORRELATIONS_SQL),
    (P.correlation_matrix, P.CORRELATION_MATRIX_SQL),
    (P.measurement_null_counts, P.MEASUREMENT_NULL_COUNTS_SQL),
    (P.repeated_rows_by_cohort, P.REPEATED_ROWS_BY_COHORT_SQL),
    (P.producer_quality_summary, P.PRODUCER_QUALITY_SUMMARY_SQL),
    (P.vintage_quality_crosstab, P.VINTAGE_QUALITY_CROSSTAB_SQL),
    (P.cohort_quality_crosstab, P.COHORT_QUALITY_CROSSTAB_SQL),
    (P.lab_code_counts, P.LAB_CODE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_profiling_matches_sql(spark, sf_mid, job, sql):
    check_against_sql(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_profiling_matches_sql_on_odd_rows(spark, sf_odd, job, sql):
    check_against_sql(job(spark, sf_odd), sql, sf_odd)


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    import math
    got = {(r["cohort"], r["column_name"]): r for r in P.approx_measurement_quantiles(spark, sf_mid).collect()}
    assert len(got) == 24
    for cohort, table in (("red", "wine_red"), ("white", "wine_white")):
        df = spark.read.parquet(f"{sf_mid}/{table}.parquet")
        for col in ("alcohol", "quality", "residual_sugar"):
            values = sorted(float(r[0]) for r in df.select(col).dropna().collect())
            row = got[(cohort, col)]
            n = len(values)
            assert row["n"] == n
            prev = -math.inf
            for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
                v = row[name]
                target = math.ceil(p * n)
                lo = sum(1 for x in values if x < v) + 1
                hi = sum(1 for x in values if x <= v)
                assert lo - 0.001 * n <= target <= hi + 0.001 * n
                assert v >= prev
                prev = v


def test_approx_distinct_producers_within_five_percent(spark, sf_mid):
    got = {r["cohort"]: r["n_producers"] for r in P.approx_distinct_producers(spark, sf_mid).collect()}
    for cohort, table in (("red", "wine_red"), ("white", "wine_white")):
        exact = spark.read.parquet(f"{sf_mid}/{table}.parquet").select("producer_id").dropna().distinct().count()
        assert abs(got[cohort] - exact) <= 0.05 * exact


def test_correlation_matrix_edge_cases_against_numpy(spark):
    import math
    import numpy as np
    from oenolytics.operators.correlation import correlation_matrix
    rows = [(1.0, 5.0, 0.99), (2.0, 5.0, None), (None, 5.0, 0.991), (4.0, 5.0, 0.9931), (5.0, 5.0, 0.9925)]
    df = spark.createDataFrame(rows, "x double, c double, d double")
    got = {(r["col_a"], r["col_b"]): (r["n_pairs"], r["corr"]) for r in correlation_matrix(df, ["x", "c", "d"]).collect()}
    assert len(got) == 9
    assert got[("c", "x")] == (4, None) and got[("c", "c")] == (5, None)
    assert got[("x", "x")] == (4, 1.0)
    xs = [(a, b) for a, _, b in rows if a is not None and b is not None]
    expected = float(np.corrcoef([p[0] for p in xs], [p[1] for p in xs])[0, 1])
    assert got[("x", "d")][0] == 3
    assert math.isclose(got[("x", "d")][1], expected, rel_tol=1e-12)
    assert got[("d", "x")] == got[("x", "d")]
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert {r["corr"] for r in correlation_matrix(single, ["x", "y"]).collect()} == {None}


def test_distinct_count_counts_null_once(spark):
    from oenolytics.operators.profile import distinct_count
    df = spark.createDataFrame([(5,), (None,), (5,), (None,), (6,)], "q int")
    assert distinct_count(df, "q").first()[0] == 3
    assert distinct_count(df.limit(0), "q").first()[0] == 0


def test_target_correlation_drops_null_pairs(spark):
    from oenolytics.operators.correlation import target_correlations
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (None, 9.0), (4.0, 4.0)], "x double, y double")
    got = {r["column_name"]: r for r in target_correlations(df, ["x", "y"], "y").collect()}
    assert got["x"]["n_pairs"] == 3
    assert got["x"]["corr"] == pytest.approx(0.928571, abs=1e-6)
    assert got["y"]["corr"] == 1.0 and got["y"]["n_pairs"] == 4


def test_crosstab_keeps_null_row_and_zero_cells(spark):
    from pyspark.sql import functions as F
    from oenolytics.operators.profile import crosstab
    df = spark.createDataFrame([(3,), (None,), (8,), (8,)], "q int")
    got = {r["q"]: (r["lo"], r["hi"]) for r in crosstab(df, "q", F.when(F.col("q") >= 7, 1).otherwise(0), [0, 1], ["lo", "hi"]).collect()}
    assert got == {3: (1, 0), None: (1, 0), 8: (0, 2)}


def test_correlation_matrix_of_empty_table_lists_every_pair(spark):
    from oenolytics.operators.correlation import correlation_matrix
    df = spark.createDataFrame([], "x double, y double, z double")
    rows = correlation_matrix(df, ["x", "y", "z"]).collect()
    assert len(rows) == 9
    assert all(r["n_pairs"] == 0 and r["corr"] is None for r in rows)
