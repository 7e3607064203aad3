"""Projection, labelling, split and feature jobs against their reference SQL."""

import pytest

from oenolytics.functions.labels import is_train, split_bucket, threshold_label
from oenolytics.operators import features as feat
from oenolytics.plans import preparation as P
from tests.compare import check_against_sql

JOBS = [
    (P.project_measurements, P.PROJECT_MEASUREMENTS_SQL),
    (P.tag_cohorts, P.TAG_COHORTS_SQL),
    (P.union_cohorts_job, P.UNION_COHORTS_SQL),
    (P.tasty_label, P.TASTY_LABEL_SQL),
    (P.red_flag_label, P.RED_FLAG_LABEL_SQL),
    (P.numeric_columns, P.NUMERIC_COLUMNS_SQL),
    (P.head_samples, P.HEAD_SAMPLES_SQL),
    (P.train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    (P.split_balance, P.SPLIT_BALANCE_SQL),
    (P.assemble_features, P.ASSEMBLE_FEATURES_SQL),
    (P.prepare_features, P.PREPARE_FEATURES_SQL),
    (P.index_label, P.INDEX_LABEL_SQL),
    (P.one_hot_lab_code, P.ONE_HOT_LAB_CODE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_preparation_matches_sql(spark, sf_odd, job, sql):
    check_against_sql(job(spark, sf_odd), sql, sf_odd)


def test_threshold_label_edges(spark):
    df = spark.createDataFrame([(6,), (7,), (8,), (None,)], "q int")
    got = [r[0] for r in df.select(threshold_label("q")).collect()]
    assert got == [0, 1, 1, 0]


def test_split_matches_portable_definition(spark):
    # The bucket of key 1 under seed 2018, computed by hand from md5('2018:1').
    import hashlib
    expected = int(hashlib.md5(b"2018:1").hexdigest()[:8], 16) % 10000
    got = spark.range(1, 2).select(split_bucket("id")).first()[0]
    assert got == expected


def test_split_is_stable_under_repartitioning(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/wine_white.parquet").select("sample_id")
    a = {r[0] for r in df.filter(is_train()).collect()}
    b = {r[0] for r in df.repartition(7).filter(is_train()).collect()}
    assert a == b and 0 < len(a) < df.count()


def test_index_polarity_mostly_one_flag_maps_one_to_zero(spark):
    df = spark.createDataFrame([(1,), (1,), (0,)], "flag int")
    got = {r["flag"]: r["idx"] for r in feat.index_by_frequency(df, df, "flag", "idx").collect()}
    assert got == {1: 0.0, 0: 1.0}


def test_index_ties_go_to_smaller_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    got = {r["v"]: r["i"] for r in feat.index_by_frequency(df, df, "v", "i").collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_numeric_projection_uses_schema_only(spark):
    df = spark.createDataFrame([], "a string, b bigint, c double, d timestamp, e int")
    assert feat.numeric_projection(df).columns == ["b", "c", "e"]


def test_assembler_rejects_null_by_default(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    with pytest.raises(Exception):
        feat.assemble(df, ["a", "b"]).collect()
    assert feat.assemble(df, ["a", "b"], handle_invalid="skip").count() == 0


def test_one_hot_with_a_single_level_gives_empty_vectors(spark):
    df = spark.createDataFrame([("LAB-01",), ("LAB-01",)], "lab string")
    model = feat.frequency_indexer("lab", "i").fit(df)
    out = feat.one_hot_array(model.transform(df), "i", "v", len(model.labels)).collect()
    assert [r["v"] for r in out] == [[], []]
    two = spark.createDataFrame([("A",), ("A",), ("B",)], "lab string")
    model = feat.frequency_indexer("lab", "i").fit(two)
    got = {r["lab"]: r["v"] for r in feat.one_hot_array(model.transform(two), "i", "v", 2).collect()}
    assert got == {"A": [1.0], "B": [0.0]}


def test_an_index_of_too_many_values_is_refused(spark):
    ids = spark.range(50).selectExpr("id % 12 AS code")
    assert len(feat.fit_frequency_index(ids, "code", "i", max_levels=12).labels) == 12
    with pytest.raises(ValueError, match="more than 11 different values"):
        feat.fit_frequency_index(ids, "code", "i", max_levels=11)
