"""Export-line ingest: parsing rules on made-up lines, SQL references, merges and reruns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oenolytics.plans import ingest as I
from oenolytics.sources.export_lines import LINES_SCHEMA, classify
from tests.compare import assert_rows_match, check_against_sql

HEADER = "fixed acidity;volatile acidity;citric acid;residual sugar;chlorides;free sulfur dioxide;" \
         "total sulfur dioxide;density;pH;sulphates;alcohol;quality"


def lines_frame(spark, values, path="exports/lab-01/red/2025-01-01/batch-1.csv", received="2025-01-01 10:00:00"):
    import datetime as dt
    ts = dt.datetime.fromisoformat(received)
    rows = [(i, path, i + 1, ts, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_line_rules(spark):
    # Made-up export lines covering each rule.
    values = [
        "\ufeff" + HEADER + "\r",
        '"' + HEADER.replace(";", '";"') + '"',
        "   \t ",
        "",
        "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5\r",
        ' 7.4 ;"0.7";;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;6.0',
        "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4",
        "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5;1",
        "7,4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5",
        "NA;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5",
        "-7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5",
        "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;11",
        "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5.5",
        "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;1e1;",
    ]
    got = [(r["kind"], r["reason"]) for r in classify(lines_frame(spark, values)).orderBy("line_id").collect()]
    assert got == [
        ("header", None), ("header", None), ("blank", None), ("blank", None),
        ("good", None), ("good", None),
        ("bad", "field_count"), ("bad", "field_count"), ("bad", "not_a_number"), ("bad", "not_a_number"),
        ("bad", "out_of_range"), ("bad", "out_of_range"), ("bad", "out_of_range"), ("good", None),
    ]
    typed = I.good_rows(classify(lines_frame(spark, values)), ["line_id"]).orderBy("line_id").collect()
    assert typed[1]["citric_acid"] is None and typed[1]["quality"] == 6 and typed[1]["volatile_acidity"] == 0.7
    assert typed[2]["alcohol"] == 10.0 and typed[2]["quality"] is None


JOBS = [
    (I.parse_sample_lines, I.PARSE_SAMPLE_LINES_SQL),
    (I.quarantine_sample_lines, I.QUARANTINE_SAMPLE_LINES_SQL),
    (I.infer_sample_schema, I.INFER_SAMPLE_SCHEMA_SQL),
    (I.file_ingest_report, I.FILE_INGEST_REPORT_SQL),
    (I.ingest_sample_files, I.INGEST_SAMPLE_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_ingest_matches_sql(spark, sf_mid, job, sql):
    check_against_sql(job(spark, sf_mid), sql, sf_mid)


def test_merge_in_batches_reruns_and_late_earlier_delivery(spark, sf_small):
    lines = I.read_lines(spark, sf_small)
    once = sorted(tuple(r) for r in I.ingest_sample_files(spark, sf_small).collect())
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "ingest")
    # Later deliveries first, then everything, then everything again.
    first = lines.groupBy("source_file").agg(F.min("received_at").alias("first"))
    later = lines.join(first, "source_file").filter(F.col("received_at") > F.col("first")).drop("first")
    I.merge_deliveries(spark, later, root)
    I.merge_deliveries(spark, lines.filter(F.col("line_id") % 2 == 0), root)
    I.merge_deliveries(spark, lines, root)
    I.merge_deliveries(spark, lines, root)
    assert_rows_match([tuple(r) for r in I.current_samples_table(spark, root).collect()], once)
