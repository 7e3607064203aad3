"""Streaming jobs: final results equal the batch results, across stops and restarts."""

import os
import tempfile
import time
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from oenolytics.plans import ingest, notes, profiling
from oenolytics.streaming import jobs as S
from oenolytics.streaming import repeats, score_alarm
from tests.compare import assert_rows_match, check_against_sql


def split_into_files(src: str, dest: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files in stored order (one arrival batch each)."""
    table = pq.read_table(src)
    step = max(1, -(-table.num_rows // parts))
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(dest, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        t = time.time() - 1000 + i
        os.utime(path, (t, t))
        paths.append(path)
    return paths


def staged(src: str, parts: int):
    """A folder with the first half of a table's files, and a function adding the rest."""
    full = tempfile.mkdtemp(prefix="run-")
    split_into_files(src, full, parts)
    live = tempfile.mkdtemp(prefix="run-")
    names = sorted(os.listdir(full))

    def add(upto):
        for n in names[:upto]:
            if not os.path.exists(os.path.join(live, n)):
                os.link(os.path.join(full, n), os.path.join(live, n))
    add(parts // 2)
    return live, lambda: add(parts)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_word_count_resumes_without_recounting(spark, sf_small):
    live, add_rest = staged(f"{sf_small}/tasting_notes.parquet", 6)
    work = tempfile.mkdtemp(prefix="run-")
    S.word_count_stream(spark, live, f"{work}/t", f"{work}/c", files_per_batch=1)
    add_rest()
    got = S.word_count_stream(spark, live, f"{work}/t", f"{work}/c", files_per_batch=1)
    got = S.word_count_stream(spark, live, f"{work}/t", f"{work}/c", files_per_batch=1)
    check_against_sql(got, notes.WORD_COUNT_NOTES_SQL, sf_small)


def test_histogram_and_intake_resume(spark, sf_small):
    red, add_red = staged(f"{sf_small}/wine_red.parquet", 4)
    white, add_white = staged(f"{sf_small}/wine_white.parquet", 4)
    work = tempfile.mkdtemp(prefix="run-")
    sources = {"red": red, "white": white}
    S.histogram_stream(spark, sources, f"{work}/h", f"{work}/hc", files_per_batch=1)
    S.intake_stream(spark, sources, f"{work}/i", f"{work}/ic", files_per_batch=1)
    add_red()
    add_white()
    hist = S.histogram_stream(spark, sources, f"{work}/h", f"{work}/hc", files_per_batch=1)
    intake = S.intake_stream(spark, sources, f"{work}/i", f"{work}/ic", files_per_batch=1)
    check_against_sql(hist, profiling.QUALITY_HISTOGRAM_SQL, sf_small)
    check_against_sql(intake, S.STREAMING_DAILY_INTAKE_SQL, sf_small)


def test_ingest_stream_matches_batch_ingest(spark, sf_small):
    live, add_rest = staged(f"{sf_small}/sample_lines.parquet", 5)
    work = tempfile.mkdtemp(prefix="run-")
    S.ingest_stream(spark, live, f"{work}/t", f"{work}/c", files_per_batch=2)
    add_rest()
    got = S.ingest_stream(spark, live, f"{work}/t", f"{work}/c", files_per_batch=2)
    check_against_sql(got, ingest.INGEST_SAMPLE_FILES_SQL, sf_small)


def test_scoring_stream_equals_batch_scoring(spark, sf_small):
    from pyspark.ml import PipelineModel
    from oenolytics.columns import PROFILED
    from oenolytics.functions.labels import is_train, threshold_label
    from oenolytics.operators.features import complete_rows
    from oenolytics.operators.metrics import positive_probability
    from oenolytics.sources.tables import read_cohorts, stack_cohorts
    from pyspark.sql import functions as F

    red, add_red = staged(f"{sf_small}/wine_red.parquet", 3)
    white, add_white = staged(f"{sf_small}/wine_white.parquet", 3)
    work = tempfile.mkdtemp(prefix="run-")
    stacked = complete_rows(stack_cohorts(read_cohorts(spark, sf_small)), PROFILED)
    S.fit_tasty_model(stacked.filter(is_train()), f"{work}/m")
    sources = {"red": red, "white": white}
    S.scoring_stream(spark, sources, f"{work}/m", f"{work}/o", f"{work}/c", files_per_batch=1)
    add_red()
    add_white()
    got = S.scoring_stream(spark, sources, f"{work}/m", f"{work}/o", f"{work}/c", files_per_batch=1)
    model = PipelineModel.load(f"{work}/m")
    batch = model.transform(stacked.filter(~is_train()).withColumn("label", threshold_label("quality"))).select(
        "sample_id", "cohort", F.col("label").cast("int"), positive_probability().alias("probability"),
        F.col("prediction").cast("double"))
    assert_rows_match(rows(got), rows(batch), rel=1e-12, abs_=1e-12)


def test_stream_keeps_only_recent_versions_it_wrote(spark, sf_small):
    from oenolytics.sources import snapshots
    live, add_rest = staged(f"{sf_small}/tasting_notes.parquet", 6)
    add_rest()
    work = tempfile.mkdtemp(prefix="run-")
    got = S.word_count_stream(spark, live, f"{work}/t", f"{work}/c", files_per_batch=1)
    assert len(snapshots.committed_versions(spark, f"{work}/t")) <= 2
    check_against_sql(got, notes.WORD_COUNT_NOTES_SQL, sf_small)


def shuffled_deliveries(sf_dir: str):
    """Both cohorts' files in an order that makes some arrive late, half of them now and the rest on demand."""
    sources, more = {}, []
    for tag in ("red", "white"):
        sources[tag], add_rest = staged(f"{sf_dir}/wine_{tag}.parquet", 6)
        for i, name in enumerate(sorted(os.listdir(sources[tag]), reverse=True)):
            os.utime(os.path.join(sources[tag], name), (time.time() - 5000 + i,) * 2)
        more.append(add_rest)
    return sources, lambda: [add() for add in more]


def test_repeats_are_dropped_across_a_stop(spark, sf_small):
    sources, add_rest = shuffled_deliveries(sf_small)
    work = tempfile.mkdtemp(prefix="run-")
    repeats.distinct_stream(spark, sources, f"{work}/t", f"{work}/c", files_per_batch=1)
    add_rest()
    for folder in sources.values():  # everything comes once more, most of it long forgotten
        for name in sorted(os.listdir(folder)):
            pq.write_table(pq.read_table(os.path.join(folder, name)), os.path.join(folder, f"again-{name}"))
    got = repeats.distinct_stream(spark, sources, f"{work}/t", f"{work}/c", files_per_batch=2)
    check_against_sql(got, repeats.STREAMING_DROP_REPEATS_SQL, sf_small, rel=0.0, abs_=0.0)
    state = spark.read.format("statestore").load(f"{work}/c").select("key._at")
    newest = got.agg({"received_at": "max"}).first()[0]
    assert 0 < state.count() < got.count() / 10
    assert state.selectExpr("min(_at)").first()[0] >= newest - timedelta(days=7)


def test_deliveries_are_read_once(spark, sf_small, monkeypatch, capsys):
    def run_and_explain(writer, checkpoint):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        query.explain()

    monkeypatch.setattr(repeats, "run_to_end", run_and_explain)
    no_data_batches = "spark.sql.streaming.noDataMicroBatches.enabled"  # their plans have no scans
    spark.conf.set(no_data_batches, "false")
    try:
        repeats.streaming_drop_repeats(spark, sf_small)
    finally:
        spark.conf.unset(no_data_batches)
    assert capsys.readouterr().out.count("FileScan parquet") == 2


def test_odd_deliveries_pass_once(spark, sf_small):
    tables = {}
    for tag, name in (("red", "wine_red"), ("white", "wine_white")):
        some = pq.read_table(f"{sf_small}/{name}.parquet").slice(0, 6).to_pylist()
        for i, row in enumerate(some):  # made up: received before 1970, never, or without any key
            row["sample_id"] = i
            row["received_at"] = [datetime(1969, 12, 31), datetime(1970, 1, 1), None, row["received_at"], row["received_at"], None][i]
            if i > 3:
                row.update(sample_id=None, measured_at=None)
        tables[tag] = tempfile.mkdtemp(prefix="run-")
        schema = pq.read_schema(f"{sf_small}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(some + some, schema), os.path.join(tables[tag], "part-0.parquet"))
    work = tempfile.mkdtemp(prefix="run-")
    got = repeats.distinct_stream(spark, tables, f"{work}/t", f"{work}/c")
    assert got.groupBy("cohort", "sample_id").count().where("count = 1").count() == got.count() == 10


def test_laboratory_weeks_are_reported_and_corrected(spark, sf_mid):
    sources, add_rest = shuffled_deliveries(sf_mid)
    work = tempfile.mkdtemp(prefix="run-")
    score_alarm.alarm_stream(spark, sources, f"{work}/t", f"{work}/c", files_per_batch=1)
    add_rest()
    got = score_alarm.alarm_stream(spark, sources, f"{work}/t", f"{work}/c", files_per_batch=1)
    check_against_sql(got, score_alarm.STREAMING_LAB_SCORE_ALARM_SQL, sf_mid)
    told = score_alarm.reports(spark, f"{work}/t")
    last = got.agg({"week": "max"}).first()[0]
    assert rows(told.orderBy(*told.columns)) == rows(got.where(got.week < last).orderBy(*told.columns))


def test_a_shift_in_scoring_raises_an_alarm(spark):
    weeks = [("red", "A", date(2025, 1, 6), 100, 550, 3050, None), ("red", "A", date(2025, 1, 13), 50, 350, 2462, None), ("red", "A", date(2025, 1, 20), 9, 54, 326, None)]
    found = score_alarm.judge_weeks(spark.createDataFrame(weeks, score_alarm.WEEKS_SCHEMA)).orderBy("week").collect()
    assert [(r["n_prior"], r["alarm"]) for r in found] == [(0, False), (100, True), (150, False)]
