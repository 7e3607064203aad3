"""Streaming jobs over the sample tables, the export lines and the tasting notes."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from oenolytics.columns import MEASUREMENTS, PROFILED, QUALITY
from oenolytics.functions.labels import is_train, threshold_label
from oenolytics.operators import models as M
from oenolytics.operators import text as T
from oenolytics.operators.features import assembler, complete_rows
from oenolytics.operators.metrics import positive_probability
from oenolytics.plans import ingest
from oenolytics.plans.presentation import rounded, rounded_sql
from oenolytics.session import fresh_dir
from oenolytics.sources.export_lines import LINES_SCHEMA
from oenolytics.sources.tables import COHORT_TABLES, SAMPLE_SCHEMA, table_path, read_cohorts, stack_cohorts
from oenolytics.streaming.common import append_versions, read_latest, read_stream, run_to_end

WORD_COUNTS_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])
HISTOGRAM_SCHEMA = StructType([StructField("cohort", StringType()), StructField(QUALITY, IntegerType()), StructField("n", LongType())])
INTAKE_STATE_SCHEMA = StructType([
    StructField("cohort", StringType()), StructField("day", DateType()), StructField("n_rows", LongType()),
    StructField("n_scored", LongType()), StructField("sum_quality", LongType()),
])


def cohort_streams(spark: SparkSession, sources: dict[str, str], files_per_batch: int | None = None) -> DataFrame:
    """The cohort tables as one stream, each row tagged with its cohort."""
    streams = [read_stream(spark, path, SAMPLE_SCHEMA, files_per_batch).withColumn("cohort", F.lit(tag))
               for tag, path in sources.items()]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def cohort_sources(data_dir: str) -> dict[str, str]:
    return {tag: table_path(data_dir, name) for tag, name in COHORT_TABLES.items()}


def word_count_stream(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Running token counts of note lines; each micro-batch adds the words it changed."""
    lines = read_stream(spark, source, LINES_SCHEMA, files_per_batch)
    counts = T.word_counts(lines)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(append_versions(root, WORD_COUNTS_SCHEMA, ["word"])), checkpoint)
    return read_latest(spark, root, WORD_COUNTS_SCHEMA, ["word"])


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the tasting notes kept by a stream over the notes table."""
    base = fresh_dir(spark, "streams")
    return word_count_stream(spark, table_path(data_dir, "tasting_notes"), f"{base}/table", f"{base}/checkpoint")


def histogram_stream(spark: SparkSession, sources: dict[str, str], root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Running sample counts per cohort and score (null its own score)."""
    rows = cohort_streams(spark, sources, files_per_batch)
    counts = rows.groupBy("cohort", QUALITY).agg(F.count(F.lit(1)).alias("n"))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(append_versions(root, HISTOGRAM_SCHEMA, ["cohort", QUALITY])), checkpoint)
    return read_latest(spark, root, HISTOGRAM_SCHEMA, ["cohort", QUALITY])


def streaming_quality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample counts per cohort and score kept by a stream over both cohort tables."""
    base = fresh_dir(spark, "streams")
    return histogram_stream(spark, cohort_sources(data_dir), f"{base}/table", f"{base}/checkpoint")


def intake_stream(spark: SparkSession, sources: dict[str, str], root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Daily counts and score sums per cohort by measurement day, late rows folded in.

    The state is one row per cohort and day, small enough to keep for good, so no row
    is ever too late, whatever order the tables' files are read in. The score is summed
    as an integer, so the mean is exact whatever the batching.
    """
    rows = cohort_streams(spark, sources, files_per_batch)
    daily = rows.groupBy("cohort", F.to_date("measured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(QUALITY).alias("n_scored"),
        F.sum(F.col(QUALITY).cast("bigint")).alias("sum_quality"))
    run_to_end(daily.writeStream.outputMode("update").foreachBatch(append_versions(root, INTAKE_STATE_SCHEMA, ["cohort", "day"])), checkpoint)
    state = read_latest(spark, root, INTAKE_STATE_SCHEMA, ["cohort", "day"])
    return state.select(
        "cohort", "day", "n_rows", "n_scored",
        F.try_divide(F.col("sum_quality").cast("double"), F.col("n_scored")).alias("mean_quality"),
    )


def streaming_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sample counts and mean score per cohort by measurement date, from streams."""
    base = fresh_dir(spark, "streams")
    return rounded(intake_stream(spark, cohort_sources(data_dir), f"{base}/table", f"{base}/checkpoint"))


def fit_tasty_model(training_rows: DataFrame, model_dir: str) -> PipelineModel:
    """Fit assembler + logistic regression for a score of at least 7 and save it."""
    frame = training_rows.select(*MEASUREMENTS, threshold_label(QUALITY).cast("double").alias("label"))
    present = {r["label"] for r in frame.groupBy("label").count().collect()}
    M.check_trainable({("train", c): 1 for c in present})
    pipeline = Pipeline(stages=[assembler(MEASUREMENTS), M.classifier("logistic")])
    model = pipeline.fit(frame)
    model.write().save(model_dir)
    return model


def scoring_stream(spark: SparkSession, sources: dict[str, str], model_dir: str, out: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Score arriving held-out rows with a saved model; the file sink commits each batch once."""
    model = PipelineModel.load(model_dir)
    rows = complete_rows(cohort_streams(spark, sources, files_per_batch), PROFILED).filter(~is_train())
    scored = model.transform(rows.withColumn("label", threshold_label(QUALITY)))
    result = scored.select(
        "sample_id", "cohort", F.col("label").cast("int").alias("label"),
        positive_probability().alias("probability"), F.col("prediction").cast("double").alias("prediction"),
    )
    run_to_end(result.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out)


def streaming_score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on training rows in batch, then score held-out rows as they stream in."""
    base = fresh_dir(spark, "streams")
    train = complete_rows(stack_cohorts(read_cohorts(spark, data_dir)), PROFILED).filter(is_train())
    fit_tasty_model(train, f"{base}/model")
    return scoring_stream(spark, cohort_sources(data_dir), f"{base}/model", f"{base}/scored", f"{base}/checkpoint")


def ingest_stream(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge export lines into the typed sample tables as they arrive (same result as the batch ingest)."""
    lines = read_stream(spark, source, LINES_SCHEMA, files_per_batch)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        ingest.merge_deliveries(batch.sparkSession, batch, root, version=epoch_id)

    run_to_end(lines.writeStream.foreachBatch(merge), checkpoint)
    return ingest.current_samples_table(spark, root)


def streaming_ingest_sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed samples from export lines read as a stream, earliest delivery of each path winning."""
    base = fresh_dir(spark, "streams")
    return ingest_stream(spark, table_path(data_dir, "sample_lines"), f"{base}/table", f"{base}/checkpoint")


STREAMING_DAILY_INTAKE_SQL = rounded_sql("""
SELECT cohort, CAST(measured_at AS DATE) AS day, count(*) AS n_rows, count(quality) AS n_scored,
       avg(quality) AS mean_quality
FROM (SELECT 'red' AS cohort, * FROM wine_red UNION ALL SELECT 'white' AS cohort, * FROM wine_white)
GROUP BY ALL
""", ["mean_quality"])

