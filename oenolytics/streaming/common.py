"""Stream sources, the versioned sink and running a stream to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from oenolytics.session import is_dir
from oenolytics.sources import snapshots


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of a table as a stream, in file order, with a declared schema.

    ``path`` is a table folder whose files arrive over time, or a single
    Parquet file, which is read through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_dir(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress stays in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def append_versions(root: str, schema: StructType, keys: list[str]):
    """A foreachBatch function that adds each micro-batch to a table as a version, folding in earlier ones.

    A replayed batch writes the same version again.
    """

    def append(batch: DataFrame, epoch_id: int) -> None:
        rows = snapshots.with_earlier(batch.select(*schema.names), root, epoch_id)
        snapshots.write_version(_newest(rows, schema, keys), root, epoch_id)

    return append


def _newest(rows: DataFrame, schema: StructType, keys: list[str]) -> DataFrame:
    """The row of each key from its newest version."""
    rest = [f.name for f in schema if f.name not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), snapshots.VERSION).alias("_row"))
    return newest.select(*keys, "_row.*").select(*schema.names)


def read_latest(spark: SparkSession, root: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The newest row of each key (empty before the first batch).

    Keys match null-safely: a null score is its own key.
    """
    return _newest(snapshots.read_versions(spark, root, schema), schema, keys)
