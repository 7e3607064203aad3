"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oenolytics.session import fresh_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved_by_key(df: DataFrame, key: str, kind: str) -> DataFrame:
    """Like :func:`saved`, in buckets of the key, so that joins on it leave these rows where they are."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{kind}_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.format("parquet").option("compression", "zstd").bucketBy(buckets, key)
    writer.option("path", fresh_dir(spark, kind)).saveAsTable(name)
    table = spark.table(name)
    table.schema  # resolved now, so the name is no longer needed; the files stay
    spark.sql(f"DROP TABLE {name}")
    return table


def without(df: DataFrame, *names: str) -> DataFrame:
    """The frame without columns of these names, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """The frame with all but the used columns under names of their own, and a function that restores them.

    Columns that a step adds in between can't clash with those of the input. The function
    returns the columns of the input, and added ones that it is given the names of.
    """
    names = {c: c if c in used else f"kept_{i}" for i, c in enumerate(df.columns)}
    return (
        df.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]),
        lambda result, *added: result.select(*[F.col(f"`{name}`").alias(c) for c, name in names.items()], *added),
    )


#: Bytes as they count for words: A-Z in lower case, ASCII other than letters and digits as a space.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def plain_words(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()
