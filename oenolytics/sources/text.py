"""Plain text sources and the 'word TAB count' text sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SEP = "\n"
BYTE_ORDER_MARK = "\ufeff"
WORD_JOINER = "\u2060"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One record per line of the text files under ``path`` (column ``value``).

    Only a line feed ends a line, so a carriage return stays in the record and
    is handled by the line clean-up of each job.
    """
    return spark.read.option("lineSep", LINE_SEP).text(path)


def write_counts_text(counts: DataFrame, path: str, word: str = "word", count: str = "count") -> None:
    """Write one 'word TAB count' line per row as text part files.

    Fails when ``path`` already exists, so an earlier result is never overwritten. Readers
    drop a byte-order mark at the beginning of a file, so a word that begins with one gets a
    word joiner in front (as does a word that begins with a joiner, to tell them apart).
    """
    marked = F.regexp_replace(F.col(word), f"^(?=[{BYTE_ORDER_MARK}{WORD_JOINER}])", WORD_JOINER)
    lines = counts.select(F.concat_ws("\t", marked, F.col(count).cast("string")).alias("value"))
    lines.write.mode("errorifexists").option("lineSep", LINE_SEP).text(path)


def read_counts_text(spark: SparkSession, path: str) -> DataFrame:
    """Read 'word TAB count' lines back, splitting each at its last tab.

    A word may itself contain tabs; the count is the digits after the last one.
    """
    lines = read_text_lines(spark, path)
    count = F.substring_index(F.col("value"), "\t", -1)
    word = F.substring(F.col("value"), F.lit(1), F.char_length("value") - F.char_length(count) - 1)
    return lines.select(F.regexp_replace(word, f"^{WORD_JOINER}", "").alias("word"), count.cast("bigint").alias("count"))
