"""Documents to a training mix: language, near copies, repeated passages, benchmark leaks, source weights.

Each stage takes the documents that the one before it kept, and its result is written
before the next one starts, so a lost executor or a later failure costs one stage at most.
All columns of the documents pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolytics.llm import decontamination, language_id, mixing, simhash, suffix_dedup
from oenolytics.llm.common import set_aside
from oenolytics.session import saved

#: Bytes of a repeated passage: 50 words of five letters, spaces included.
PASSAGE = 250


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like one of the languages in ``lang``; those without letters go."""
    docs, restored = set_aside(docs, "text", "lang")
    return restored(language_id.identify(docs, language_id.fit_languages(docs)).where("accepted"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of 3-word shingles differ in 2 bits at most."""
    return simhash.keep_one(docs, radius=2, shingle=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages of about 50 words or more that occur more than once."""
    docs, restored = set_aside(docs, "text", "n_chars")
    rest = suffix_dedup.remove_repeats(suffix_dedup.mark_repeats(docs, length=PASSAGE))
    return restored(rest.withColumn("n_chars", F.length("text").cast("long")))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with a fifth of its words changed."""
    docs, restored = set_aside(docs, "text")
    marked = decontamination.add_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return restored(marked.where("size(leaks) = 0"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix in playing order: sources weigh 5, 2, 1 in turn, and none plays over three times."""
    docs, restored = set_aside(docs, "doc_id", "text", "source")
    return restored(mixing.play(mixing.mix_sources(docs, played_only=True)))


STAGES = [
    ("language_id", known_language),
    ("simhash_dedup", one_of_near_copies),
    ("suffix_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("source_mixing", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
