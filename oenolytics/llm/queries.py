"""Corpus jobs: each applies one operator to its whole table, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolytics.llm import (
    decontamination, html_text, language_id, licenses, mixing, neighbours, quality, resampling, simhash, suffix_dedup, warc,
)

#: The notices that license digests count.
COUNTED_NOTICES = ["cc by", "general public license", "all rights reserved"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    """A part of the documents, from 0 to ``folds`` - 1, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def rank_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (_fold(3) == 1).alias("held_out"))
    ranked = quality.rank_documents(docs, _table(spark, data_dir, "labels"), "not held_out")
    return ranked.select("doc_id", "held_out", "score", "predicted")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, equal payloads once, and list what the archives hold."""
    return warc.archive_pages(_table(spark, data_dir, "pages"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the known languages of three quarters of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    models = language_id.fit_languages(docs.where("not held_out"))
    judged = language_id.identify(docs.drop("lang"), models)
    return judged.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    prints = simhash.saved(simhash.add_fingerprints(docs).drop("text"), "document_fingerprints")
    return simhash.near_duplicates(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the number of words that differ."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.add_leaks(docs, _table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.inline("leaks"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.removal_digests(suffix_dedup.mark_repeats(docs, length=400))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources with weights 5, 2, 1 plays."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.search(neighbours.index(vectors), vectors.where("vec_id % 20 = 0"), k=20)


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they read like the benchmark's texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=10, min_words=20)


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices and expressions of every document, and how much they restrict its use."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.license_digest(licenses.scan_licenses(docs), COUNTED_NOTICES)
