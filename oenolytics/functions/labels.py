"""Label, tag and split expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed and cut of the repeatable 70/30 split: a row trains when the first
# 8 hex digits of md5('<seed>:<key>') read as an integer, mod 10000, fall below the cut.
SPLIT_SEED = 2018
SPLIT_BUCKETS = 10000
TRAIN_BUCKETS = 7000

TRAIN = "train"
TEST = "test"


def threshold_label(col: str | Column, threshold: float = 7) -> Column:
    """1 when the value is at least ``threshold``, else 0; a null value gives 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def category_label(col: str | Column, value: str) -> Column:
    """1 when the value equals ``value`` exactly, else 0; a null value gives 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(value), F.lit(1)).otherwise(F.lit(0)).cast("int")


def key_hash(key: str | Column, seed: int = SPLIT_SEED) -> Column:
    """The first 8 hex digits of the md5 of '<seed>:<key>' as an integer."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_bucket(key: str | Column, seed: int = SPLIT_SEED) -> Column:
    """Bucket 0..9999 of a key from the md5 of '<seed>:<key>'.

    The bucket depends only on the key, so every copy and re-measurement of a
    sample lands on the same side whatever the partitioning or row order.
    """
    return key_hash(key, seed) % F.lit(SPLIT_BUCKETS)


def is_train(key: str | Column = "sample_id", seed: int = SPLIT_SEED, cut: int = TRAIN_BUCKETS) -> Column:
    """True for training rows of the repeatable split."""
    return split_bucket(key, seed) < F.lit(cut)


def split_side(key: str | Column = "sample_id", seed: int = SPLIT_SEED, cut: int = TRAIN_BUCKETS) -> Column:
    """'train' or 'test' for each row of the repeatable split."""
    return F.when(is_train(key, seed, cut), F.lit(TRAIN)).otherwise(F.lit(TEST))


def clean_lab_code(col: str | Column = "lab_code") -> Column:
    """Merge spelling variants of a laboratory code.

    Leading and trailing spaces go, letters are upper-cased and each remaining
    space becomes '-', so 'lab-03', 'LAB-03 ' and ' LAB 03' all read 'LAB-03'.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.upper(F.trim(c)), " ", "-")
