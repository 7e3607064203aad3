"""Document quality by Bradley-Terry ranking.

Each pair of a good and a bad document is a comparison that the good one wins. Logistic
loss on the difference of their features gives every document a strength. The threshold
between good and bad is a quantile of the strengths of all labelled documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oenolytics.llm.common import without
from oenolytics.session import saved

#: What is measured of a text; all are shares or logarithms, so long texts don't outweigh short ones.
FEATURES = (
    "upper", "digits", "marks", "symbols", "spaces", "lines", "repeated_words", "repeated_lines", "word_length",
    "long_words", "squeezed", "length", "empty",
)
_KINDS = np.full(256, 4)  # of bytes: 0 upper, 1 digit, 2 sentence mark, 3 other symbol, 4 other, 5 space, 6 line feed
_KINDS[ord("A"):ord("Z") + 1] = 0
_KINDS[ord("0"):ord("9") + 1] = 1
_KINDS[33:48] = _KINDS[58:65] = _KINDS[91:97] = _KINDS[123:127] = 3
_KINDS[[ord(c) for c in ".,;:?'\"-()"]] = 2
_KINDS[[9, 11, 12, 13, 32]] = 5
_KINDS[10] = 6


def features(text: str | None) -> np.ndarray:
    """Shares of characters, repetition and lengths of a whole text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.eye(len(FEATURES))[-1]
    kinds = np.bincount(_KINDS[np.frombuffer(raw, dtype=np.uint8)], minlength=7) / len(raw)
    lines = [line for line in raw.split(b"\n") if line]
    letters = len(raw) * (1 - kinds[5] - kinds[6])
    return np.array([
        *kinds[:4], kinds[5], kinds[6],
        1 - len(set(words)) / len(words),
        1 - len(set(lines)) / len(lines),
        np.log(letters / len(words)),
        sum(len(w) > 20 for w in words) / len(words),
        len(zlib.compress(raw, 1)) / len(raw),
        np.log(len(raw)) / 10,
        0.0,
    ])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the strength at which good begins."""

    weights: np.ndarray
    threshold: float = 0.0


def fit_pairs(good: np.ndarray, bad: np.ndarray, per_document: int = 20, penalty: float = 1e-3, seed: int = 5) -> np.ndarray:
    """Weights under which good documents beat bad ones, by Newton's method on the logistic loss.

    Every document of the larger class meets ``per_document`` random ones of the other.
    """
    random = np.random.default_rng(seed)
    n = per_document * max(len(good), len(bad))
    ahead = good[np.resize(random.permutation(len(good)), n)] - bad[random.integers(len(bad), size=n)]
    weights = np.zeros(ahead.shape[1])
    for _ in range(30):
        upset = 1 / (1 + np.exp(np.clip(ahead @ weights, -50, 50)))  # chance that the bad one wins
        slope = ahead.T @ upset / n - penalty * weights
        curve = (ahead * (upset * (1 - upset))[:, None]).T @ ahead / n + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def measure(docs: DataFrame) -> DataFrame:
    """Documents with the column ``features`` instead of ``text``."""

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(features)

    return without(docs, "features").withColumn("features", measured("text")).drop("text")


def fit_quality(labelled: DataFrame, max_rows: int = 20_000) -> QualityModel | None:
    """A model from rows with ``features`` and ``quality`` (1 good, 0 bad); None if a class is missing.

    The weights are learned from at most ``max_rows`` rows of each class, chosen by a hash of
    their features; the threshold is taken from the strengths of all labelled rows, at the
    quantile that leaves the share of bad documents below it.
    """
    known = labelled.where("quality in (0, 1)")
    chosen = [known.where(F.col("quality") == q).select("features").orderBy(F.xxhash64("features")).limit(max_rows) for q in (0, 1)]
    # Saved first: collected at once, every task would send the driver rows of its own.
    sides = [saved(rows, "quality_sample").toPandas()["features"] for rows in chosen]
    if not all(map(len, sides)):
        return None
    bad, good = (np.stack(list(s)) for s in sides)
    weights = fit_pairs(good, bad)
    strengths = known.select("quality", strength(weights).alias("strength"))
    share = strengths.agg(F.avg(1 - F.col("quality"))).first()[0]
    below, above = strengths.agg(F.percentile_approx("strength", [max(0.0, share - 0.002), min(1.0, share + 0.002)], 10_000)).first()[0]
    return QualityModel(weights, (below + above) / 2)


def strength(weights: np.ndarray):
    """Expression for the weighted sum of the features."""
    terms = [F.get("features", k) * float(w) for k, w in enumerate(weights)]
    return sum(terms[1:], terms[0])


def score(measured: DataFrame, model: QualityModel | None) -> DataFrame:
    """Rows of :func:`measure` with ``score`` (0 to 1) and ``predicted`` instead of ``features``.

    The score is the chance to win against a document at the threshold, so 1 is predicted
    from 0.5 on. Without a model every score is 0.5.
    """
    rated = F.lit(0.5) if model is None else 1 / (1 + F.exp(model.threshold - strength(model.weights)))
    rows = without(measured, "score", "predicted").withColumn("score", rated).drop("features")
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def rank_documents(docs: DataFrame, labels: DataFrame, learn: str = "true") -> DataFrame:
    """Score every document, learning from those that ``labels`` marks and the condition ``learn`` admits.

    ``docs`` needs ``doc_id`` and ``text``; its other columns pass through. ``labels`` has
    ``doc_id`` and ``quality``; other values than 0 and 1, and null ids, teach nothing. Null,
    empty and repeated texts are scored like any other. An empty table gives no rows.
    """
    measured = saved(measure(docs), "quality_features")
    marked = labels.select("doc_id", "quality").where("quality in (0, 1)").distinct()
    model = fit_quality(measured.where(learn).select("doc_id", "features").join(marked, "doc_id"))
    return score(measured, model)
