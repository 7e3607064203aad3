"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of each letter after the two before it.
The models are arrays sorted by a hash of the letters, with one column per language,
so a text is looked up once for all languages. The language with the lowest
cross-entropy per letter wins. A text is rejected if even the best model fits it no
better than it fits text of other languages.

Models with too many grams for one process stay in a table, which the grams of the texts
are joined with. Both forms hold every gram and give the same probabilities.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oenolytics.llm.common import without
from oenolytics.session import saved

ORDER = 3
BITS = 21  # of a code point
DISCOUNT = 0.75
UNKNOWN = "und"
RESULTS = ("lang_pred", "score", "cross_entropy", "accepted")
JUDGED = "lang_pred string, score double, cross_entropy double, accepted boolean"


@functools.cache
def _letters() -> np.ndarray:
    """Lower-case letter of each code point; 0 for everything that isn't a letter."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.int64)
    for code in range(sys.maxunicode + 1):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def letter_grams(text: str) -> np.ndarray:
    """Each letter or word end of a text with the two before it, packed into 63 bits.

    Everything between two words counts as one space (0). The text starts after a space.
    """
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
    keep = np.empty(len(codes), dtype=bool)
    keep[:1] = codes[:1] > 0
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
    letters = np.concatenate([np.zeros(2, dtype=np.int64), codes[keep]])
    return (letters[:-2] << 2 * BITS) | (letters[1:-1] << BITS) | letters[2:]


@dataclass
class LanguageModels:
    """Sorted hash arrays of log probabilities, one column per language."""

    languages: list[str]
    grams: list[np.ndarray]  # of 1, 2 and 3 letters, each sorted
    values: list[np.ndarray]  # log probability of the last letter, by gram and language
    backoffs: list[np.ndarray]  # log weight of the shorter history, by history and language
    limits: np.ndarray  # highest cross-entropy that a text of the language may have

    def cross_entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Mean negative log probability per letter under each model, and the number of letters."""
        grams = letter_grams(text)
        if not len(grams):
            return np.zeros(len(self.languages)), 0
        at = np.minimum(np.searchsorted(self.grams[2], grams), len(self.grams[2]) - 1)
        known = self.grams[2][at] == grams
        total = np.bincount(at[known], minlength=len(self.grams[2])) @ self.values[2]
        if not known.all():
            total = total + self.shorter(grams[~known], 2).sum(axis=0)
        return -total / len(grams), _letter_count(grams)

    def shorter(self, grams: np.ndarray, n: int) -> np.ndarray:
        """Log probabilities of grams of ``n + 1`` letters that no model has seen."""
        if n == 0:
            return np.broadcast_to(self.backoffs[0], (len(grams), len(self.languages)))
        histories, low = grams >> BITS, grams & (2 ** (BITS * n) - 1)
        at = np.minimum(np.searchsorted(self.grams[n - 1], histories), len(self.grams[n - 1]) - 1)
        weight = np.where((self.grams[n - 1][at] == histories)[:, None], self.backoffs[n][at], 0)
        at = np.minimum(np.searchsorted(self.grams[n - 1], low), len(self.grams[n - 1]) - 1)
        known = self.grams[n - 1][at] == low
        value = self.values[n - 1][at]
        if not known.all():
            value[~known] = self.shorter(low[~known], n - 1)
        return weight + value


def estimate(languages: list[str], grams: np.ndarray, counts: np.ndarray, discount: float = DISCOUNT) -> LanguageModels:
    """Interpolated Kneser-Ney models from counts of three-letter grams, by gram and language.

    A shorter gram counts the different letters seen before it. A model's limit is its lowest
    cross-entropy on the text of another language, so documents in two languages stay below it.
    """
    floor = 1.0 / (len(np.unique(grams & (2**BITS - 1))) + 1)  # an even chance for every letter, and one unseen
    tables, levels = [grams], [counts.astype(float)]
    for n in (2, 1):
        low = tables[0] & (2 ** (BITS * n) - 1)
        table, group = np.unique(low, return_inverse=True)
        seen = np.zeros((len(table), len(languages)))
        np.add.at(seen, group, levels[0] > 0)
        tables.insert(0, table)
        levels.insert(0, seen)

    values: list[np.ndarray] = []
    backoffs: list[np.ndarray] = [np.log(np.full(len(languages), floor))]
    below = np.full((1, len(languages)), floor)
    for n, (table, count) in enumerate(zip(tables, levels)):
        histories, group = np.unique(table >> BITS, return_inverse=True)
        total, kinds = np.zeros((2, len(histories), len(languages)))
        np.add.at(total, group, count)
        np.add.at(kinds, group, count > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
        lower = below if n == 0 else below[np.searchsorted(tables[n - 1], table & (2 ** (BITS * n) - 1))]
        below = np.maximum(count - discount, 0) / np.maximum(total, 1)[group] + weight[group] * lower
        values.append(np.log(below))
        if n:  # by the table of histories, where one that was never followed keeps the shorter model as it is
            spread = np.zeros((len(tables[n - 1]), len(languages)))
            at = np.minimum(np.searchsorted(tables[n - 1], histories), len(tables[n - 1]) - 1)
            found = tables[n - 1][at] == histories
            spread[at[found]] = np.log(weight[found])
            backoffs.append(spread)
        else:
            backoffs[0] = np.log(weight[0] * floor)

    fit = -(counts.T @ values[2]) / np.maximum(counts.sum(axis=0), 1)[:, None]  # of text by row, under the model by column
    return LanguageModels(languages, tables, values, backoffs, _limits(fit, floor))


def _limits(fit: np.ndarray, floor: float) -> np.ndarray:
    """Limit of each model, from the cross-entropies of text by row under the model by column."""
    other = np.where(np.eye(len(fit), dtype=bool), np.inf, fit).min(axis=0)
    return np.where(np.isfinite(other), np.maximum(other, np.diag(fit)), np.log(1 / floor))


@dataclass
class StoredModels:
    """The models of :func:`estimate` as a table, for any number of grams.

    The log probability of a letter is a sum: that of an even chance, the weights of its
    histories, and a gain for each gram ending in it that the language has seen.
    """

    languages: list[str]
    terms: DataFrame  # level, history (or gram), gram, lang, term
    floor: float
    limits: np.ndarray

    def cross_entropies(self, grams: DataFrame) -> DataFrame:
        """Column ``fits`` for each ``key`` of a table of its three-letter grams and their counts ``n``."""
        parts = [F.struct(F.lit(level).alias("level"), F.lit(history).alias("history"), _part(level, history).alias("gram"))
                 for level in range(1, ORDER + 1) for history in (True, False)]
        terms = grams.select("key", "n", F.inline(F.array(*parts))).groupBy("key", "level", "history", "gram").agg(F.sum("n").alias("n"))
        # The history of single letters is the same for all, so it counts them.
        letters = F.sum(F.when(F.col("history") & (F.col("level") == 1), F.col("n")))
        sums = terms.join(self.terms, ["level", "history", "gram"]).groupBy("key", "lang").agg(
            (-F.sum(F.col("n") * F.col("term")) / letters - float(np.log(self.floor))).alias("fit"))
        return sums.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("lang", "fit")))["fit"].alias("fits"))


def _part(level: int, history: bool) -> F.Column:
    """The last ``level`` letters of a gram, or those of them before the last."""
    part = F.col("gram").bitwiseAND(F.lit(2 ** (BITS * level) - 1))
    return F.shiftright(part, BITS) if history else part


def store_models(counted: DataFrame) -> StoredModels:
    """Models from a table of three-letter grams by ``lang``, with their counts ``n``."""
    letters = counted.select(_part(1, False)).distinct().count()
    floor = 1.0 / (letters + 1)
    levels = [counted]
    for level in (2, 1):
        shorter = levels[0].groupBy("lang", _part(level, False).alias("gram")).agg(F.count("*").alias("n"))
        levels.insert(0, saved(shorter, "letter_grams"))
    below = counted.select("lang").distinct().select("lang", F.lit(0).cast("long").alias("low"), F.lit(floor).alias("lower"))
    terms = []
    for level, counts in enumerate(levels, 1):
        before = counts.groupBy("lang", _part(level, True).alias("before")).agg(
            F.sum("n").alias("total"), (DISCOUNT * F.count("*") / F.sum("n")).alias("weight"))
        placed = counts.select("lang", "gram", "n", _part(level, True).alias("before"), _part(level - 1, False).alias("low"))
        shorter = F.col("weight") * F.col("lower")
        chance = (F.col("n") - DISCOUNT) / F.col("total") + shorter
        known = saved(placed.join(before, ["lang", "before"]).join(below, ["lang", "low"]).select(
            "lang", "gram", chance.alias("chance"), F.log(chance / shorter).alias("term")), "letter_chances")
        for history, table in ((True, before.select("lang", F.col("before").alias("gram"), F.log("weight").alias("term"))), (False, known)):
            terms.append(table.select(F.lit(level).alias("level"), F.lit(history).alias("history"), "gram", "lang", "term"))
        below = known.select("lang", F.col("gram").alias("low"), F.col("chance").alias("lower"))
    languages = sorted(r["lang"] for r in counted.select("lang").distinct().collect())
    models = StoredModels(languages, saved(functools.reduce(DataFrame.union, terms), "language_models"), floor, np.zeros(len(languages)))
    fit = {r["key"]: r["fits"] for r in models.cross_entropies(counted.withColumnRenamed("lang", "key")).collect()}
    models.limits = _limits(np.array([fit[lang] for lang in languages]), floor)
    return models


def fit_languages(docs: DataFrame, max_cells: int = 4_000_000) -> LanguageModels | StoredModels | None:
    """Models of the languages in ``lang``, from the letters of all ``text``; None without any.

    Letters are counted over all rows, and every gram is kept. If grams times languages
    exceed ``max_cells``, the models stay in a table instead of the memory of each process.
    Rows with a null language or text teach nothing.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                grams: list[np.ndarray] = []
                waiting = 0
                for text in rows["text"]:
                    grams.append(letter_grams(text))
                    waiting += len(grams[-1])
                    if waiting > 2_000_000:
                        yield _counted(lang, grams)
                        grams, waiting = [], 0
                if waiting:
                    yield _counted(lang, grams)

    learned = docs.select("lang", "text").where("lang is not null and text is not null")
    counted = learned.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = saved(counted, "letter_grams")
    if counted.select("gram").distinct().count() * counted.select("lang").distinct().count() > max_cells:
        return store_models(counted)
    kept = counted.toPandas()
    if kept.empty:
        return None
    languages = sorted(kept["lang"].unique())
    grams, row = np.unique(kept["gram"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[row, np.searchsorted(languages, kept["lang"])] = kept["n"]
    return estimate(languages, grams, counts)


def _counted(lang: str, grams: list[np.ndarray]) -> pd.DataFrame:
    gram, n = np.unique(np.concatenate(grams), return_counts=True)
    return pd.DataFrame({"lang": lang, "gram": gram, "n": n})


def identify(docs: DataFrame, models: LanguageModels | StoredModels | None, certainty: float = 20.0) -> DataFrame:
    """Documents with the columns ``lang_pred``, ``score``, ``cross_entropy`` and ``accepted``.

    ``score`` compares the cross-entropies of all languages: near 1, if one language fits far
    better than any other. ``accepted`` is false for text without letters and for text whose
    cross-entropy exceeds its language's limit; short texts need stronger evidence for that.

    A null text, or one without letters, is ``und`` with score 0; so is every text if no
    language was learned. Ties go to the first language by name. Repeated rows are judged
    alike, other columns pass through, and columns with the results' names are replaced.
    """
    plain = without(docs, *RESULTS)
    if isinstance(models, StoredModels):
        return _identify_stored(plain, models, certainty)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(JUDGED)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_judged(shared.value, t, certainty) for t in texts], columns=list(RESULTS))

    return plain.withColumn("_judged", judge("text")).select(*[plain[f"`{c}`"] for c in plain.columns], "_judged.*")


def _identify_stored(plain: DataFrame, models: StoredModels, certainty: float) -> DataFrame:
    """Texts are joined by a digest; copies count their grams together, which leaves the mean as it is."""
    languages, limits = models.languages, models.limits

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                gram, n = np.unique(letter_grams(text), return_counts=True)
                yield pd.DataFrame({"key": key, "gram": gram, "n": n})

    @F.pandas_udf(JUDGED)
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, fits in batches:
            rows = [_verdict(languages, limits, f, _letter_count(letter_grams(t)) if f is not None else 0, certainty) for t, f in zip(texts, fits)]
            yield pd.DataFrame(rows, columns=list(RESULTS))

    key = F.sha2(F.col("text").cast("binary"), 256)
    grams = plain.where("text is not null").select(key.alias("key"), "text").mapInPandas(count, "key string, gram long, n long")
    fits = models.cross_entropies(grams).select(F.col("key").alias("_key"), F.col("fits").alias("_fits"))
    joined = plain.withColumn("_key", key).join(fits, "_key", "left").withColumn("_judged", judge("text", "_fits"))
    return joined.select(*[f"`{c}`" for c in plain.columns], "_judged.*")


def _letter_count(grams: np.ndarray) -> int:
    return int(np.count_nonzero(grams & (2**BITS - 1)))


def _judged(models: LanguageModels | None, text: str | None, certainty: float) -> tuple[str, float, float | None, bool]:
    fits, letters = models.cross_entropies(text) if models and text else (None, 0)
    return _verdict(models.languages if models else [], models.limits if models else None, fits, letters, certainty)


def _verdict(
    languages: list[str], limits: np.ndarray | None, fits: np.ndarray | None, letters: int, certainty: float,
) -> tuple[str, float, float | None, bool]:
    if not letters:
        return UNKNOWN, 0.0, None, False
    best = int(np.argmin(fits))
    score = 1 / np.exp(-certainty * (fits - fits[best])).sum()
    excess = (fits[best] - limits[best]) - 60 / letters
    return languages[best], float(score), float(fits[best]), bool(excess <= 0)
