"""Text jobs against reference SQL, golden tokenization and the sketch's error bound."""

import os
import random
import tempfile
from collections import Counter
from itertools import combinations

import pytest

from oenolytics.operators import text as T
from oenolytics.plans import notes as N
from oenolytics.sources.text import read_counts_text, write_counts_text
from tests.compare import check_against_sql

JOBS = [
    (N.scan_note_lines, N.SCAN_NOTE_LINES_SQL),
    (N.tokenize_notes, N.TOKENIZE_NOTES_SQL),
    (N.token_frequency_by_source, N.TOKEN_FREQUENCY_BY_SOURCE_SQL),
    (N.top_words, N.TOP_WORDS_SQL),
    (N.word_count_notes, N.WORD_COUNT_NOTES_SQL),
    (N.panel_signature_words, N.PANEL_SIGNATURE_WORDS_SQL),
    (N.write_word_counts, N.WRITE_WORD_COUNTS_SQL),
    (N.words_used_together, N.WORDS_USED_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_notes_match_sql(spark, sf_odd, job, sql):
    check_against_sql(job(spark, sf_odd), sql, sf_odd)


def test_golden_tokens(spark):
    lines = spark.createDataFrame([("a b  a",), ("",), ("B a\tb \r",), ("it's a",)], "value string")
    got = {r["word"]: r["count"] for r in T.word_counts(lines).collect()}
    assert got == {"a": 3, "": 3, "b": 1, "B": 1, "a\tb": 1, "it's": 1}


def test_text_sink_round_trip_and_refuses_existing_folder(spark):
    # Made-up counts with awkward words: tabs, a carriage return, Unicode forms.
    rows = [("a\tb", 2), ("x\r", 1), ("rosé", 4), ("rosé", 5), ("", 3)]
    counts = spark.createDataFrame(rows, "word string, count bigint")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "counts")
    write_counts_text(counts, out)
    assert sorted(tuple(r) for r in read_counts_text(spark, out).collect()) == sorted(rows)
    with pytest.raises(Exception):
        write_counts_text(counts, out)


@pytest.mark.parametrize("word", ["\ufeffoak", "\ufeff", "\u2060oak", "\u2060\ufeffoak", "\ufeff\ufeffoak"])
def test_a_byte_order_mark_survives_at_the_beginning_of_a_file(spark, word):
    counts = spark.createDataFrame([(word, 3), ("pear", 2)], "word string, count bigint").coalesce(1)
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "counts")
    write_counts_text(counts, out)
    assert sorted(tuple(r) for r in read_counts_text(spark, out).collect()) == sorted([(word, 3), ("pear", 2)])


def test_signature_words_of_very_large_counts(spark):
    rows = [("a", "oak", 10**9), ("b", "oak", 5), ("a", "pear", 10**10), ("b", "pear", 2 * 10**10)]
    found = T.signature_words(spark.createDataFrame(rows, "panel string, word string, count bigint"), "panel").collect()
    assert [(r["panel"], r["word"]) for r in sorted(found)] == [("a", "oak"), ("b", "pear")]


def test_approx_top_words_error_bound(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/tasting_notes.parquet").repartition(5)
    exact = Counter()
    for (v,) in lines.select("value").collect():
        v = v[:-1] if v.endswith("\r") else v
        exact.update(w for w in v.split(" ") if w)
    n = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    got = T.approx_top_words(lines, 100).collect()
    assert [r["rank"] for r in got] == list(range(1, 101))
    returned = {r["word"] for r in got}
    for r in got:
        assert abs(r["count"] - exact[r["word"]]) <= 0.0005 * n
        assert exact[r["word"]] >= c100 - 0.001 * n
    for w, c in exact.items():
        if c > c100 + 0.001 * n:
            assert w in returned


def test_words_together_just_at_the_limit(spark):
    # 700 made-up notes: a and b meet in exactly 7 of them, b and c in 6.
    notes = ["a b b"] * 7 + ["b c"] * 6 + ["x"] * 687 + ["", "  "]
    found = T.words_together(spark.createDataFrame([(n,) for n in notes], "value string")).collect()
    assert [(r["words"], r["n_notes"], r["lift"]) for r in found] == [(["a", "b"], 7, pytest.approx(700 / 13))]
    assert T.words_together(spark.createDataFrame([("",)], "value string")).count() == 0


def test_words_together_equal_a_plain_count_of_every_set(spark):
    # Made-up notes in which any of 12 words may meet.
    chance = random.Random(4)
    notes = [chance.sample("abcdefghijkl", chance.randint(1, 7)) for _ in range(3000)]
    lines = spark.createDataFrame([(" ".join(n),) for n in notes], "value string").repartition(7)
    expected = Counter(s for n in notes for k in range(2, 8) for s in combinations(sorted(n), k))
    found = {tuple(r["words"]): r["n_notes"] for r in T.words_together(lines).collect()}
    assert found == {s: n for s, n in expected.items() if n >= 30}


def test_a_pass_over_the_notes_reads_a_bit_per_note_and_word_and_returns_a_row_per_set(spark):
    notes = spark.createDataFrame([(["a", "b", "b", "x"],), (["b", "c"],)] * 3200, "words array<string>").coalesce(1)
    packed = notes.mapInArrow(T._packed_notes(["a", "b", "c"]), "notes binary")
    assert sum(len(r["notes"]) for r in packed.collect()) == 3 * 6400 / 8
    counted = T._count_sets(packed, 3, [((0,), [1, 2]), ((1,), [2])])
    assert sorted(map(tuple, counted.collect())) == [(0, 3200), (2, 3200)]
