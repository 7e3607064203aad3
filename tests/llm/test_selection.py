"""Resampling, license scans and hard negatives against brute force, over small made-up rows with odd ones."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from oenolytics.llm import hard_negatives, licenses, resampling

RANDOM = random.Random(8)
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs(text, longest):
    found = words(text)
    return [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: repeated lines, nulls, an empty and a very long text, repeated rows, clashing column names."""
    lines = [" ".join(RANDOM.choices(["a", "Bb", "ñ-É", "cc by", "7,", "GPL", "sol"], k=RANDOM.randint(0, 7))) for _ in range(30)]
    rows = [(i, "\n".join(RANDOM.choices(lines, k=RANDOM.randint(0, 9)))) for i in range(150)]
    rows += [(200, None), (201, ""), (None, lines[3] * 9), (202, "sol É " * 30_000), (203, "\n\n" + rows[5][1]), (203, "\n\n" + rows[5][1])]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, score string, line int").repartition(3)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, docs, longest):
    target = spark.createDataFrame([("sol a\nsol BB a",), (None,), ("",)], "text string")
    features = resampling.Features(longest, 50)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    s, t = (collections.Counter(zlib.crc32(f.encode()) % 50 for text in texts for f in runs(text, longest))
            for texts in ([x for _, x in rows], [r.text for r in target.collect()]))
    gains = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)}
    expected = []
    for doc_id, text in rows:
        found = [gains[zlib.crc32(f.encode()) % 50] for f in runs(text, longest)]
        weight = sum(found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, len(words(text)), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    eligible = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    drawn = 30 * len(eligible) // 100
    ranked = [(*r, i + 1 if i < drawn else None) for i, r in enumerate(eligible)] + [(*r, None) for r in expected if r[1] < 20]
    found = resampling.resample(docs, target, 30, 20, features)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked, key=str) and drawn > 5


def test_resampling_of_empty_tables(docs):
    none = docs.where("false")
    assert resampling.resample(none, docs).count() == 0
    assert resampling.resample(docs, none).where("weight is not null").count() == docs.count()


def test_notices_equal_brute_force(spark, docs):
    phrases = {"a a": "double", "cc by": "cc-by", "sol": "gpl", "bb ñ": "none"}
    for r in licenses.scan_licenses(docs, phrases).collect():
        found = words(r.text)
        places = [(p, i) for p in phrases for i in range(len(found)) if found[i:i + len(p.split())] == p.split()]
        assert r.n_words == len(found) and sorted((n.phrase, n.word) for n in r.notices) == sorted(places)
    assert licenses.scan_licenses(docs.where("false")).count() == 0


@pytest.mark.parametrize("expression, labels, strictness", [
    ("mit", {"mit"}, 0.1), ("mit or gpl-2.0+ and cc-by-nc-4.0", {"mit", "gpl", "cc-by-nc"}, 0.1), ("(mit or gpl-2.0) and cc-by-4.0.", {"mit", "gpl", "cc-by"}, 0.2),
    (" gpl-2.0 with classpath-exception or cc-by-nd-4.0 */", {"gpl", "cc-by-nd"}, 0.3), ("mit and (lgpl-3.0 or (", {"mit", "lgpl"}, 0.5),
    ("mit) or gpl", {"mit"}, 0.1), ("apache-2.0 this file", {"apache"}, 0.1), ("mit or\ngpl", {"mit"}, 0.1), ("licenseref-own", {"other"}, 0.5),
    ("((agpl-3.0 or cc0-1.0) and (bsd-3-clause or mpl-2.0))", {"agpl", "public-domain", "bsd", "mpl"}, 0.1),
])
def test_expressions(expression, labels, strictness):
    assert licenses.evaluate(expression) == (labels, pytest.approx(strictness))


@pytest.mark.parametrize("text", ["", "(", "or mit", ") mit", "\nmit", "é"])
def test_no_expression(text):
    assert licenses.evaluate(text) is None


def test_license_digest(spark):
    rows = [(1, "All rights, RESERVED. CC BY-NC cc\nby"), (2, "# SPDX-License-Identifier: (MIT OR GPL-2.0)\nx"), (3, None), (4, "License: none of your business")]
    found = licenses.license_digest(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")), ["all rights reserved", "cc by"])
    assert sorted(map(tuple, found.collect())) == [
        (1, 8, 3, 0, 6, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0), (2, 9, 0, None, None, "", "gpl,mit", 0.1),
        (3, 0, 0, None, None, "", "", 0.0), (4, 5, 0, None, None, "", "", 0.0)]


def hardest(rows, anchors, positives, negatives):
    """Every row of the result, by comparing all pairs."""
    for a, a_label, query in anchors:
        scores = sorted((-sum(x * y for x, y in zip(query, v)), i, label) for i, label, v in rows if i != a and len(v) == len(query))
        for p, i, _ in [s for s in scores if s[2] == a_label][:positives]:
            fits = [s for s in scores if s[2] != a_label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            yield from ((a, i, rank, n, -p, -score) for rank, (score, n, _) in enumerate(fits[:negatives], 1))


def test_hard_negatives_equal_brute_force(spark):
    random = np.random.default_rng(3)
    middles = random.integers(-60, 60, (6, 8))
    rows = [(i, i % 4, (middles[i % 6] + random.integers(-12, 12, 8)).tolist()) for i in range(900)]
    rows += [(i, i % 3, rows[5][2]) for i in range(900, 1700)] + [(1700, 1, [0] * 8), (1701, 2, [3, 4]), (1702, 1, [3, 4]), (1703, 2, [2, 3])]
    odd = [(1800, None, [1.0] * 8), (1801, 1, None), (1802, 1, [None] * 8), (1803, 1, [float("nan")] * 8)]
    table = spark.createDataFrame([(i, label, v and [x if x is None else x / 256 for x in v], 0) for i, label, v in rows + odd], "vec_id long, label int, embedding array<double>, score int")
    vectors = hard_negatives.whole_numbers(table.repartition(3))
    found = hard_negatives.mine(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 1700"), block_rows=9, tree_rows=400).collect()
    expected = list(hardest(rows, [r for r in rows if r[0] % 50 == 0 or r[0] > 1700], 5, 3))
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 200
    assert hard_negatives.mine(vectors.where("false"), vectors).count() == hard_negatives.mine(vectors, vectors.where("false")).count() == 0


def test_tree_leaves_out_far_branches():
    random = np.random.default_rng(5)
    vectors = np.repeat(random.integers(-300, 300, (40, 8)), 100, axis=0) + random.integers(-5, 5, (4000, 8)).astype(float)
    tree = hard_negatives.RowTree(np.arange(4000), vectors, np.zeros(4000, dtype=int), leaf=50)
    few = slice(None, None, 80)
    wanted = hard_negatives.Windows(np.arange(4000)[few], vectors[few], np.zeros(50), np.full(50, -np.inf), np.full(50, np.inf))
    query, ids, scores = tree.first(wanted, 3, True)
    products = vectors[few] @ vectors.T
    products[np.arange(50), np.arange(4000)[few]] = -np.inf
    assert (np.sort(products, axis=1)[:, ::-1][:, :3] == scores.reshape(50, 3)).all()
    assert tree.compared < 50 * 4000 / 2
