"""Document operators against brute force and held-out accuracy, over small made-up rows with odd ones."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oenolytics.llm import decontamination, language_id, mixing, quality, simhash, suffix_dedup
from oenolytics.llm.suffix_order import suffix_order
from oenolytics.operators.components import linked_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"
RANDOM = random.Random(4)
SYLLABLES = {"xx": "ka lo mi ten ra su".split(), "yy": "bru gnol esh wip zad quo".split()}


def prose(lang, words):
    return " ".join("".join(RANDOM.choices(SYLLABLES[lang], k=RANDOM.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls, an empty and a very long text, copies, repeated rows, clashing column names."""
    rows = [(i, prose(lang := "xx" if i % 3 else "yy", RANDOM.randint(3, 200)), lang, f"s{i % 4}") for i in range(120)]
    rows += [(200, None, "xx", None), (None, "", None, "s1"), (201, "12 !!", "yy", "s1"), (202, prose("xx", 20_000), "xx", "s2")]
    rows += [(203, rows[5][1], "xx", "s0"), (203, rows[5][1], "xx", "s0"), (204, "a b " * 400, "xx", "s3")]
    return spark.createDataFrame([(*r, 0, "old", "old") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_languages(docs, none):
    models = language_id.fit_languages(docs.where("doc_id % 4 != 2"))
    judged = language_id.identify(docs, models).collect()
    assert len(judged) == docs.count()
    for r in judged:
        if r.text and any(c.isalpha() for c in r.text):
            assert r.lang_pred == r.lang or r.doc_id == 204
            assert 0 <= r.score <= 1
        else:
            assert (r.lang_pred, r.score, r.accepted) == ("und", 0.0, False)
    assert language_id.fit_languages(none) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}
    assert language_id.identify(none, models).count() == 0


def test_languages_keep_every_gram_in_tables(spark, docs, none):
    rare = spark.createDataFrame([(300, "pim fof pim", "zz")], "doc_id long, text string, lang string")
    known = docs.select("doc_id", "text", "lang").union(rare)
    new = spark.createDataFrame([(301, "kavu brulo xi pimka", None), (302, "pim", None)], known.schema)
    small, large = language_id.fit_languages(known), language_id.fit_languages(known, 10)
    assert isinstance(large, language_id.StoredModels) and large.languages == small.languages == ["xx", "yy", "zz"]
    assert np.allclose(large.limits, small.limits)
    by_row = [sorted(language_id.identify(known.union(new), m).collect(), key=str) for m in (small, large)]
    assert len(by_row[0]) == len(by_row[1])
    for a, b in zip(*by_row):
        assert (a.doc_id, a.text, a.lang_pred, a.accepted) == (b.doc_id, b.text, b.lang_pred, b.accepted)
        assert np.allclose([a.score, a.cross_entropy or 0], [b.score, b.cross_entropy or 0])
    assert {r.lang_pred for r in by_row[1] if r.doc_id in (300, 302)} == {"zz"}
    assert language_id.identify(none, large).count() == 0


def test_quality_ranks_held_out_documents(spark, none):
    good = [(i, prose("xx", 40), 1) for i in range(60)]
    bad = [(i, " | ".join([prose("xx", 1).upper()] * 30), 0) for i in range(60, 90)]
    rows = spark.createDataFrame([*good, *bad, (90, None, None), (91, "", None)], "doc_id long, text string, quality int")
    ranked = quality.rank_documents(rows.drop("quality"), rows, "doc_id % 3 != 1").join(rows, "doc_id").collect()
    assert len(ranked) == 92 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in ranked)
    held = [r for r in ranked if r.doc_id % 3 == 1 and r.quality is not None]
    assert min(r.score for r in held if r.quality) > max(r.score for r in held if not r.quality)
    assert {r.score for r in quality.rank_documents(none, rows).collect()} == set()


def near_groups(codes, radius=2):
    """Smallest reachable index of each code, by comparing all pairs."""
    group = list(range(len(codes)))
    for _ in codes:
        group = [min(group[j] for j, b in enumerate(codes) if ((a ^ b) & (2**64 - 1)).bit_count() <= radius) for a in codes]
    return group


@pytest.mark.parametrize("max_shard", [4000, 1])
def test_linked_fingerprints_equal_brute_force(spark, max_shard):
    codes = [0, -1]
    for _ in range(12):
        code = RANDOM.getrandbits(64) - 2**63
        for _ in range(8):
            codes.append(code)
            for bit in RANDOM.sample(range(63), RANDOM.randint(1, 3)):
                code ^= 1 << bit
    codes = list(dict.fromkeys(codes))
    links = simhash.link_fingerprints(spark.createDataFrame([(c,) for c in codes], "fingerprint long"), 2, max_shard)
    roots = {r.node: r.root for r in linked_groups(links).collect()}
    expected = near_groups(codes)
    found = [roots.get(c, c) for c in codes]
    assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))


def test_one_document_of_each_group_stays(docs, none):
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 5 in ids and 203 not in ids and 200 in ids and None not in ids
    assert simhash.keep_one(none).count() == 0


def test_suffix_order():
    for size in (1, 2, 30, 90):
        for letters in (1, 2, 5):
            text = bytes(RANDOM.choices(range(97, 97 + letters), k=size)) * 2
            for memory in (0, 1 << 20):  # without memory every queue is on disk
                order, shared = suffix_order(np.frombuffer(text, dtype=np.uint8), 400, memory)
                assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
                pairs = zip(order.tolist(), order[1:].tolist())
                assert shared.tolist() == [0, *[len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairs]]


@pytest.mark.parametrize("crowd_bytes", [1 << 22, 2_000, 0])
def test_repeated_passages_equal_brute_force(docs, none, crowd_bytes):
    length = 60
    texts = {r.doc_id: (r.text or "").encode() for r in docs.where("doc_id != 203").collect()}
    extra = docs.where("doc_id != 203")
    seen = collections.Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for r in suffix_dedup.removal_digests(suffix_dedup.mark_repeats(extra, length, crowd_bytes=crowd_bytes)).collect():
        text = texts[r.doc_id]
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone.update(range(i, i + length))
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(text), len(gone), spans, hashlib.sha256(kept).hexdigest())
    assert suffix_dedup.remove_repeats(suffix_dedup.mark_repeats(none)).count() == 0


def test_a_very_frequent_string_is_split_between_tasks(spark):
    length = 60
    words = [" ".join(f"{i}w{k}" for k in range(30)) for i in range(100)]
    texts = [w + "-" * 1_000 + w[::-1] for w in words]  # one string 941 times in each
    parts = spark.createDataFrame([(1, i, 1, t.encode()) for i, t in enumerate(texts)], "anchor long, checksum long, copies long, bytes binary")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.files.maxPartitionBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        ranges = suffix_dedup._count_strings(parts.repartition(8), length)
        found = {r.checksum: (r.low, r.high) for r in ranges.collect()}
        assert "skew=true" in ranges._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    seen = collections.Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for i, text in enumerate(texts):
        again = [at for at in range(len(text) - length + 1) if seen[text[at:at + length]] > 1]
        assert found[i] == (again[0], again[-1] + 1)


def test_benchmark_leaks(spark, docs, none):
    items = spark.createDataFrame([(1, prose("yy", 30)), (2, prose("yy", 12)), (3, None), (4, "?!")], "item_id long, text string")
    texts = {r.item_id: r.text for r in items.collect()}
    changed = texts[1].split()
    changed[3], changed[11] = "new", "other"
    del changed[20]
    rows = [(1, prose("xx", 50) + " " + texts[1].upper() + ", " + prose("xx", 9)), (2, " ".join(changed)), (3, texts[2]), (4, texts[1][:40]), (5, None)]
    marked = decontamination.add_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items)
    found = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in marked.collect()}
    assert found == {1: [(1, 0)], 2: [(1, 3)], 3: [(2, 0)], 4: [], 5: []}
    assert decontamination.add_leaks(docs, items).where("size(leaks) > 0").count() == 0
    assert decontamination.add_leaks(docs, items.where("false")).where("size(leaks) > 0").count() == 0
    assert decontamination.add_leaks(none, items).count() == 0


@pytest.mark.parametrize("length", [15, 59, 200])
def test_leaks_with_words_that_no_item_holds(length):
    chance = random.Random(length)
    items = [[f"w{chance.randrange(5000)}" for _ in range(length)] for _ in range(100)]
    prepared = decontamination.Items(list(range(100)), [" ".join(i) for i in items], decontamination.LeakSettings())
    for item in items:
        for at in chance.sample(range(length), length // 5):
            item[at] = f"new{at}"
    found = decontamination.find_leaks(["before it " + " ".join(i) + " after it" for i in items], prepared)
    assert sum(any(leak[0] == k for leak in leaks) for k, leaks in enumerate(found)) >= 95


def test_short_items_leave_the_search_for_others_alone():
    chance = random.Random(3)
    items = [[f"w{chance.randrange(400)}" for _ in range(20)] for _ in range(60)]
    texts = [" ".join(f"w{chance.randrange(400)}" for _ in range(300)) for _ in range(50)] + ["so " + " ".join(items[7]) + " w5"]
    found, searched = [], []
    for short in ([], [["w5"], ["w6", "so"]]):
        prepared = decontamination.Items(list(range(60 + len(short))), [" ".join(i) for i in items + short], decontamination.LeakSettings())
        found.append(decontamination.find_leaks(texts, prepared))
        searched.append(sum(len(prepared.hits(np.array([prepared.numbers.get(w, 0) for w in t.split()]), 3)[0]) for t in texts))
    assert searched[0] == searched[1]
    for text, without, with_short in zip(texts, *found):
        words = text.split()
        assert without == [leak for leak in with_short if leak[0] < 60]
        assert [leak[0] for leak in with_short if leak[0] >= 60] == [60 + k for k, there in enumerate(("w5" in words, ("w6", "so") in zip(words, words[1:]))) if there]
    assert [leak[0] for leak in found[0][-1]] == [7]


def test_edit_distance_equals_the_plain_table():
    for _ in range(200):
        item = [RANDOM.randint(1, 4) for _ in range(RANDOM.randint(1, 10))]
        passage = [RANDOM.randint(0, 4) for _ in range(RANDOM.randint(0, 15))]
        row = [0] * (len(passage) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(passage, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.fewest_edits(np.array(item), np.array(passage, dtype=int)) == min(row)


def test_mix_reaches_its_targets(spark, docs, none):
    rows = [(i, "w " * RANDOM.randint(0, 9), f"s{i % 7}") for i in range(3000)] + [(i, "w w", "t") for i in range(3000, 3020)]
    small = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(small).cache()
    total = mixed.agg(F.sum("size"), F.sum("taken")).first()
    assert total[0] - 30 <= total[1] <= total[0]
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 20 and r.target <= 3 * r.size + 1e-6
    assert mixed.agg(F.max("copies")).first()[0] == 3
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(small.repartition(5)).collect())
    played = mixing.play(mixing.mix_sources(small, played_only=True)).select("finish_time", "doc_id").collect()
    assert len(played) == mixed.agg(F.sum("copies")).first()[0] - mixed.where("size = 0").agg(F.sum("copies")).first()[0] + sum(1 for r in played if not rows[r.doc_id][1])
    assert [r.finish_time for r in played] == sorted(r.finish_time for r in played)
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(none).count() == 0


def test_a_very_long_document_shifts_the_mix_by_half_at_most(spark):
    rows = [(i, "w " * 10, f"s{i % 5}") for i in range(2000)] + [(5000, "w " * 6000, "s1")]
    for seed in range(4):  # the long ones come at different places
        mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), seed=seed)
        for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
            assert abs(r.taken - r.target) <= 6000 / 2 + 10


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == {"a": 30.0, "b": 120.0, "c": 60.0, None: 0.0}
