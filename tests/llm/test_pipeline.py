"""The corpus pipeline keeps clean documents whole and all of their columns."""

import random

import pytest

import corpus_pipeline

RANDOM = random.Random(12)
EXTRA = ["_row", "repeats", "score", "fingerprint", "leaks", "size"]


def prose(words):
    return " ".join("".join(RANDOM.choices("ka lo mi ten ra su".split(), k=RANDOM.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents, a third of them sharing a passage of 51 words or more, and columns named like those of the stages."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    shared = [prose(60) for _ in range(5)]
    rows = [(i, prose(80) + (f"\n{shared[i % 5]}\n{prose(40)}" if i % 3 == 0 else ""), "xx", f"s{i % 2}", i) for i in range(150)]
    rows = [(*r, *[f"{name} {r[0]}" for name in EXTRA]) for r in rows]
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, shared, {r[0]: r[1] for r in rows}


def test_stages_keep_all_columns(spark, folder):
    folder, _, texts = folder
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.select("doc_id", *EXTRA).collect()
        assert {r.doc_id for r in rows} and all(r[name] == f"{name} {r.doc_id}" for r in rows for name in EXTRA)


def test_repeated_passages_go_and_the_rest_stays(spark, folder):
    folder, shared, texts = folder
    kept = corpus_pipeline.without_repeated_passages(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()
    assert len(kept) == len(texts)
    assert not any(passage in r.text for passage in shared for r in kept)
    assert all(r.text == texts[r.doc_id] for r in kept if r.doc_id % 3) and all(len(r.text) > 300 for r in kept)
