"""Pages, archives, vectors and chats: exact round trips and brute force over made-up rows."""

import gzip
import hashlib
import io
import re

import numpy as np
import pytest

from oenolytics.llm import chat, html_text, neighbours, warc


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""), ("<script>var a='<p>no</p>'</script>", ""),
    ("<body><nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p><b>One\n two<br>three<p>Four.</article><footer>(c)</footer>", "A & B\nOne two three\nFour."),
    ("<body class='has-sidebar'><header>Site</header><div class='content with-sidebar'><p>A long enough text.</p><p>End</p>"
     "<div class='comments'><p>What a reader says about it, at length.</p></div></div><div id=sidebar>More</div>", "A long enough text.\nEnd"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("page", [
    "<main><h1>Title</h1><section><p>{long}</p></section><section><p>{short}</p></section></main>",
    "<main><h1>Title</h1><section><p>{long}</p><p>{long}</p><p>{long}</p><p>{long}</p></section><section><h2>More</h2><p>A</p><p>B</p><p>C</p><p>D</p></section></main>",
    "<div><h1>Title</h1></div><div><p>{short}</p></div><div><p>{long}</p><p>{long}</p></div>",
    "<div><div><h1>Title</h1></div><section><p>{long}</p></section><section><p>{short}</p></section></div>",
])
def test_articles_of_several_parts_stay_whole(page):
    page = page.format(long="Many words. " * 75, short="Few words. " * 14)
    whole = [" ".join(line.split()) for line in re.sub("<[^>]*>", "\n", page).split("\n") if line.strip()]
    menu = "<nav><a href=x>Menu</a></nav>"
    assert html_text.main_text(f"<body>{menu}{page}<footer>(c)</footer>").split("\n") == whole


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Höhe</p>", "x"), (1, "u", "<p>Höhe</p>", "x"), (None, None, None, None)], "page_id long, url string, html string, text string")
    assert sorted(r.n_chars for r in html_text.extract_text(pages).collect()) == [0, 4, 4]
    assert html_text.extract_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("packed", [bytes, gzip.compress])
def test_damaged_archives_lose_only_damaged_records(packed):
    records = [packed(warc.record(i, "u", b"WARC/1.1 text %d" % i * (i + 1), None if i % 3 else 7, "2024-01-01T00:00:00Z")) for i in range(30)]
    whole = list(warc.read_records(io.BytesIO(b"".join(records))))
    assert [r["record_id"] for r in whole] == [f"<urn:page:{i}>" for i in range(30)]
    # Deliberately corrupted: bytes changed inside one record, junk before another, the last one cut short.
    records[4] = records[4][:-30] + b"#####" + records[4][-25:]
    records[9] = b"junk" + records[9]
    records[29] = records[29][:-40]
    read = list(warc.read_records(io.BytesIO(b"".join(records))))
    assert [r["record_id"] for r in read if not r["problem"]] == [f"<urn:page:{i}>" for i in range(29) if i != 4]
    assert sum(r["length"] for r in read) == sum(map(len, records)) and sum(bool(r["problem"]) for r in read) == 3


def test_a_damaged_length_costs_no_more_than_reading_on():
    records = [warc.record(k, "u", b"page %d" % k * 3000, None, "2020-01-01T00:00:00Z") for k in range(400)]
    records[3] = re.sub(rb"Content-Length: \d+", b"Content-Length: 99999999", records[3], count=1)  # damaged on purpose for this test
    read = []

    class Source(io.BytesIO):
        def read(self, size=-1):
            read.append(size)
            return super().read(size)

    for max_record, found_in in ((1 << 28, 20), (1 << 20, 100)):
        read.clear()
        found = list(warc.read_records(Source(b"".join(records)), max_record))
        assert [one["record_id"] for one in found if not one["problem"]] == [f"<urn:page:{k}>" for k in range(400) if k != 3]
        assert sum(bool(one["problem"]) for one in found) == 1 and len(read) < found_in


def test_damaged_record_in_a_member_of_several():
    records = [warc.record(k, "u", b"page %d" % k, None, "2020-01-01T00:00:00Z") for k in range(4)]
    records[1] = records[1].replace(b"page 1", b"pagX 1")  # damaged on purpose for this test
    found = list(warc.read_records(io.BytesIO(gzip.compress(b"".join(records)))))
    assert [one.get("payload") for one in found] == [b"page 0", None, b"page 2", b"page 3"]
    assert [bool(one["problem"]) for one in found] == [False, True, False, False]


def test_equal_pages_are_stored_once(spark):
    pages = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, None, None), (4, "d", ""), (None, "e", "x"), (5, "f", "y")], "page_id long, url string, html string")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.archive_pages(pages).collect()}
    assert found == {1: ("revisit", 2, 1), 2: ("response", None, 1), 3: ("revisit", 4, 0), 4: ("response", None, 0), None: ("response", None, 1), 5: ("response", None, 1)}
    assert warc.archive_pages(pages.where("false")).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(random.standard_normal((300, 16)))]
    vectors += [(i, vectors[7][1]) for i in range(300, 340)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16), (404, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.search(neighbours.index(table.repartition(3)), table.where("vec_id % 20 = 0"), k=5, block_rows=7).collect()
    known = [(i, np.array(v)) for i, v in vectors if i < 400]
    for query, vector in known:
        if query % 20 == 0:
            nearest = sorted((-float((v * vector).sum()), i) for i, v in known if i != query)[:5]
            assert [(r.vec_id, r.score) for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])] == [(i, -s) for s, i in nearest]
    assert neighbours.search(neighbours.index(table.where("false")), table.where("false")).count() == 0


def test_chats_read_back_exactly(spark):
    # Made-up turns that contain the template's own markers and their escaped forms.
    turns = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|<|<\\\\|\\"),
        (2, 0, "odd\nrole\\n", "|<"), (2, 1, None, None), (3, 1, "assistant", "b"), (3, 0, "user", "a"), (3, 0, "user", "a"), (None, None, "system", ""),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.chat_digests(table).collect()}
    for conv in (1, 2, 3, None):
        said = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in turns if c == conv)
        learned = "".join(x for _, r, x in said if r == "assistant")
        assert found[conv].n_turns == len(said) and found[conv].loss_chars == len(learned)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in said).encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert [found[c].well_ordered for c in (1, 2, 3, None)] == [True, False, False, True]
    assert chat.chat_digests(table.where("false")).count() == 0
