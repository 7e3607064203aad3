"""Web archives: write pages as WARC records, and read archives back even when damaged.

Pages with equal payloads are stored once; the others become revisit records. The reader
checks every record. Where a check fails, it looks for the next compressed member or
version line that starts a valid record, goes on from there, and reports the gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolytics.llm.common import without
from oenolytics.session import fresh_dir, saved

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
CHUNK = 1 << 20
COLUMNS = (
    "file string, offset long, length long, problem string, record_id string, record_type string, uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | str | None, url: str | None, payload: bytes, refers_to: int | str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the page holding it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    block = http if refers_to is not None else http + payload
    head += [f"WARC-Block-Digest: sha1:{sha1_base32(block)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


class Damaged(ValueError):
    """A record that fails a check."""


def parse_record(data: bytes, start: int = 0, max_record: int | None = None) -> tuple[dict, int]:
    """The record at ``start`` and where it ends; :class:`Damaged` names the check that fails."""
    if not data.startswith(VERSION, start):
        raise Damaged("no version line")
    body = data.find(b"\r\n\r\n", start) + 4
    if body < 4:
        raise Damaged("headers do not end")
    head = {}
    for line in data[start:body - 4].decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        head[name.strip().lower()] = value.strip()
    if not head.get("content-length", "").isdecimal():
        raise Damaged("no length")
    end = body + int(head["content-length"])
    if max_record is not None and end - start > max_record:
        raise Damaged("too long")
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("length does not lead to the record's end")
    block = data[body:end]
    if head.get("warc-block-digest", "sha1:").startswith("sha1:") and head.get("warc-block-digest", "").removeprefix("sha1:") not in ("", sha1_base32(block)):
        raise Damaged("block digest differs")
    http, found, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    revisit = head.get("warc-type") == "revisit"
    told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if not revisit and digest and digest != sha1_base32(payload):
        raise Damaged("payload digest differs")
    return {
        "problem": None, "record_id": head.get("warc-record-id"), "record_type": head.get("warc-type"),
        "uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to"), "payload_digest": digest,
        "payload_bytes": int(told[1]) if revisit and told else len(payload), "payload": None if revisit else payload,
    }, end + 4


def read_records(source: BinaryIO, max_record: int = 1 << 28) -> Iterator[dict]:
    """Records of an archive, compressed member by member or plain, and the gaps between them.

    Each has ``offset`` and ``length`` in the file; a gap has a ``problem`` and no other value.
    Records and gaps inside a compressed member have the member's place.
    Memory holds one record, of at most ``max_record`` bytes in the file; longer ones are gaps.
    """
    data, at, base, gap, problem, ended = b"", 0, 0, None, "", False  # ``at`` is the place in ``data``, ``base`` in the file

    def more() -> bool:
        nonlocal data, at, ended
        chunk = source.read(max(CHUNK, len(data) - at))
        data, at = data[at:] + chunk, 0
        ended = not chunk
        return not ended

    while True:
        if at == len(data) and not more():
            break
        found, end = [], at
        while True:  # until the record is whole, wrong or too long
            try:
                if data.startswith(MEMBER[:len(data) - at], at):
                    found, end = _member(data, at)
                else:
                    one, end = parse_record(data, at, max_record)
                    found = [one]
                break
            except (Damaged, zlib.error, EOFError) as error:
                wrong = str(error)
                hopeless = isinstance(error, zlib.error) or wrong.endswith(("digest differs", "too long")) or wrong == "no version line" and len(data) - at >= len(VERSION)
                if hopeless or len(data) - at > max_record or not more():
                    end = at
                    break
        if end > at:
            if gap is not None:
                yield {"offset": gap, "length": base - gap, "problem": problem}
                gap = None
            for one in found:
                yield {"offset": base, "length": end - at, **one}
        else:
            if gap is None:
                gap, problem = base, wrong
            # Without a start in sight, the last bytes may still begin one.
            end = _next_start(data, at + 1)
            if end < 0:
                end = len(data) if ended else max(at + 1, len(data) - len(VERSION) + 1)
        base += end - at
        at = end
    if gap is not None:
        yield {"offset": gap, "length": base - gap, "problem": problem}


def _next_start(data: bytes, at: int) -> int:
    """Where the next compressed member or version line begins, -1 if there is none."""
    version = data.find(VERSION, at)
    member = data.find(MEMBER, at, None if version < 0 else version)
    return version if member < 0 else member


def _member(data: bytes, start: int) -> tuple[list[dict], int]:
    """All records of the compressed member at ``start``, with the gaps between them, and where it ends."""
    inflate, plain, end = zlib.decompressobj(wbits=31), [], start
    while not inflate.eof and end < len(data):  # in pieces, as what follows the member is copied
        plain.append(inflate.decompress(data[end:end + CHUNK]))
        end += CHUNK
    if not inflate.eof:
        raise EOFError("member does not end")
    end = min(end, len(data)) - len(inflate.unused_data)
    plain, records, at = b"".join(plain), [], 0
    while at < len(plain):
        try:
            one, at = parse_record(plain, at)
            records.append(one)
        except Damaged as error:
            if not records or records[-1]["problem"] is None:
                records.append({"problem": str(error)})
            at = plain.find(VERSION, at + 1)
            if at < 0:
                break
    if all(r["problem"] for r in records):
        raise Damaged(records[0]["problem"] if records else "member without a record; digest differs")
    return records, end


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, max_file_bytes: int = 1 << 28) -> list[str]:
    """Write pages (``page_id``, ``url``, ``html``) as archives into ``folder`` and return the files.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the largest
    ``page_id`` is stored as a response, the others as revisits of it; a page without an id is
    always a response, and so is each repeated row of the largest id. A null ``html`` is an
    empty payload. Only files in the returned list count: a task that was run again leaves
    others behind.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    shared = known.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
    stored = saved(shared.where("n > 1").drop("n"), "shared_payloads")
    refers = F.when(F.col("page_id") < F.col("latest"), F.col("latest")).cast("string").alias("refers_to")
    records = known.join(stored, "digest", "left").select(F.col("page_id").cast("string"), "url", "html", refers)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        out, names = None, []
        try:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*[batch[c] for c in batch.columns]):
                    if out is None or out.tell() > max_file_bytes:
                        if out is not None:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out = files.open_output_stream(f"{path}/{names[-1]}", compression=None)
                    one = record(page_id, url, (html or "").encode("utf-8", "replace"), refers_to, date)
                    out.write(gzip.compress(one, 3, mtime=0))
        finally:
            if out is not None:
                out.close()
        yield pd.DataFrame({"file": [f"{folder}/{n}" for n in names]}, dtype=object)

    return [row["file"] for row in saved(records.mapInPandas(write, "file string"), "archives").collect()]


def read_archives(spark: SparkSession, files: list[str], max_record: int = 1 << 28) -> DataFrame:
    """Records and gaps of archives, one task per file (see :func:`read_records` for the columns and ``max_record``)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        for batch in batches:
            for k in batch["id"]:
                store, path = FileSystem.from_uri(files[k])
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as source:
                    for one in read_records(source, max_record):
                        rows.append({"file": files[k], **one})
                        held += len(one.get("payload") or b"") + 500
                        if held > 8 * CHUNK:
                            yield pd.DataFrame(rows, columns=names).astype(object)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype(object)

    return spark.range(0, len(files), 1, max(1, len(files))).mapInPandas(read, COLUMNS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages in a new folder of the work root, read the archives back, and list the pages.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type`` and ``refers_to`` (the page that holds a revisit's payload). Places of the
    archives that could not be read are saved beside them, in the table ``gaps``.
    """
    spark = pages.sparkSession
    folder = fresh_dir(spark, "warc")
    back = saved(without(read_archives(spark, write_archives(pages, folder)), "payload"), "archive_records")
    back.where("problem is not null").select("file", "offset", "length", "problem").write.parquet(f"{folder}/gaps")
    return back.where("problem is null").select(
        _page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", _page("refers_to").alias("refers_to"))


def _page(record_id: str) -> F.Column:
    number = F.regexp_extract(record_id, r"<urn:page:(-?\d*)>", 1)
    return F.when(number != "", number).cast("long")
