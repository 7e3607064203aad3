"""Near-duplicate documents by SimHash, found with BK-trees.

Fingerprints that differ in few bits agree in at least one of a few blocks of bits. The
fingerprints that share a block form a shard, whose BK-tree keeps the children of each
node by their distance to it; a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oenolytics.llm.common import set_aside, without
from oenolytics.operators.components import linked_groups
from oenolytics.session import saved


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint (signed) of the word shingles of a whole text; 0 without words.

    ASCII letters are lower-cased and words end at ASCII white space. A bit is set if it is
    set in over half of the shingles' hashes. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    if len(words) < shingle:
        hashes = [digest(join(words), 42)]
    else:
        hashes = [digest(join(s), 42) for s in zip(*[words[k:] for k in range(shingle)])]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(bits), 65_535):
        votes += bits[start:start + 65_535].sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


class BKTree:
    """Integers by Hamming distance: the children of a node are keyed by their distance to it."""

    def __init__(self) -> None:
        self.root: int | None = None
        self.children: dict[int, dict[int, int]] = {}

    def add(self, code: int) -> None:
        self.children.setdefault(code, {})
        if self.root is None:
            self.root = code
        node = self.root
        while node != code:
            node = self.children[node].setdefault((node ^ code).bit_count(), code)

    def near(self, code: int, radius: int) -> list[int]:
        """All stored codes within the radius."""
        found, waiting = [], [] if self.root is None else [self.root]
        while waiting:
            node = waiting.pop()
            distance = (node ^ code).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    waiting.append(child)
        return found


def shard_links(codes: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all codes of a shard which a chain of steps within the radius connects."""
    tree, parent = BKTree(), {}

    def root(code: int) -> int:
        while parent[code] != code:
            parent[code] = code = parent[parent[code]]
        return code

    for code in codes:
        parent[code] = code
        for other in tree.near(code, radius):
            a, b = root(code), root(other)
            parent[max(a, b)] = min(a, b)
        tree.add(code)
    return ((code, root(code)) for code in codes if root(code) != code)


def add_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Documents with the column ``fingerprint`` (long) of their whole ``text``."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return without(docs, "fingerprint").withColumn("fingerprint", prints("text"))


def _blocks(radius: int) -> F.Column:
    """The bits of a fingerprint in ``radius + 1`` blocks, as (number, bits)."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    cut = [
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low).alias("bits"))
        for k, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    return F.inline(F.array(*cut))


def link_fingerprints(prints: DataFrame, radius: int = 2, max_shard: int = 4_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all different fingerprints within ``radius`` bits.

    ``prints`` has each ``fingerprint`` once. A shard of over ``max_shard`` fingerprints, as a
    large family of near copies makes, is dealt anew without loss: two fingerprints within
    two bits both lie within one bit of some code, and few fingerprints do.
    """
    dealt = prints.select("fingerprint", _blocks(radius))
    sizes = dealt.groupBy("block", "bits").count().where("count > 1")
    shared = dealt.join(sizes, ["block", "bits"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, codes = None, []
        for batch in batches:
            links: list[tuple[int, int]] = []
            for *at, code in zip(batch["block"].tolist(), batch["bits"].tolist(), batch["fingerprint"].tolist()):
                if at != key:
                    links.extend(shard_links(codes, radius))
                    key, codes = at, []
                codes.append(code & (2**64 - 1))
            yield _signed(links)
        yield _signed(list(shard_links(codes, radius)))

    shards = shared.where(F.col("count") <= max_shard).select("block", "bits", "fingerprint")
    found = shards.repartition("block", "bits").sortWithinPartitions("block", "bits").mapInPandas(search, "a long, b long")
    large = shared.where(F.col("count") > max_shard).select("fingerprint").distinct()
    return found.unionByName(_link_balls(large, radius))


def _signed(links: list[tuple[int, int]]) -> pd.DataFrame:
    codes = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"a": codes[:, 0], "b": codes[:, 1]})


def _link_balls(prints: DataFrame, radius: int) -> DataFrame:
    """Links of fingerprints that lie around one code, each within half the radius of it."""
    flips = [0]
    for _ in range((radius + 1) // 2):
        flips = sorted({f ^ (1 << bit) for f in flips for bit in range(64)} | set(flips))
    masks = F.array(*[F.lit(f - 2**64 if f >= 2**63 else f) for f in flips])
    balls = prints.select("fingerprint", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("centre"))
    around = balls.groupBy("centre").agg(F.collect_set("fingerprint").alias("codes")).where("size(codes) > 1")
    pairs = around.select(F.explode("codes").alias("a"), F.array_min("codes").alias("b")).where("a != b").distinct()
    if radius % 2:  # an odd radius reaches one bit less than two half steps
        pairs = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    return pairs


def near_duplicates(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Rows with ``doc_id`` and ``fingerprint``, and the ``component_id`` of each.

    That is the smallest ``doc_id`` reachable over fingerprints that differ in at most
    ``radius`` bits (null if no member has an id). Equal fingerprints, that of empty texts
    included, belong together. Repeated rows stay; an empty table gives no rows.
    """
    codes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "fingerprints")
    roots = linked_groups(link_fingerprints(codes, radius))
    placed = codes.join(roots, codes["fingerprint"] == roots["node"], "left")
    placed = placed.select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return without(prints, "component_id").join(placed.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint")


def keep_one(docs: DataFrame, radius: int = 2, shingle: int = 3) -> DataFrame:
    """The documents without near copies: of each component one row stays, with its smallest ``doc_id``.

    All columns are kept. Among repeated rows the first stays; rows without an id go only if
    another of their component has one or comes first.
    """
    docs, restored = set_aside(docs, "doc_id", "text")
    rows = saved(add_fingerprints(docs, shingle).withColumn("_row", F.monotonically_increasing_id()), "fingerprinted")
    groups = near_duplicates(rows.select("doc_id", "fingerprint", "_row"), radius)
    first = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return restored(rows.join(first.select("first._row"), "_row", "left_semi"))
