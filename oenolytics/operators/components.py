"""Connected groups of rows in a graph of links that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oenolytics.session import saved


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, of every node in the links ``a``, ``b``.

    Nodes may be of any type with an order, a struct too. In each round every node passes
    its neighbours on to the smallest of them, first the larger ones, then the smaller, so that
    chains shorten to stars in a few rounds while the number of links never grows. Links are
    saved between rounds. A node that is linked only to itself is a group of its own.
    """
    links = saved(links, "links")  # read twice, and often costly to find
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars = saved(_each_once(links), "links")
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        stars = saved(_pass_on(_pass_on(stars, larger=True), larger=False), "links")
    joined = nodes.join(stars.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left")
    return joined.select("node", F.coalesce("root", "node").alias("root"))


def _each_once(links: DataFrame) -> DataFrame:
    """Different links, from the larger node ``a`` to the smaller ``b``."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _pass_on(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of every node, and itself, to the smallest of all."""
    if larger:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = links
    lowest = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = seen.where("b > a" if larger else "b < a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _each_once(moved if larger else moved.unionByName(lowest.withColumnRenamed("low", "b")))
