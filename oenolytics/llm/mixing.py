"""Mixing sources to target weights by weighted fair queueing.

Each source plays its documents in a shuffled order. A document's virtual finish
time is the number of words its source has played up to its middle, divided by the
source's target, so every source reaches its target at time 1. Sorted by that time,
the documents of all sources interleave in proportion to the targets, and the mix
ends where the total budget is used up. Counted to the middle, a very long document
that the end falls into takes its source past the target, or leaves it short, by half
of its words at most. A source whose target exceeds its size plays
again from the start.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oenolytics.llm.common import WORD, without
from oenolytics.session import saved

RESULTS = ("size", "source_size", "target", "copies", "taken", "first_finish")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Word target of each source, from one row per source (``source``, ``source_size``).

    Sources in code-point order (null last) take the weights in turn and share the
    total of all sizes. No target exceeds ``max_repeats`` times its source; what such
    a source leaves over is shared among the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.get(cycle, turn)).withColumn("cap", F.col("source_size") * float(max_repeats))

    # Filled like water: the sources that need the least water per weight are full first.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy())
    full_before = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.select(
        "*", F.row_number().over(fill).alias("place"), ((total - full_before) / weight_left).alias("level")
    ).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    level = F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(Window.partitionBy())["level"]
    return levels.select(
        "source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(level * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
    played_only: bool = False,
) -> DataFrame:
    """Every document with the number of times the mix plays it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Added columns: ``size`` (words),
    ``source_size``, ``target`` (words of the source), ``copies`` (0 to ``max_repeats``),
    ``taken`` (words played) and ``first_finish`` (virtual finish time of the first copy).

    The order within a source is a hash of ``seed``, id and text, so reruns agree. A
    source of any size is summed in slices of that order, never in one task; there are
    about as many slices as rows in a slice. A null text has size 0, a null source is a source of its
    own, repeated rows count as separate documents, an empty table gives an empty
    result, and an input column with the name of an added one is replaced. With
    ``played_only``, slices that begin after the end of the mix are left out early.
    """
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / float(2**53)
    played = without(docs, *RESULTS).select(
        "*",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("_order"),
    )
    sizes = saved(played.select("source", "size", "_order"), "mix_sizes")
    slices = 1 + math.isqrt(sizes.count())
    in_slice = F.floor(F.col("_order") * slices).alias("_slice")

    # Words of each source before each slice, from one row per source and slice.
    per_slice = sizes.groupBy("source", in_slice).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(per_slice.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    offsets = per_slice.withColumn("_before", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    schedule = saved(_join_source(offsets, targets), "mix_schedule")

    end = _end_of_budget(_finish_times(sizes, schedule, in_slice), max_repeats, slices)
    if played_only:
        schedule = schedule.where(F.col("_before") <= end * F.col("target"))
    finished = [(F.col("first_finish") + k * F.col("source_size") / F.col("target") <= end).cast("int") for k in range(max_repeats)]
    return (
        _finish_times(played, schedule, in_slice)
        .withColumn("copies", F.when(F.col("target") > 0, sum(finished[1:], finished[0])).otherwise(0))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop("_order", "_slice", "_before")
    )


def play(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per copy played, sorted by virtual finish time (``finish_time``)."""
    lap = F.col("source_size") / F.col("target")
    copies = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return (
        without(mixed.where("copies > 0"), "finish_time", "copy")
        .withColumn("copy", copies)
        .withColumn("finish_time", F.col("first_finish") + F.col("copy") * lap)
        .drop(*RESULTS)
        .orderBy("finish_time", "doc_id")
    )


def _join_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join on source, null matching null, and on further keys; each column appears once."""
    right = right.withColumnsRenamed({k: f"_r_{k}" for k in ("source", *keys)})
    match = F.col("source").eqNullSafe(F.col("_r_source"))
    for k in keys:
        match &= F.col(k) == F.col(f"_r_{k}")
    return left.join(right, match).drop(*[f"_r_{k}" for k in ("source", *keys)])


def _finish_times(docs: DataFrame, schedule: DataFrame, in_slice) -> DataFrame:
    """Documents with their source's figures and the virtual finish time of their first copy."""
    up_to_here = Window.partitionBy("source", "_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    joined = _join_source(docs.withColumn("_slice", in_slice), schedule, "_slice")
    played = F.col("_before") + F.sum("size").over(up_to_here) - F.col("size") / 2
    return joined.withColumn("first_finish", F.when(F.col("target") > 0, played / F.col("target")))


def _end_of_budget(times: DataFrame, max_repeats: int, slices: int) -> float:
    """The virtual time at which the sorted copies have used up the total of all sizes.

    Copies are counted in bins of finish time; only the bin in which the budget ends is
    sorted row by row.
    """
    laps = F.explode(F.array(*[F.lit(k) for k in range(max_repeats)]))
    copies = times.where("target > 0 and size > 0").select("size", "source_size", "target", "first_finish", laps.alias("lap"))
    finish = F.col("first_finish") + F.col("lap") * F.col("source_size") / F.col("target")
    timed = copies.select("size", finish.alias("finish"))
    timed = saved(timed.withColumn("bin", F.floor(F.col("finish") / (1 + F.col("finish")) * 8 * max_repeats * slices)), "mix_times")
    budget = F.sum("size").over(Window.partitionBy()) / max_repeats  # every document is there max_repeats times
    running = F.sum("size").over(Window.orderBy("bin"))
    last = (
        timed.groupBy("bin").agg(F.sum("size").alias("size"))
        .select("bin", (budget - running + F.col("size")).alias("room"), (running > budget).alias("over"))
        .where("over").orderBy("bin").limit(1).collect()
    )
    if not last:
        return math.inf
    inside = timed.where(F.col("bin") == last[0]["bin"]).groupBy("finish").agg(F.sum("size").alias("size"))
    fits = inside.withColumn("used", F.sum("size").over(Window.orderBy("finish"))).where(F.col("used") <= last[0]["room"])
    end = fits.agg(F.max("finish")).first()[0]
    return end if end is not None else last[0]["bin"] / (8 * max_repeats * slices - last[0]["bin"])
