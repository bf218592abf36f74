"""Mixing document sources to target weights along a time-varying curriculum.

Every source has a weight at each point of training.  The integral of its weights
gives the source's share of all tokens, and the inverse of its cumulative demand
tells at which point of training its n-th token is due.  Documents take the point at
which their first token is due, once for each time they are used, and the training
stream is sorted by it in ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gigledger.llm.store import materialize, unused_name

WORD = r"[^\x20\x09-\x0D]+"

#: Documents in one window of running totals, on average over all sources.
SLICE_DOCUMENTS = 10_000


def count_words(text: Column) -> Column:
    """Runs of characters other than blanks and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def schedule_area(schedule: Column) -> Column:
    """The integral of a schedule, an array of (progress, weight) with straight lines between."""
    n = F.size(schedule) - 1
    steps = F.zip_with(F.slice(schedule, 1, n), F.slice(schedule, 2, n), lambda a, b: F.struct(
        a["progress"].alias("start"), (b["progress"] - a["progress"]).alias("width"),
        a["weight"].alias("weight"), b["weight"].alias("next")))
    return F.aggregate(steps, F.lit(0.0), lambda area, s: area + s["width"] * (s["weight"] + s["next"]) / 2)


def due_progress(schedule: Column, share: Column) -> Column:
    """The progress at which ``share`` (0 to 1) of a source's total demand has been met."""
    wanted = share * schedule_area(schedule)
    start = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("found"), schedule[0].alias("last"))

    def step(state: Column, point: Column) -> Column:
        width, low = point["progress"] - state["last"]["progress"], state["last"]["weight"]
        area = width * (low + point["weight"]) / 2
        rest = wanted - state["area"]
        # The root of low*x + slope*x*x/2 = rest, in the form that also holds for a slope of 0.
        slope = F.when(width > 0, (point["weight"] - low) / width).otherwise(0.0)
        root = F.sqrt(F.greatest(low * low + 2 * slope * rest, F.lit(0.0)))
        inside = F.when(low + root > 0, F.least(2 * rest / (low + root), width)).otherwise(width)
        found = F.when(rest <= 0, state["found"]).otherwise(state["last"]["progress"] + inside)
        return F.struct((state["area"] + area).alias("area"), found.alias("found"), point.alias("last"))

    return F.aggregate(F.slice(schedule, 2, F.size(schedule)), start, step)["found"]


def source_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """``sources`` (size, schedule, ...) with ``target``: shares of the total size by weight.

    No target exceeds ``max_repeats`` times the source's size; what is above is shared
    among the others by weight until none is above.  That fixed point is the smaller
    of the cap and ``level * weight`` for one common level: the highest of the levels
    left when sources are capped in the order of cap over weight.  The windows run
    over one row per source.
    """
    cap = F.col("size") * F.lit(float(max_repeats))
    sources = sources.withColumns({"weight": schedule_area(F.col("schedule")), "cap": cap})
    weighed = F.col("weight") > 0
    order = W.orderBy(F.when(weighed, F.col("cap") / F.col("weight")).asc_nulls_last(), "source")
    before = order.rowsBetween(W.unboundedPreceding, -1)
    rest = order.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(0))
    left = F.sum("size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = F.when(weighed, left / F.sum("weight").over(rest))
    return (sources.withColumn("level", level)
            .withColumn("target", F.when(weighed, F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight"))).otherwise(0.0))
            .drop("cap", "level"))


def mix_sources(docs: DataFrame, schedules: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Which documents the mix takes, how much of them, and when in training.

    ``docs`` has doc_id, text and source; ``schedules`` has source (a null row for
    documents without one) and schedule, an array of (progress, weight) from progress
    0 to 1.  Returns one row per input row: doc_id, source, size (words), source_size,
    target (the source's words in the mix), taken (words of this document, repeats
    counted) and positions, the points of training from 0 to 1 at which each use of
    the document begins; sorted in ranges by the first of them.

    A source is read in a fixed random order, again from its start until the target
    is met.  The last document used may be taken in part, so sources meet their
    targets to the word.  Null and blank texts have size 0 and are never taken; nor
    are documents of a source without a schedule.  Repeated rows count each.  Equal
    input gives equal output.
    """
    sized = materialize(docs.select(
        "doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("draw")), "sizes")
    slices = sized.count() // SLICE_DOCUMENTS + 1
    sized = sized.withColumn("slice", F.pmod("draw", F.lit(slices)))

    # Two levels of running totals, so that a very large source is no single window.
    totals = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    up_to_here = W.partitionBy("source").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    totals = totals.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(up_to_here), F.lit(0)))
    plans = source_targets(
        totals.groupBy(F.col("source").alias("name")).agg(F.sum("slice_size").alias("size"))
        .join(schedules.withColumnRenamed("source", "wanted"), F.col("name").eqNullSafe(F.col("wanted")), "left")
        .select(F.col("name").alias("source"), "size", "schedule"), max_repeats)
    slice_plans = totals.join(plans.select(
        F.col("source").alias("name"), F.col("size").alias("source_size"), "target", "schedule"),
        F.col("source").eqNullSafe(F.col("name"))).select(
        "name", F.col("slice").alias("number"), "slice_start", "source_size", "target", "schedule")

    earlier = W.partitionBy("source", "slice").orderBy("draw", "size").rowsBetween(W.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(
        slice_plans, F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("number")))
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    placed = placed.withColumns({"start": F.col("start") + F.col("slice_start"), "budget": budget, "rounds": rounds})
    last = F.greatest(F.least(F.col("budget") - F.col("rounds") * F.col("source_size") - F.col("start"), F.col("size")), F.lit(0))
    placed = placed.withColumn("last", last)
    uses = F.when(F.col("size") > 0, F.col("rounds") + F.when(F.col("last") > 0, 1).otherwise(0)).otherwise(0)
    begins = F.when(uses > 0, F.transform(F.sequence(F.lit(0), uses - 1), lambda n: due_progress(
        F.col("schedule"), (n * F.col("source_size") + F.col("start")) / F.col("budget")))).otherwise(F.array().cast("array<double>"))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("rounds") * F.col("size") + F.col("last")).alias("taken"), begins.alias("positions"),
    ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def training_stream(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix uses it.

    A document of which the mix takes only a part comes whole.  Rows that share a
    doc_id share their uses; rows without a doc_id are never used.
    """
    used, positions, position = (unused_name(docs, name) for name in ("used_id", "use_positions", "use_position"))
    uses = mixed.filter(F.size("positions") > 0).groupBy(F.col("doc_id").alias(used)).agg(F.max("positions").alias(positions))
    copies = docs.join(uses, F.col("doc_id") == F.col(used)).withColumn(position, F.explode(positions))
    return copies.orderBy(position, used).select(*docs.columns)


def repeating_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Schedules for the sources of ``docs`` by code point, null last, weighing 5, 2, 1 and again.

    Sources of the first weight start 20 % above it and end 20 % below; those of the
    last do the reverse.  Their means are the stated weights.
    """
    sources = docs.select("source").distinct()
    rank = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    points = []
    for k, weight in enumerate(weights):
        tilt = 0.2 * weight * ((k == 0) - (k == len(weights) - 1))
        points.append(F.array(*(F.struct(F.lit(at).alias("progress"), F.lit(w).alias("weight"))
                                for at, w in ((0.0, weight + tilt), (1.0, weight - tilt)))))
    return sources.select("source", F.get(F.array(*points), rank).alias("schedule"))
