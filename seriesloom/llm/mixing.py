"""Mix sources to target weights by weighted fair queueing.

Every document waits in the queue of its source, in shuffled order. Its virtual
finish time is the number of words that its source has delivered by then,
divided by the source's target. Served in that order, each source is always as
far along as its target asks. The mix ends where its total budget is used up.

All of it is DataFrame operations. Running totals don't need a source in one
task: documents fall into about sqrt(n) ranges of the order, ranges are summed
first, and a document adds its range's start to the sum inside its range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import stored

WEIGHTS = (5, 2, 1)
TURNS = 2  # how often a document can be taken


def word_count(text: Column | str) -> Column:
    """Words between space and control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def shuffled(doc_id: Column | str, text: Column | str) -> Column:
    """A fixed place between 0 and 1 for each document."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(1 << 40)) / F.lit(float(1 << 40))


def source_targets(items: DataFrame, share: float) -> DataFrame:
    """Per source its size and target.

    Sources in code point order, null last, get the weights in turn. They
    share ``share`` times all sizes by weight, but none gets more than
    ``TURNS`` times its own size; what is over goes to the others by weight.
    In order of cap per weight, the first source that stays below its cap
    fixes the words per weight of all that follow.
    """
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    capped = sizes.select("*", weight.cast("double").alias("weight"), (F.lit(TURNS) * F.col("source_size")).cast("double").alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(Window.partitionBy())
    rate = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rated = capped.withColumn("rate", rate).withColumn("nth", F.row_number().over(order))
    free = F.col("rate") * F.col("weight") <= F.col("cap")
    words = F.min_by("rate", F.when(free, F.col("nth"))).over(Window.partitionBy())
    return rated.select("source", "source_size", F.least("cap", F.coalesce(words * F.col("weight"), "cap")).alias("target"))


def with_copies(items: DataFrame, share: float = 1.5) -> DataFrame:
    """Add source_size, target and copies (0 to ``TURNS``) to rows with source, size and place.

    ``place`` is from ``shuffled``. Other columns stay. The same rows give the
    same mix, however they are partitioned.
    """
    small = stored(items.select("source", "size", "place"), "sizes")
    n = small.count()
    ranges = math.isqrt(n) + 1
    at = F.floor(F.col("place") * ranges).alias("range")
    targets = stored(source_targets(small, share), "targets")
    starts = small.groupBy("source", at).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(starts.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))), "starts")

    def finished(rows: DataFrame) -> DataFrame:
        """Words that the source has delivered with each row, in its first turn."""
        known = starts.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        known = known.select(F.col("source").alias("_source"), F.col("range").alias("_range"), "start", "source_size", "target")
        placed = rows.select("*", at).join(known, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
        inside = Window.partitionBy("_source", "_range").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
        return placed.withColumn("done", F.col("start") + F.sum("size").over(inside)).drop("_source", "_range", "range", "start")

    def finish(turn: int) -> Column:
        return (F.col("done") + F.lit(turn) * F.col("source_size")) / F.col("target")

    served = finished(small).where("target > 0")
    served = stored(served.select("size", F.explode(F.array(*[finish(t) for t in range(TURNS)])).alias("finish")), "finish_times")
    budget = targets.agg(F.sum("target").alias("budget"))
    slots = served.groupBy(F.floor(F.col("finish") * ranges).alias("slot")).agg(F.sum("size").alias("words"))
    in_order = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    slots = slots.withColumn("until", F.sum("words").over(in_order)).crossJoin(budget)
    last = slots.where("until > budget").agg(F.min_by(F.struct("slot", (F.col("until") - F.col("words")).alias("before"), "budget"), "slot").alias("cut")).first()["cut"]
    if last is None:
        end = F.lit(math.inf)
    else:
        tail = served.where(F.floor(F.col("finish") * ranges) == last["slot"])
        running = F.sum("size").over(Window.orderBy("finish", "size").rowsBetween(Window.unboundedPreceding, 0))
        cut = tail.select("finish", running.alias("words")).where(F.col("words") + last["before"] <= last["budget"])
        end = F.lit(cut.agg(F.max("finish")).first()[0] or last["slot"] / ranges)
    taken = sum((F.coalesce((finish(t) <= end).cast("int"), F.lit(0)) for t in range(TURNS)), F.lit(0))
    return finished(items).withColumn("copies", F.when(F.col("target") > 0, taken).otherwise(0)).drop("done")


def mix_report(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """doc_id, size, source_size, target and taken (words, copies counted) for every row."""
    items = stored(docs.select("doc_id", F.col("source").cast("string"), word_count("text").alias("size"), shuffled("doc_id", "text").alias("place")), "items")
    mixed = with_copies(items, share)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes them.

    A text without words has size 0 and is taken with its neighbours in the queue.
    """
    rows = docs.select(F.struct("*").alias("row"))
    items = rows.select("row", F.col("row.source").cast("string").alias("source"), word_count("row.text").alias("size"), shuffled("row.doc_id", "row.text").alias("place"))
    mixed = with_copies(items, share)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
