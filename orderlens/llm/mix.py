"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document's virtual finish time is the number of
tokens its source has sent once it is through, divided by the source's target. Sending documents
in order of finish time and stopping at the total budget gives each source its share. A source
whose target exceeds its size starts over, up to ``max_repeats`` times.

Running totals are taken within hash ranges and shifted by the totals of earlier ranges, so a
source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Parts into which each running total is cut, a power of two.
PARTS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Share the corpus size among sources by weight.

    ``sizes`` has one row per source: source, source_size. Sources in code point order, null
    last, take the weights in turn. A share stops at ``max_repeats`` times its source's size and
    the excess goes to the others by weight until no share is above. Adds target.

    With shares min(cap, level * weight), sources reach their caps in the order of cap / weight,
    so running sums over the sources, one row each, give the level.
    """
    everyone = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int")).alias("weight"))
    cap = F.col("source_size").cast("double") * max_repeats
    capped = weighted.withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # What a weight unit gets if this source and all later ones stay open. It rises while sources
    # with smaller caps are filled and falls after, so the highest value is the true level.
    level = F.max(rest / open_weight).over(everyone)
    return capped.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Decide how many times the mix takes each document.

    Takes doc_id, text and source. Returns doc_id, ticket, source, size (words of the text; 0 if
    null), source_size and target (of the source, in words) and copies, one row per input row. A
    ticket hashes ``seed``, doc_id and text and orders the queue, so reruns agree. Documents over a
    hundredth of their source's target go to the front: a source that is cut takes them first, and
    the cut falls on one of them only where they alone exceed the target. Texts without words are
    taken 0 times. A null source is a source of its own, as is a null doc_id a document.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", _ticket(seed), F.col("source").cast("string"), size.alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, max_repeats), "targets")

    own = targets.withColumnRenamed("source", "_source")
    queue = sized.join(own, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_first", F.col("size") * 100 > F.col("target"))
    part = F.when(F.col("_first"), -PARTS).otherwise(F.shiftright("ticket", 64 - PARTS.bit_length() + 1)).cast("int")
    queue = _running_total(queue.withColumn("_part", part), ["_source"], ["ticket", "doc_id"])
    queue = stored(queue.drop("_source", "_first", "_part"), "queues")

    turns = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    sent = queue.where("size > 0").withColumn("turn", F.explode(turns))
    # A document whose turn would begin after its source has met its target can't be part of the mix.
    sent = sent.withColumn("finish", _finish(F.col("turn"))).where(F.col("finish") - F.col("size") / F.col("target") < 1)
    sent = _running_total(sent.select("size", "finish", F.floor(F.col("finish") * PARTS).alias("_part")), [], ["finish"])
    budget = targets.agg(F.sum("source_size").alias("budget"))
    last = sent.join(budget, F.col("total") <= F.col("budget")).agg(F.max("finish").alias("last"))
    copies = F.size(F.filter(turns, lambda turn: _finish(turn) <= F.col("last")))
    return queue.join(last).select(
        "doc_id", "ticket", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        F.when((F.col("size") > 0) & F.col("last").isNotNull(), copies).otherwise(0).alias("copies"),
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as ``mixture`` takes it, columns unchanged."""
    counts = mixture(docs, weights, max_repeats, seed).where("copies > 0").select(F.col("ticket").alias("_ticket"), "copies")
    counts = counts.dropDuplicates(["_ticket"]).withColumnRenamed("copies", "_copies")
    rows = docs.select(F.struct("*").alias("_row"), _ticket(seed).alias("_own"))
    taken = rows.join(counts, F.col("_own") == F.col("_ticket"))
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")


def _ticket(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("ticket")


def _finish(turn: Column) -> Column:
    return (turn * F.col("source_size") + F.col("total")) / F.col("target")


def _running_total(df: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add total: the sum of ``size`` over a group's rows up to this one, by _part and ``order``."""
    rows = Window.partitionBy(*groups, "_part").orderBy(*order)
    sums = df.groupBy(*groups, "_part").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*(F.col(g).alias(f"{g}_of") for g in groups), F.col("_part").alias("_part_of"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    same = [F.col(g).eqNullSafe(F.col(f"{g}_of")) for g in [*groups, "_part"]]
    within = df.withColumn("_within", F.sum("size").over(rows.rowsBetween(Window.unboundedPreceding, 0)))
    return within.join(before, same).withColumn("total", F.col("_before") + F.col("_within")).drop("_before", "_within", *(f"{g}_of" for g in [*groups, "_part"]))
