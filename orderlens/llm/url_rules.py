"""URL filtering by host and path rules, as a sorted range join.

A host written from its end, ``org.example.www.``, starts with the key of every host that
contains it, so a rule's host covers one interval of keys, and intervals nest or are disjoint. The
rules' interval ends cut the key space into segments, each with its stack of active hosts. Sorted
together with the segments' starts, every host takes the stack of the last start before it. Hosts
are reduced to distinct ones first, so the sweep never sees a frequent host twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.coalesce(F.translate(after[0], UPPER, LOWER), F.lit("")), F.coalesce(after[1], F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judged_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its URL.

    ``pages`` has page_id and url; ``rules`` has host, path (from the first slash; may be empty)
    and verdict. A rule fits its host and all hosts below it if the URL's path starts with the
    rule's. Of several, the longest host and path together wins, then the longer host, then the
    verdict that sorts last. Returns page_id, host, path, rule (host and path; null if none fits)
    and verdict (``default`` if none fits), one row per page. Rules with a null are ignored.
    """
    host, path = url_parts(F.col("url"))
    judged = stored(pages.select("page_id", host.alias("host"), path.alias("path")), "urls")
    stacks = _active_hosts(judged.select("host").distinct(), rules)
    own = F.filter("active", lambda r: F.startswith("path", r["path"]))
    best = F.array_max(F.transform(own, lambda r: F.struct(
        (F.length(r["host"]) + F.length(r["path"])).alias("length"), F.length(r["host"]).alias("host_length"), r["verdict"].alias("verdict"), F.concat(r["host"], r["path"]).alias("rule"))))
    found = judged.join(stacks.withColumnRenamed("host", "_host"), F.col("host") == F.col("_host"), "left").withColumn("best", best)
    return found.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def _active_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host that some rule covers: the rules of all hosts above it."""
    rules = rules.where("host is not null and path is not null and verdict is not null").distinct()
    by_host = rules.groupBy("host").agg(F.collect_list(F.struct("host", "path", "verdict")).alias("own"))
    keyed = by_host.select(host_key(F.col("host")).alias("key"), "own")
    # A rule host's own interval nests in those of its parent hosts, which its labels name.
    labels = F.split("key", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))
    nested = keyed.select("key", F.explode(above).alias("outer")).join(keyed.select(F.col("key").alias("outer"), "own"), "outer")
    whole = nested.groupBy("key").agg(F.flatten(F.collect_list("own")).alias("inside"), F.flatten(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("own")))).alias("outside"))
    # "/" is the character after ".", so it ends the interval of keys that start with this one.
    ends = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    marks = F.explode(F.array(F.struct(F.col("key").alias("key"), F.col("inside").alias("active")), F.struct(ends.alias("key"), F.col("outside").alias("active"))))
    starts = whole.select(marks.alias("mark")).select("mark.key", F.lit(None).cast("string").alias("host"), "mark.active")
    points = hosts.select(host_key(F.col("host")).alias("key"), "host", F.lit(None).cast(starts.schema["active"].dataType).alias("active"))
    ranged = starts.unionByName(points).repartitionByRange("key")
    swept = stored(ranged.withColumn("range", F.spark_partition_id()), "url_ranges")

    order = Window.partitionBy("range").orderBy("key", F.col("host").asc_nulls_first())
    last = swept.where("active is not null").groupBy("range").agg(F.max_by("active", "key").alias("active"))
    # One row for each range and the stack it starts with, carried over ranges without a mark.
    ranges = swept.select("range").distinct().join(last, "range", "left")
    carried = ranges.select(F.col("range").alias("range_of"), F.last("active", True).over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    active = F.coalesce(F.last("active", True).over(order), F.col("carried"))
    return (
        swept.join(carried, F.col("range") == F.col("range_of"))
        .select("host", active.alias("active")).where("host is not null and size(active) > 0")
    )
