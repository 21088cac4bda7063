"""Descending running totals without a single-task window.

A running total over a whole table ordered by value would normally need one window with
no partitioning, which moves every row to one task. Here equal values are first collapsed
into one row each, which keeps ties together and bounds the rows per value. Values then
fall into monotone buckets on a log scale; the bucket totals form a small table whose own
running sum gives each bucket's offset, and a window partitioned by bucket finishes the
job in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets per natural-log unit of |value|: about 2,700 buckets cover values up to 1e18.
BUCKETS_PER_LOG_UNIT = 64


def _bucket(value: F.Column) -> F.Column:
    # signum * log1p(|v|) is monotone in v, and Java's log1p is semi-monotonic, so
    # larger values never land in a lower bucket.
    scaled = F.signum(value) * F.log1p(F.abs(value)) * F.lit(BUCKETS_PER_LOG_UNIT)
    return F.floor(scaled).cast("long")


def descending_running_total(
    values: DataFrame, value_col: str, weight_col: str | None = None, keep_nulls: bool = False
) -> DataFrame:
    """Per distinct non-null ``value_col``: how many rows share it and their running total.

    Returns ``value``, ``rows`` (rows holding that value), ``value_total`` (their sum),
    ``running_total`` (sum over all rows whose value is at least this one, so ties share
    one running total) and ``grand_total`` (sum over all non-null rows). When
    ``weight_col`` is given, ``rows`` sums it instead of counting rows. With
    ``keep_nulls`` one more row counts the rows whose value is null; its value, totals and
    running total are null, so callers can count the whole population from one pass.
    """
    v = F.col(value_col)
    weight = F.lit(1) if weight_col is None else F.col(weight_col)
    grouped = values.groupBy(v.alias("value")).agg(F.sum(weight).alias("rows"), F.sum(v).alias("value_total"))
    if keep_nulls:
        null_group = grouped.where(F.col("value").isNull())
    grouped = grouped.where(F.col("value").isNotNull())
    per_value = grouped.withColumn("bucket", _bucket(F.col("value")))
    bucket_totals = per_value.groupBy("bucket").agg(F.sum("value_total").alias("bucket_total"))
    # The bucket table has at most a few thousand rows, so one ordered window over it is cheap.
    above = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = bucket_totals.select(
        "bucket",
        F.coalesce(F.sum("bucket_total").over(above), F.lit(0)).alias("bucket_offset"),
        F.sum("bucket_total").over(everything).alias("grand_total"),
    )
    within = Window.partitionBy("bucket").orderBy(F.col("value").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = (
        per_value.join(F.broadcast(offsets), "bucket")
        .withColumn(
            "running_total",
            F.col("bucket_offset") + F.sum("value_total").over(within),
        )
        .select("value", "rows", "value_total", "running_total", "grand_total")
    )
    if keep_nulls:
        out = out.unionByName(
            null_group.select(
                "value",
                "rows",
                "value_total",
                F.lit(None).cast(out.schema["running_total"].dataType).alias("running_total"),
                F.lit(None).cast(out.schema["grand_total"].dataType).alias("grand_total"),
            )
        )
    return out
