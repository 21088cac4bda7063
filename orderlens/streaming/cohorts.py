"""Streaming cohort retention that restates a person's cells when a late order moves their cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import month_start
from orderlens.sources.merge import BatchStore
from orderlens.sources.schemas import SCHEMAS
from orderlens.streaming.common import read_stream, run_until_caught_up, store_batches

CELLS_DDL = "cohort_month date, month_number int, active_customers bigint"
# Months are counted from year 0, in order; ``before`` are those known before the last batch that changed the person.
PEOPLE_DDL = "customer_unique_id string, months array<int>, before array<int>"


def with_new_months(people: DataFrame, active: DataFrame) -> DataFrame:
    """People with the months of ``active`` (customer_unique_id, months) added; ``before`` is null for all others."""
    both = people.drop("before").join(active.withColumnRenamed("months", "new"), "customer_unique_id", "full")
    none = F.array().cast("array<int>")
    known = F.coalesce("months", none)
    return both.select("customer_unique_id", F.array_sort(F.array_union(known, F.coalesce("new", none))).alias("months"), F.when(F.col("new").isNotNull(), known).alias("before"))


def cell_changes(people: DataFrame) -> DataFrame:
    """What changed people do to the cells: they leave the old ones and enter the new ones.

    A cell that a person both leaves and enters adds up to no change.
    """
    changed = people.where("before is not null")

    def placed(months: str, change: int) -> DataFrame:
        cells = changed.select(F.get(months, F.lit(0)).alias("cohort"), F.explode(months).alias("month"))
        return cells.groupBy("cohort", "month").agg((change * F.count(F.lit(1))).alias("active_customers"))

    cells = placed("before", -1).unionByName(placed("months", 1))
    return cells.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("month_number"),
        "active_customers",
    )


def _added(cells: DataFrame, changes: DataFrame) -> DataFrame:
    sums = cells.unionByName(changes).groupBy("cohort_month", "month_number").agg(F.sum("active_customers").alias("active_customers"))
    return sums.where("active_customers <> 0")


def cohort_retention_stream(spark: SparkSession, orders_dir: str, customers: DataFrame, out_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream orders, attach each to its person, and keep the cohort cells in ``out_root/store`` current.

    The store holds each person's active months, a short list however many orders they place, and
    the cells. A micro-batch rewrites only the parts that hold its people, adds the change of
    their cells, and counts once even if it is replayed. Cells that drop to zero disappear.
    """
    month = month_start("order_purchase_timestamp")
    active = (
        read_stream(spark, orders_dir, SCHEMAS["shop_orders"], files_per_trigger)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", (F.year(month) * 12 + F.month(month) - 1).alias("month"))
        .where("customer_unique_id is not null")
    )
    store = BatchStore(spark, f"{out_root}/store", {"people": PEOPLE_DDL, "cells": CELLS_DDL})

    def merge(batch: DataFrame) -> None:
        months = batch.groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
        people = store.merge("people", months, with_new_months)
        store.merge("cells", cell_changes(people), _added)

    run_until_caught_up(
        active.writeStream.outputMode("append")
        .foreachBatch(store_batches(store, "cohorts", merge))
        .option("checkpointLocation", f"{out_root}/_checkpoints/cohorts")
    )
    return store.table("cells")
