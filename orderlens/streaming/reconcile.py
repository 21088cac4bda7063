"""Streaming reconciliation: per-order totals as state, the mismatch list updated in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import RESULT_MONEY, strict_line_value
from orderlens.sources.merge import BatchStore
from orderlens.sources.schemas import SCHEMAS
from orderlens.streaming.common import read_stream, run_until_caught_up, store_batches

MISMATCH_DDL = (
    "order_id string, total_order_value decimal(38,2), total_payment_value decimal(38,2), difference decimal(38,2)"
)


def payments_stream_reconcile(spark: SparkSession, items_dir: str, payments_dir: str, out_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream lines and payments; keep ``out_root/store``'s mismatch table current.

    Both streams feed one aggregation by ``order_id`` whose state holds each order's
    running line total, payment total and row counts. Each micro-batch emits the orders it
    changed; those orders are judged again and replace their previous entry in the mismatch
    table, of which only the parts that hold such orders are rewritten. An order can enter and
    later leave the list.
    """
    money = "decimal(19,2)"
    lines = read_stream(spark, items_dir, SCHEMAS["order_items"], files_per_trigger).select(
        "order_id",
        strict_line_value().cast(money).alias("item_value"),
        F.lit(1).alias("item_rows"),
        F.lit(None).cast(money).alias("payment_value"),
        F.lit(0).alias("payment_rows"),
    )
    pays = read_stream(spark, payments_dir, SCHEMAS["order_payments"], files_per_trigger).select(
        "order_id",
        F.lit(None).cast(money).alias("item_value"),
        F.lit(0).alias("item_rows"),
        F.col("payment_value").cast(money).alias("payment_value"),
        F.lit(1).alias("payment_rows"),
    )
    totals = (
        lines.unionByName(pays)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("item_value").alias("it"),
            F.sum("payment_value").alias("pt"),
            F.sum("item_rows").alias("n"),
            F.sum("payment_rows").alias("p"),
        )
    )
    store = BatchStore(spark, f"{out_root}/store", {"mismatches": MISMATCH_DDL})

    def judged(current: DataFrame, changed: DataFrame) -> DataFrame:
        both = (F.col("n") > 0) & (F.col("p") > 0) & F.col("it").isNotNull() & F.col("pt").isNotNull()
        new = changed.where(both & (F.round("it", 2) != F.round("pt", 2))).select(
            "order_id",
            F.col("it").cast(RESULT_MONEY).alias("total_order_value"),
            F.col("pt").cast(RESULT_MONEY).alias("total_payment_value"),
            (F.col("pt") - F.col("it")).cast(RESULT_MONEY).alias("difference"),
        )
        return current.join(changed.select("order_id"), "order_id", "left_anti").unionByName(new)

    run_until_caught_up(
        totals.writeStream.outputMode("update")
        .foreachBatch(store_batches(store, "reconcile", lambda changed: store.merge("mismatches", changed, judged)))
        .option("checkpointLocation", f"{out_root}/_checkpoints/totals")
    )
    return store.table("mismatches")


