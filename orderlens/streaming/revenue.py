"""Streaming monthly payment revenue and paid-order counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import RESULT_MONEY, month_start
from orderlens.sources.merge import BatchStore
from orderlens.sources.schemas import SCHEMAS
from orderlens.streaming.common import read_stream, replaced, run_until_caught_up, store_batches

REVENUE_DDL = "month_start date, revenue decimal(38,2)"
COUNT_DDL = "month_start date, paid_orders bigint"


def monthly_revenue_stream(spark: SparkSession, payments_dir: str, orders: DataFrame, out_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream payments, match them to ``orders`` and keep per-month revenue and paid orders current.

    Revenue is a streaming sum per month whose changed months replace their stored rows.
    Paid orders need distinct order ids: a streaming de-duplication on ``order_id`` passes
    each order once, the first time any of its payments arrives, and each micro-batch adds
    its new orders to the month counts. Late payments for old months update those months.
    """
    months = orders.select("order_id", month_start("order_purchase_timestamp").alias("month_start"))
    matched = read_stream(spark, payments_dir, SCHEMAS["order_payments"], files_per_trigger).join(months, "order_id", "inner")

    revenue_store = BatchStore(spark, f"{out_root}/revenue", {"revenue": REVENUE_DDL}, parts=1)
    per_month = matched.groupBy("month_start").agg(F.sum("payment_value").cast(RESULT_MONEY).alias("revenue"))
    run_until_caught_up(
        per_month.writeStream.outputMode("update")
        .foreachBatch(store_batches(revenue_store, "revenue", lambda changed: revenue_store.merge("revenue", changed, replaced)))
        .option("checkpointLocation", f"{out_root}/_checkpoints/revenue")
    )

    count_store = BatchStore(spark, f"{out_root}/orders", {"paid_orders": COUNT_DDL}, parts=1)
    first_payments = matched.dropDuplicates(["order_id"]).select("order_id", "month_start")

    def counted(current: DataFrame, new: DataFrame) -> DataFrame:
        return current.unionByName(new).groupBy("month_start").agg(F.sum("paid_orders").alias("paid_orders"))

    def add_orders(batch: DataFrame) -> None:
        count_store.merge("paid_orders", batch.groupBy("month_start").agg(F.count(F.lit(1)).alias("paid_orders")), counted)

    run_until_caught_up(
        first_payments.writeStream.outputMode("append")
        .foreachBatch(store_batches(count_store, "orders", add_orders))
        .option("checkpointLocation", f"{out_root}/_checkpoints/orders")
    )
    counts = count_store.table("paid_orders").withColumnRenamed("month_start", "_m")
    return (
        revenue_store.table("revenue")
        .join(counts, F.col("month_start").eqNullSafe(F.col("_m")), "full_outer")
        .select(F.coalesce("month_start", "_m").alias("month_start"), "revenue", "paid_orders")
    )
