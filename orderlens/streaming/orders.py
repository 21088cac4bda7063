"""Streaming order intake: validation with quarantine, one row per order, anomaly flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.quality import anomaly_flag
from orderlens.sources.schemas import SCHEMAS
from orderlens.streaming.common import read_stream, run_until_caught_up

ORDER_COLUMNS = [f.name for f in SCHEMAS["shop_orders"].fields]


def _valid() -> F.Column:
    return F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull()


def ingest_orders_stream(spark: SparkSession, source_dir: str, out_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream orders from ``source_dir`` into ``out_root/accepted``; invalid rows to ``out_root/quarantine``.

    A row is valid when it has an order id and a purchase time. Among valid rows the first
    per order id is kept; the set of seen ids lives in the streaming state, so a repeat in
    a later micro-batch is dropped too. Both outputs use the file sink, whose log makes
    every micro-batch land exactly once across restarts.
    """
    orders = read_stream(spark, source_dir, SCHEMAS["shop_orders"], files_per_trigger)
    accepted = orders.where(_valid()).dropDuplicates(["order_id"]).select(*ORDER_COLUMNS)
    rejected = orders.where(~_valid()).select(*ORDER_COLUMNS)
    run_until_caught_up(
        rejected.writeStream.format("parquet")
        .option("path", f"{out_root}/quarantine")
        .option("checkpointLocation", f"{out_root}/_checkpoints/quarantine")
    )
    run_until_caught_up(
        accepted.writeStream.format("parquet")
        .option("path", f"{out_root}/accepted")
        .option("checkpointLocation", f"{out_root}/_checkpoints/accepted")
    )
    return spark.read.parquet(f"{out_root}/accepted")


def lifecycle_anomaly_stream(spark: SparkSession, source_dir: str, out_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream orders and append the ones with a lifecycle anomaly to ``out_root/flagged``."""
    orders = read_stream(spark, source_dir, SCHEMAS["shop_orders"], files_per_trigger)
    carrier, approved = F.col("order_delivered_carrier_date"), F.col("order_approved_at")
    delivered = F.col("order_delivered_customer_date")
    flagged = orders.where(anomaly_flag()).select(
        "order_id",
        F.coalesce(carrier < approved, F.lit(False)).alias("carrier_before_approval"),
        F.coalesce(delivered < carrier, F.lit(False)).alias("delivery_before_carrier"),
    )
    run_until_caught_up(
        flagged.writeStream.format("parquet")
        .option("path", f"{out_root}/flagged")
        .option("checkpointLocation", f"{out_root}/_checkpoints/flagged")
    )
    return spark.read.parquet(f"{out_root}/flagged")
