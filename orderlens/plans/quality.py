"""Data-quality checks run before any revenue or retention figure is trusted.

Checks on one table are batched into one aggregate so the table is scanned once. Order
stages are compared strictly; any comparison with a null is not a violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import round_ratio
from orderlens.functions.dates import elapsed_seconds
from orderlens.sources.model import Model



def _purchase() -> F.Column:
    return F.col("order_purchase_timestamp")


def _approved() -> F.Column:
    return F.col("order_approved_at")


def _carrier() -> F.Column:
    return F.col("order_delivered_carrier_date")


def _delivered() -> F.Column:
    return F.col("order_delivered_customer_date")


def _count_if(cond: F.Column) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def anomaly_flag() -> F.Column:
    """Carrier pickup before approval, or delivery before pickup; never null.

    Approval before purchase is counted by ``lifecycle_violations`` but does not set
    the flag.
    """
    return F.coalesce((_carrier() < _approved()) | (_delivered() < _carrier()), F.lit(False))


def null_profile(m: Model) -> DataFrame:
    """Nulls in the four critical order columns, counted in one pass."""
    return m.orders.agg(
        _count_if(F.col("order_id").isNull()).alias("null_order_id"),
        _count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        _count_if(_purchase().isNull()).alias("null_purchase_ts"),
        _count_if(F.col("order_status").isNull()).alias("null_order_status"),
    )


def lifecycle_violations(m: Model) -> DataFrame:
    """Strict inversions between adjacent lifecycle stages."""
    return m.orders.agg(
        _count_if(_approved() < _purchase()).alias("approved_before_purchase"),
        _count_if(_carrier() < _approved()).alias("shipped_before_approved"),
        _count_if(_delivered() < _carrier()).alias("delivered_before_shipped"),
    )


def orders_enriched(m: Model) -> DataFrame:
    """Every order, unchanged, with ``lifecycle_anomaly_flag``."""
    return m.orders.withColumn("lifecycle_anomaly_flag", anomaly_flag())


def anomaly_count(m: Model) -> DataFrame:
    """Number of orders carrying the anomaly flag."""
    return m.orders.agg(F.count_if(anomaly_flag()).alias("count"))


def anomaly_summary(m: Model) -> DataFrame:
    """All orders, flagged orders, and the flagged share as a percentage rounded to cents."""
    counts = m.orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(anomaly_flag()).alias("anomaly_order"),
    )
    return counts.withColumn(
        "percentage_anomaly", round_ratio("anomaly_order", "total_orders", times=100)
    )


def price_checks(m: Model) -> DataFrame:
    """Lines with a negative price, a negative freight, or a zero price."""
    return m.items.agg(
        _count_if(F.col("price") < 0).alias("negative_price"),
        _count_if(F.col("freight_value") < 0).alias("negative_freight"),
        _count_if(F.col("price") == 0).alias("zero_price_items"),
    )


def unpaid_orders(m: Model) -> DataFrame:
    """Orders with no payment row at all; a null or zero payment still counts as paid."""
    return m.orders.join(m.payments.select("order_id"), "order_id", "left_anti")


def unpaid_order_count(m: Model) -> DataFrame:
    return unpaid_orders(m).agg(F.count(F.lit(1)).alias("order_without_payment"))


def invalid_review_scores(m: Model, lo: int = 1, hi: int = 5) -> DataFrame:
    """Reviews whose non-null score lies outside ``[lo, hi]``."""
    score = F.col("review_score")
    return m.reviews.agg(_count_if((score < lo) | (score > hi)).alias("invalid_review_score"))


def _reviews_with_order_times(m: Model) -> DataFrame:
    """Per review of a known order: when it was written, and when the order was picked up and delivered."""
    return m.shared("review_times", lambda: _review_times(m))


def _review_times(m: Model) -> DataFrame:
    orders = m.orders.select(
        "order_id", "order_delivered_carrier_date", "order_delivered_customer_date"
    )
    return m.reviews.select("order_id", "review_creation_date").join(orders, "order_id", "inner").drop("order_id")


def reviews_before_delivery(m: Model) -> DataFrame:
    """Reviews (not orders) created strictly before their order was delivered."""
    created = F.col("review_creation_date")
    return _reviews_with_order_times(m).agg(
        _count_if(created < _delivered()).alias("review_before_delivery")
    )


def reviews_before_carrier(m: Model) -> DataFrame:
    """Reviews created strictly before their order reached the carrier."""
    created = F.col("review_creation_date")
    return _reviews_with_order_times(m).agg(
        _count_if(created < _carrier()).alias("review_before_carrier")
    )


def early_review_lead_hours(m: Model) -> DataFrame:
    """Mean hours by which early reviews precede delivery, rounded to cents.

    Hours come from the exact elapsed seconds between two wall-clock times, so no time
    zone or daylight-saving rule can change them.
    """
    created = F.col("review_creation_date")
    early = _reviews_with_order_times(m).where(created < _delivered())
    seconds = elapsed_seconds(_delivered(), created)
    return early.agg(F.sum(seconds).alias("s"), F.count(F.lit(1)).alias("n")).select(
        round_ratio(F.col("s"), F.col("n") * 3600, num_scale=6).alias("avg_hours_difference")
    )


def delivered_orders(m: Model, status: str = "delivered") -> DataFrame:
    """Orders whose status equals ``status`` exactly (case-sensitive, untrimmed)."""
    return m.orders.agg(_count_if(F.col("order_status") == status).alias("delivered_orders"))


def delivered_without_review(m: Model, status: str = "delivered") -> DataFrame:
    """Delivered orders that have no review row."""
    delivered = m.orders.where(F.col("order_status") == status).select("order_id")
    return delivered.join(m.reviews.select("order_id"), "order_id", "left_anti").agg(
        F.count(F.lit(1)).alias("delivered_without_review")
    )


def _as_rows(df: DataFrame) -> DataFrame:
    """Turn a one-row frame of counts into (check_name, violations) rows."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return df.selectExpr(f"stack({len(df.columns)}, {pairs}) as (check_name, violations)")


def data_quality_scan(m: Model) -> DataFrame:
    """Every data-quality check as one (check_name, violations) row, sixteen in all.

    Each table is aggregated once for all of its checks; the per-table results are
    stacked into rows.
    """
    orders = m.orders.agg(
        _count_if(F.col("order_id").isNull()).alias("null_order_id"),
        _count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        _count_if(_purchase().isNull()).alias("null_purchase_ts"),
        _count_if(F.col("order_status").isNull()).alias("null_order_status"),
        _count_if(_approved() < _purchase()).alias("approved_before_purchase"),
        _count_if(_carrier() < _approved()).alias("shipped_before_approved"),
        _count_if(_delivered() < _carrier()).alias("delivered_before_shipped"),
        F.count_if(anomaly_flag()).alias("lifecycle_anomaly"),
    )
    items = m.items.agg(
        _count_if(F.col("price") < 0).alias("negative_price"),
        _count_if(F.col("freight_value") < 0).alias("negative_freight"),
        _count_if(F.col("price") == 0).alias("zero_price"),
    )
    unpaid = unpaid_orders(m).agg(F.count(F.lit(1)).alias("order_without_payment"))
    score = F.col("review_score")
    created = F.col("review_creation_date")
    invalid = m.reviews.agg(_count_if((score < 1) | (score > 5)).alias("invalid_review_score"))
    timed = _reviews_with_order_times(m).agg(
        _count_if(created < _delivered()).alias("review_before_delivery"),
        _count_if(created < _carrier()).alias("review_before_carrier"),
    )
    no_review = delivered_without_review(m)
    parts = [orders, items, unpaid, invalid, timed, no_review]
    rows = _as_rows(parts[0])
    for part in parts[1:]:
        rows = rows.unionByName(_as_rows(part))
    return rows.select("check_name", F.col("violations").cast("long").alias("violations"))


def constraint_audit(m: Model) -> DataFrame:
    """Violations of the declared primary keys, foreign keys and not-null rule, ten rows.

    A primary key is violated by every null key and by every row beyond the first for a
    repeated key. A foreign key is violated by a non-null value that matches no parent
    key; a null is legal. Rules without violations report 0.
    """
    from orderlens.sources.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS

    def row(df: DataFrame, table: str, rule: str, column: str, violations: F.Column) -> DataFrame:
        return df.agg(violations.cast("long").alias("violations")).select(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            "violations",
        )

    parts = []
    for table, column in PRIMARY_KEYS:
        key = F.col(column)
        parts.append(
            row(
                m.table(table),
                table,
                "primary_key",
                column,
                F.count_if(key.isNull()) + F.count(key) - F.count_distinct(key),
            )
        )
    for table, column, parent, parent_column in FOREIGN_KEYS:
        orphans = (
            m.table(table)
            .where(F.col(column).isNotNull())
            .select(column)
            .join(m.table(parent).select(F.col(parent_column).alias(column)), column, "left_anti")
        )
        parts.append(row(orphans, table, "foreign_key", column, F.count(F.lit(1))))
    for table, column in NOT_NULL:
        parts.append(row(m.table(table), table, "not_null", column, F.count_if(F.col(column).isNull())))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
