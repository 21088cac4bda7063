"""Payment-based revenue: totals, per-month series, rolling averages and growth.

Payments are reduced to one row per order before they meet the orders table. Monthly
series have one row per calendar month, so the windows over them are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_start, r2, round_ratio
from orderlens.operators.grains import payment_order_totals
from orderlens.sources.model import Model


def total_payment_revenue(m: Model) -> DataFrame:
    """Sum of all non-null payments, whatever their order, rounded to cents."""
    return m.payments.agg(r2(F.sum("payment_value")).alias("total_revenue"))


def revenue_summary(m: Model) -> DataFrame:
    """Total revenue, paid orders and mean value per paid order.

    The group of payments with a null order id enters the total and the mean but is
    not counted as an order.
    """
    per_order = payment_order_totals(m.payments)
    total = F.col("total_payment_value")
    return per_order.agg(
        F.sum(total).alias("s"),
        F.count_if(F.col("order_id").isNotNull()).alias("total_paid_order"),
        F.count(total).alias("k"),
    ).select(
        r2("s").alias("total_revenue"),
        "total_paid_order",
        round_ratio("s", "k", num_scale=2).alias("avg_order_value"),
    )


def _paid_orders_by_month(m: Model) -> DataFrame:
    """Per paid order: its purchase month and the amount paid."""
    return m.shared("paid_orders_by_month", lambda: _months_of_paid_orders(m))


def _months_of_paid_orders(m: Model) -> DataFrame:
    paid = payment_order_totals(m.payments).where(F.col("order_id").isNotNull())
    months = m.orders.select("order_id", month_start("order_purchase_timestamp").alias("purchase_month"))
    return paid.join(months, "order_id", "inner").select("purchase_month", "total_payment_value")


def monthly_revenue(m: Model) -> DataFrame:
    """Per purchase month: payment revenue, paid orders and mean order value."""
    total = F.col("total_payment_value")
    return (
        _paid_orders_by_month(m)
        .groupBy("purchase_month")
        .agg(F.sum(total).alias("s"), F.count(F.lit(1)).alias("monthly_orders"), F.count(total).alias("k"))
        .select(
            "purchase_month",
            r2("s").alias("monthly_revenue"),
            "monthly_orders",
            round_ratio("s", "k", num_scale=2).alias("monthly_aov"),
        )
        .orderBy(F.col("purchase_month").asc_nulls_last())
    )


def monthly_growth(m: Model, periods: int = 3) -> DataFrame:
    """Monthly revenue with a trailing ``periods``-row mean and growth over the previous row.

    Windows step over rows, not calendar months: a month with no revenue row is skipped.
    Growth is null for the first row and after a zero or null month.
    """
    monthly = (
        _paid_orders_by_month(m)
        .groupBy("purchase_month")
        .agg(F.sum("total_payment_value").alias("r"))
    )
    # One row per month: the series is a few dozen rows, so an unpartitioned window is fine.
    order = Window.orderBy(F.col("purchase_month").asc_nulls_last())
    trailing = order.rowsBetween(-(periods - 1), Window.currentRow)
    prev = F.lag("r").over(order)
    return monthly.select(
        "purchase_month",
        round_ratio(F.sum("r").over(trailing), F.count("r").over(trailing), num_scale=2).alias(
            "monthly_rolling_revenue"
        ),
        r2("r").alias("monthly_revenue"),
        round_ratio(F.col("r") - prev, prev, num_scale=2, den_scale=2, times=100).alias(
            "mom_growth_percent"
        ),
    ).orderBy(F.col("purchase_month").asc_nulls_last())


def monthly_orders_aov(m: Model) -> DataFrame:
    """Per purchase month: distinct paid orders, revenue and revenue per distinct order."""
    return (
        _paid_orders_by_month(m)
        .groupBy("purchase_month")
        .agg(F.count(F.lit(1)).alias("monthly_orders"), F.sum("total_payment_value").alias("s"))
        .select(
            "purchase_month",
            "monthly_orders",
            r2("s").alias("monthly_revenue"),
            round_ratio("s", "monthly_orders", num_scale=2).alias("monthly_aov"),
        )
        .orderBy(F.col("purchase_month").asc_nulls_last())
    )
