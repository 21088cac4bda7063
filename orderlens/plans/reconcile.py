"""Reconciling what orders' lines say against what customers paid.

Both sides are reduced to one row per order before they meet, so an order with n lines
and p payments is compared once instead of n x p times. The fan-out query is kept only to
show how far the naive join is off.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import RESULT_MONEY, r2, strict_line_value
from orderlens.operators.grains import item_order_totals, payment_order_totals
from orderlens.sources.model import Model

TOLERANCE = Decimal("0.01")


def order_expected_revenue(m: Model, order_id: str) -> DataFrame:
    """Price plus freight of one order; null for an unknown order or all-null lines."""
    return (
        m.items.where(F.col("order_id") == F.lit(order_id))
        .agg(F.sum(strict_line_value()).cast(RESULT_MONEY).alias("expected_revenue"))
    )


def order_totals(item_totals: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Orders present on both sides with both totals non-null."""
    return (
        item_totals.where(F.col("order_id").isNotNull())
        .join(payment_totals.where(F.col("order_id").isNotNull()), "order_id", "inner")
        .where(F.col("total_order_value").isNotNull() & F.col("total_payment_value").isNotNull())
    )


def _both_totals(m: Model) -> DataFrame:
    return m.shared("order_totals", lambda: order_totals(item_order_totals(m.items), payment_order_totals(m.payments)))


def _rounded_mismatch() -> F.Column:
    return F.round("total_order_value", 2) != F.round("total_payment_value", 2)


def fanout_mismatch_count(m: Model) -> DataFrame:
    """The inflated count a join of orders to lines and payments at once would report.

    Joining n lines to p payments repeats each line p times and each payment n times, so
    the inflated sums are the true totals times p and times n. Computing them that way
    reproduces the naive result with no fan-out.
    """
    inflated = (
        _both_totals(m)
        .join(m.orders.select("order_id"), "order_id", "left_semi")
        .select(
            (F.col("total_order_value") * F.col("n_payments")).alias("a"),
            (F.col("total_payment_value") * F.col("n_lines")).alias("b"),
        )
    )
    return inflated.agg(
        F.count_if(
            F.col("a").isNotNull() & F.col("b").isNotNull() & (F.round("a", 2) != F.round("b", 2))
        ).alias("mismatched_orders")
    )


def mismatch_count(m: Model) -> DataFrame:
    """Orders whose rounded line total differs from their rounded payment total."""
    return _both_totals(m).agg(F.count_if(_rounded_mismatch()).alias("mismatched_orders"))


def mismatch_gap(m: Model) -> DataFrame:
    """Mismatched orders and the rounded sum of their absolute gaps."""
    gaps = _both_totals(m).where(_rounded_mismatch())
    return gaps.agg(
        F.count(F.lit(1)).alias("mismatched_orders"),
        r2(F.sum(F.abs(F.col("total_order_value") - F.col("total_payment_value")))).alias(
            "total_absolute_difference"
        ),
    )


def count_over_tolerance(totals: DataFrame, tolerance: Decimal = TOLERANCE, name: str = "count") -> DataFrame:
    """Rows whose unrounded totals differ by strictly more than ``tolerance``."""
    gap = F.abs(F.col("total_order_value") - F.col("total_payment_value"))
    return totals.agg(F.count_if(gap > F.lit(tolerance)).alias(name))


def mismatch_over_tolerance(m: Model, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Orders whose line and payment totals differ by more than ``tolerance``."""
    return count_over_tolerance(_both_totals(m), tolerance)


def mismatch_over_tolerance_of(items: DataFrame, payments: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """The tolerance check over any line and payment tables, for example bucketed copies.

    On tables bucketed by ``order_id`` both aggregates and the join reuse the stored
    layout and need no shuffle.
    """
    return count_over_tolerance(
        order_totals(item_order_totals(items), payment_order_totals(payments)), tolerance
    )


def mismatch_from_stored_totals(
    item_totals: DataFrame, payment_totals: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """The tolerance check over stored per-order snapshots instead of the raw tables."""
    return count_over_tolerance(
        order_totals(item_totals, payment_totals), tolerance, name="mismatched_orders"
    )


def reconciliation_report(m: Model) -> DataFrame:
    """Every order whose rounded totals disagree, with both totals and the gap."""
    return _both_totals(m).where(_rounded_mismatch()).select(
        "order_id",
        F.col("total_order_value").cast(RESULT_MONEY).alias("total_order_value"),
        F.col("total_payment_value").cast(RESULT_MONEY).alias("total_payment_value"),
        (F.col("total_payment_value") - F.col("total_order_value")).cast(RESULT_MONEY).alias("difference"),
    )


def order_item_totals(m: Model) -> DataFrame:
    """Per order (null id its own row): exact price plus freight total."""
    return item_order_totals(m.items).select(
        "order_id", F.col("total_order_value").cast(RESULT_MONEY).alias("total_order_value")
    )


def order_payment_totals(m: Model) -> DataFrame:
    """Per order (null id its own row): exact amount paid."""
    return payment_order_totals(m.payments).select(
        "order_id", F.col("total_payment_value").cast(RESULT_MONEY).alias("total_payment_value")
    )
