"""Repeat purchasing: who comes back, what they pay, and what a higher repeat rate is worth.

Two populations appear here. ``repeat_rate`` covers every person with an order; the
payment-based figures cover people with a matched payment and count only paid orders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import RESULT_MONEY, r2, round_ratio
from orderlens.operators.grains import (
    PERSON,
    order_people,
    paid_people,
    payment_order_totals,
    person_order_counts,
)
from orderlens.operators.skew import lookup_join
from orderlens.sources.model import Model

REPEAT_TARGET = Decimal("0.05")


def repeat_rate(m: Model) -> DataFrame:
    """Among people with any order, the share with more than one distinct order."""
    counts = person_order_counts(order_people(m))
    return counts.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("n_orders") > 1).alias("repeat_customers"),
    ).withColumn(
        "repeat_rate_percent", round_ratio("repeat_customers", "total_customers", times=100)
    )


def repeat_revenue_share(m: Model) -> DataFrame:
    """Share of payment revenue from people with more than one paid order."""
    people = paid_people(m)
    repeat = F.col("paid_orders") > 1
    return people.agg(
        F.sum("revenue").alias("total"),
        F.sum(F.when(repeat, F.col("revenue")).otherwise(F.lit(0))).alias("repeat"),
    ).select(
        r2("total").alias("total_revenue_all"),
        r2("repeat").alias("repeat_customer_revenue"),
        round_ratio("repeat", "total", num_scale=2, den_scale=2, times=100).alias(
            "repeat_revenue_percent"
        ),
    )


def spend_by_segment(m: Model) -> DataFrame:
    """Mean lifetime payments per person, for one paid order and for several."""
    people = paid_people(m)
    one = F.col("paid_orders") == 1
    many = F.col("paid_orders") > 1
    rev = F.col("revenue")
    return people.agg(
        F.sum(F.when(one, rev)).alias("s1"),
        F.count(F.when(one, rev)).alias("k1"),
        F.sum(F.when(many, rev)).alias("s2"),
        F.count(F.when(many, rev)).alias("k2"),
    ).select(
        round_ratio("s1", "k1", num_scale=2).alias("avg_spend_onetime"),
        round_ratio("s2", "k2", num_scale=2).alias("avg_spend_repeat_customer"),
    )


def repeat_target_uplift(m: Model, target: Decimal = REPEAT_TARGET) -> DataFrame:
    """Extra payment revenue if the repeat share of paying people reached ``target``.

    The uplift is (people x target - repeaters) x mean repeater revenue, rounded once at
    the end; it is negative when the current share is already above the target.
    """
    people = paid_people(m)
    many = F.col("paid_orders") > 1
    agg = people.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(many).alias("repeat_customers"),
        F.sum(F.when(many, F.col("revenue"))).alias("s"),
        F.count(F.when(many, F.col("revenue"))).alias("k"),
    )
    target_lit = F.lit(target)
    target_people = F.col("total_customers") * target_lit
    return agg.select(
        "total_customers",
        "repeat_customers",
        round_ratio("repeat_customers", "total_customers", times=100).alias("current_repeat_percent"),
        round_ratio("s", "k", num_scale=2).alias("avg_repeat_revenue"),
        r2(target_people).alias("target_repeat_customers"),
        # (people * target - repeaters) * (s / k), with target's decimals folded into the scale.
        round_ratio(
            (target_people - F.col("repeat_customers")) * F.col("s"),
            F.col("k"),
            num_scale=2 + max(0, -target.as_tuple().exponent),
        ).alias("additional_repeat_revenue_if_5pct"),
    )


def customer_order_summary(m: Model) -> DataFrame:
    """Every person with their number of orders and total payments; null where none."""
    per_order = payment_order_totals(m.payments).where(F.col("order_id").isNotNull())
    orders = order_people(m).where(F.col(PERSON).isNotNull()).select("order_id", PERSON)
    per_person = (
        orders.join(per_order, "order_id", "left")
        .groupBy(PERSON)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_payment_value").cast(RESULT_MONEY).alias("total_revenue"),
        )
    )
    everyone = m.customers.select(PERSON).distinct()
    return everyone.join(per_person, PERSON, "left")


def repeat_gaps(m: Model) -> DataFrame:
    """Per repeat person, the time from their first order to their second.

    Only orders with a person and a purchase time take part. The second order is the
    next one in purchase time; when two orders share the earliest time, the second order
    is placed at that same time and the gap is zero. ``gap_days`` counts calendar days
    between the two purchase dates.

    Each person's first time and order count come from one aggregation with map-side
    combining. The orders then meet that per-person row in a lookup join, and a second aggregation finds the next time after the first. No
    step gathers a person's orders into one list or one window partition.
    """
    timed = (
        order_people(m)
        .where(F.col(PERSON).isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .select(PERSON, F.col("order_purchase_timestamp").alias("ts"))
    )
    firsts = (
        timed.groupBy(PERSON)
        .agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n_orders"))
        .where(F.col("n_orders") > 1)
    )
    joined = lookup_join(timed, firsts, PERSON, "inner")
    at_first = F.col("ts") == F.col("first_ts")
    seconds = joined.groupBy(PERSON).agg(
        F.min("first_ts").alias("first_purchase_ts"),
        F.count_if(at_first).alias("n_at_first"),
        F.min(F.when(~at_first, F.col("ts"))).alias("next_ts"),
    )
    second = F.when(F.col("n_at_first") > 1, F.col("first_purchase_ts")).otherwise(F.col("next_ts"))
    return seconds.select(
        PERSON,
        "first_purchase_ts",
        second.alias("second_purchase_ts"),
        F.datediff(F.to_date(second), F.to_date("first_purchase_ts")).alias("gap_days"),
    )


def repeat_gap_days(m: Model) -> DataFrame:
    """Repeat people with their first and second purchase times and the days between."""
    return repeat_gaps(m).orderBy("gap_days", PERSON)


def repeat_gap_curve(m: Model) -> DataFrame:
    """Time to second purchase: people per gap in days and the running share.

    ``cumulative_share_percent`` is the share of all repeat people whose second order
    came within ``gap_days`` days, as a percentage rounded to two places. The window
    runs over one row per distinct gap, whose number is bounded by the calendar span of
    the data rather than by its size.
    """
    per_gap = repeat_gaps(m).groupBy("gap_days").agg(F.count(F.lit(1)).alias("people"))
    running = Window.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.partitionBy()
    return (
        per_gap.withColumn("cumulative_people", F.sum("people").over(running))
        .withColumn("repeat_people", F.sum("people").over(everyone))
        .select(
            "gap_days",
            "people",
            "cumulative_people",
            round_ratio("cumulative_people", "repeat_people", times=100).alias(
                "cumulative_share_percent"
            ),
        )
        .orderBy("gap_days")
    )
