"""Where growth comes from: cohort value, monthly revenue movements and what brings people back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import RESULT_MONEY, round_ratio
from orderlens.operators.cohorts import months_between_starts
from orderlens.operators.grains import PERSON, order_people, payment_order_totals
from orderlens.plans.measures import category_buyers, category_repeat_rate, state_people
from orderlens.sources.model import Model


def _money(total: F.Column) -> F.Column:
    return F.coalesce(total, F.lit(0)).cast(RESULT_MONEY)


def cohort_lifetime_value(m: Model) -> DataFrame:
    """Payment revenue per first-purchase cohort and months since, with its running total per person.

    People who never came back stay in the divisor. Both windows are small: one runs over a
    person's months, the other over a cohort's.
    """
    orders = order_people(m).where(F.col(PERSON).isNotNull() & F.col("month_start").isNotNull())
    months = (
        orders.join(payment_order_totals(m.payments), "order_id", "left")
        .groupBy(PERSON, "month_start")
        .agg(_money(F.sum("total_payment_value")).alias("revenue"))
        .withColumn("cohort_month", F.min("month_start").over(Window.partitionBy(PERSON)))
    )
    cells = months.groupBy(
        "cohort_month", months_between_starts(F.col("month_start"), F.col("cohort_month")).alias("month_number")
    ).agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").cast(RESULT_MONEY).alias("revenue"))
    so_far = Window.partitionBy("cohort_month").orderBy("month_number").rowsBetween(Window.unboundedPreceding, 0)
    return cells.select(
        "cohort_month",
        "month_number",
        F.first("active").over(so_far).alias("cohort_size"),
        "revenue",
        F.sum("revenue").over(so_far).cast(RESULT_MONEY).alias("cumulative_revenue"),
    ).withColumn("value_per_person", round_ratio("cumulative_revenue", "cohort_size", num_scale=2))


def monthly_revenue_bridge(m: Model) -> DataFrame:
    """Each month's payment revenue as the last month's plus what new, returning and other people changed.

    The last month is the last one with any paying person. People are first reduced to sums per
    month and their own neighbouring active months; the windows over all months read only those
    sums, whose number the calendar bounds.
    """
    orders = order_people(m).where(F.col(PERSON).isNotNull() & F.col("month_start").isNotNull())
    own = Window.partitionBy(PERSON).orderBy("month_start")
    change = F.col("revenue") - F.lag("revenue").over(own)
    people = (
        orders.join(payment_order_totals(m.payments), "order_id")
        .groupBy(PERSON, "month_start")
        .agg(_money(F.sum("total_payment_value")).alias("revenue"))
        .select(
            F.col("month_start").alias("purchase_month"),
            "revenue",
            F.lag("month_start").over(own).alias("last_active"),
            F.lead("month_start").over(own).alias("next_active"),
            F.greatest(change, F.lit(0)).alias("increase"),
            F.greatest(-change, F.lit(0)).alias("decrease"),
        )
    )
    sums = people.groupBy("purchase_month", "last_active", "next_active").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "increase", "decrease")]
    )
    by_day = Window.orderBy(F.unix_date("purchase_month"))
    sums = sums.withColumn(
        "last_month", F.max("purchase_month").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    ).withColumn("next_month", F.min("purchase_month").over(by_day.rangeBetween(1, Window.unboundedFollowing)))
    stayed = F.col("last_active") == F.col("last_month")
    leaves = ~F.col("next_active").eqNullSafe(F.col("next_month"))
    months = sums.groupBy("purchase_month").agg(
        _money(F.sum(F.when(F.col("last_active").isNull(), F.col("revenue")))).alias("new_revenue"),
        _money(F.sum(F.when(~stayed, F.col("revenue")))).alias("returning_revenue"),
        _money(F.sum(F.when(stayed, F.col("increase")))).alias("expansion_revenue"),
        _money(F.sum(F.when(stayed, F.col("decrease")))).alias("contraction_revenue"),
        _money(F.sum(F.when(leaves, F.col("revenue")))).alias("leaving"),
        _money(F.sum("revenue")).alias("revenue"),
    )
    in_order = Window.orderBy("purchase_month")
    return months.select(
        "purchase_month",
        _money(F.lag("revenue").over(in_order)).alias("previous_revenue"),
        "new_revenue",
        "returning_revenue",
        "expansion_revenue",
        "contraction_revenue",
        _money(F.lag("leaving").over(in_order)).alias("lost_revenue"),
        "revenue",
    )


def repeat_rate_by_first_experience(m: Model) -> DataFrame:
    """Share of people who ordered again, by how their first order arrived and was rated.

    An order is on time if it arrived by the day of its estimate. Its rating is the lowest valid
    score among its reviews.
    """
    records = m.customers.select("customer_id", PERSON)
    orders = m.orders.where(F.col("order_purchase_timestamp").isNotNull()).join(records, "customer_id")
    arrived = F.to_date("order_delivered_customer_date")
    due = F.to_date("order_estimated_delivery_date")
    delivery = F.when(arrived <= due, "on_time").when(arrived > due, "late").otherwise("unknown")
    first = F.min(F.struct("order_purchase_timestamp", "order_id", delivery.alias("delivery")))
    people = (
        orders.where(F.col(PERSON).isNotNull())
        .groupBy(PERSON)
        .agg(first.alias("first"), F.count(F.lit(1)).alias("n_orders"))
        .select("first.order_id", "first.delivery", "n_orders")
    )
    scores = (
        m.reviews.where(F.col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(F.min("review_score").alias("review_score"))
    )
    return (
        people.join(scores, "order_id", "left")
        .groupBy("delivery", "review_score")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n_orders") > 1).alias("repeat_customers"))
        .withColumn("repeat_percent", round_ratio("repeat_customers", "customers", times=100))
    )


def campaign_targets(m: Model) -> DataFrame:
    """People with exactly one order, with the repeat rates of their state and of their most loyal category.

    Of the categories in the person's order, the one whose buyers most often repeat is named; a
    tie goes to the first name. What people bought comes from the same frame as the rates of
    categories, so Spark shuffles lines and people for both at once.
    """
    states = state_people(m).select(
        F.col("customer_state").alias("state"),
        round_ratio(F.coalesce("repeat_customers", F.lit(0)), "total_customers", times=100).alias("state_repeat_percent"),
    )
    rates = category_repeat_rate(m).where(F.col("category").isNotNull())
    rates = rates.select("category", F.col("repeat_customer_percent").alias("percent"))
    # There is one rate for each category name, a list that does not grow with the orders.
    bought = category_buyers(m).where("n_orders < 2").join(F.broadcast(rates), "category")
    bought = bought.select(PERSON, F.struct((-F.col("percent")).alias("below"), "category").alias("best"))
    placed = order_people(m).where(F.col(PERSON).isNotNull()).select(PERSON, "customer_state", F.lit(1).alias("placed"))
    # What people bought is stacked below their orders, so that one aggregate finds both.
    buyers = (
        placed.unionByName(bought, allowMissingColumns=True)
        .groupBy(PERSON)
        .agg(F.sum("placed").alias("n"), F.min("customer_state").alias("customer_state"), F.min("best").alias("best"))
        .where("n = 1")
    )
    return buyers.join(states, F.col("customer_state").eqNullSafe(F.col("state")), "left").select(
        PERSON,
        "customer_state",
        "state_repeat_percent",
        F.col("best.category").alias("category"),
        (-F.col("best.below")).alias("category_repeat_percent"),
    )
