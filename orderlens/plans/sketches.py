"""Approximate distinct counts for dashboards that need speed more than exactness.

``approx_count_distinct`` keeps one HyperLogLog++ sketch per group; sketches are built on
the map side and merged after the shuffle, so the shuffle moves a few kilobytes per group
instead of every distinct key. A relative standard deviation of 1% keeps estimates well
inside a 5% error budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.grains import PERSON, order_people
from orderlens.sources.model import Model

RSD = 0.01


def approx_customers_by_state(m: Model, rsd: float = RSD) -> DataFrame:
    """Estimated distinct people per customer state, people without orders included."""
    return m.customers.groupBy("customer_state").agg(
        F.approx_count_distinct(PERSON, rsd).cast("double").alias("approx_customers")
    )


def approx_monthly_buyers(m: Model, rsd: float = RSD) -> DataFrame:
    """Estimated distinct people ordering per purchase month (null month included)."""
    return (
        order_people(m)
        .where(F.col(PERSON).isNotNull())
        .groupBy("month_start")
        .agg(F.approx_count_distinct(PERSON, rsd).cast("double").alias("approx_buyers"))
    )
