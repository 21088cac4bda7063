"""The central fact table of the dashboard model: one row per order line with its attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from orderlens.functions import line_revenue, month_start
from orderlens.operators.grains import PERSON, lines_with_categories
from orderlens.operators.skew import lookup_join
from orderlens.sources.model import Model

FACT_COLUMNS = [
    "order_id",
    "product_id",
    "price",
    "freight_value",
    "line_revenue",
    "order_status",
    "order_purchase_timestamp",
    "month_start",
    PERSON,
    "customer_state",
    "product_category_name",
    "product_category_name_english",
]


def order_line_facts(m: Model) -> DataFrame:
    """Every order line, repeated lines kept, with order, person, state, month and category.

    Attributes come from exact key lookups and are null where a key is null or matches
    nothing. Each parent key is unique, so the row count equals that of ``order_items``.
    """
    orders = m.orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        month_start("order_purchase_timestamp").alias("month_start"),
    )
    people = m.customers.select("customer_id", PERSON, "customer_state")
    order_attrs = lookup_join(orders, people, "customer_id", "left", bypass_nulls=True).drop("customer_id")
    lines = lookup_join(
        m.items.withColumn("line_revenue", line_revenue()), order_attrs, "order_id", "left", bypass_nulls=True
    )
    return lines_with_categories(m, lines, "left").select(*FACT_COLUMNS)
