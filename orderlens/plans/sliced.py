"""The dashboard measures for any slicing, in one table.

Slices come from three sides of the model: the customer record (``customer_state``), the
order (``month_start``, ``order_status``) and the product (``category``, the English
category name). Filters and groupings reach each quantity the way a report model
propagates them from the one side of a relationship to the many side:

==============================  ==========  ==========  ==========
quantity                        customer    order       product
==============================  ==========  ==========  ==========
people (total_customers)        applies     ignored     ignored
orders per person, orders       applies     applies     ignored
repeat classification           removed     applies     ignored
lines (revenue)                 applies     applies     applies
==============================  ==========  ==========  ==========

"Removed" means a person is classified by all their orders in the order-side slice,
whatever the customer record; with ``repeat_scope='lifetime'`` by all their orders. A null slice
value is a slice of its own.

People, orders and lines go through one pass: each person's cells carry all three, and whatever
sees fewer slices than lines do is summed over the finished table, which has one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import RESULT_MONEY, line_revenue, month_start, safe_fraction
from orderlens.operators.grains import PERSON, lines_with_categories, person_cells
from orderlens.plans.measures import top_category_label
from orderlens.sources.model import Model

SIDES = {
    "customer_state": "customer",
    "month_start": "order",
    "purchase_year": "order",
    "order_status": "order",
    "category": "product",
}

MEASURES = (
    "total_customers",
    "repeat_customers",
    "one_time_customers",
    "repeat_rate",
    "total_orders",
    "total_item_revenue",
    "repeat_revenue",
    "one_time_revenue",
    "repeat_revenue_ratio",
    "new_customer_revenue",
    "avg_spend_repeat",
    "avg_spend_one_time",
)
# Measures taken over finer slices: the mean of months, and the best of categories.
INSIGHTS = ("avg_monthly_repeat_share", "top_repeat_category_label")


def _side(by: Sequence[str], side: str) -> list[str]:
    return [c for c in by if SIDES[c] == side]


def sliced_measures(
    m: Model,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = ("customer_state", "month_start"),
    where: dict[str, Column] | None = None,
    repeat_scope: str = "slice",
) -> DataFrame:
    """One row per combination of ``by`` values occurring in the data, one column per measure.

    ``measures`` are any of ``MEASURES`` and ``INSIGHTS``, and ``where`` maps a side
    (``'customer'``, ``'order'``, ``'product'``) to a filter on that side's columns. Ratios are unrounded fractions; a blank (null) sum counts as zero in
    differences, and a ratio with a blank numerator or a zero divisor is null.
    """
    unknown = set(by) - set(SIDES)
    if unknown:
        raise ValueError(f"cannot slice by {sorted(unknown)}; choose from {sorted(SIDES)}")
    if repeat_scope not in ("slice", "lifetime"):
        raise ValueError(f"unknown repeat scope {repeat_scope!r}")
    missing = [name for name in measures if name not in (*MEASURES, *INSIGHTS)]
    if missing:
        raise ValueError(f"unknown measures {missing}; choose from {[*MEASURES, *INSIGHTS]}")
    by, where = list(by), where or {}
    table = _measured(_slices(m, by, where, repeat_scope))
    if "avg_monthly_repeat_share" in measures:
        months = _measured(_slices(m, list(dict.fromkeys([*by, "month_start"])), where, repeat_scope))
        table = _beside(table, months, by, F.avg("repeat_revenue_ratio").alias("avg_monthly_repeat_share"))
    if "top_repeat_category_label" in measures:
        categories = _measured(_slices(m, list(dict.fromkeys([*by, "category"])), where, repeat_scope))
        table = _beside(table, categories, by, top_category_label().alias("top_repeat_category_label"))
    return table.select(*by, *measures)


def _beside(table: DataFrame, finer: DataFrame, by: list[str], measure: Column) -> DataFrame:
    """Add an aggregate over each slice's finer slices."""
    # A struct equals another with the same nulls, so null slices find each other.
    key = F.struct(F.lit(1), *by).alias("_slice")
    return table.withColumn("_slice", key).join(finer.groupBy(key).agg(measure), "_slice", "left").drop("_slice")


def _slices(m: Model, by: list[str], where: dict[str, Column], repeat_scope: str) -> DataFrame:
    """Per slice: people, orders, people with several of these, and line revenue by kind of person."""
    cust_by, order_by, prod_by = _side(by, "customer"), _side(by, "order"), _side(by, "product")
    month = month_start("order_purchase_timestamp")
    orders = m.orders.select("order_id", "customer_id", "order_status", month.alias("month_start"), F.year(month).alias("purchase_year"))
    orders = orders.withColumn("order_fits", F.coalesce(where.get("order", F.lit(True)), F.lit(False)))
    people = m.customers.withColumn("person_fits", F.coalesce(where.get("customer", F.lit(True)), F.lit(False)))
    orders = orders.join(people.select("customer_id", PERSON, "customer_state", "person_fits"), "customer_id", "left")
    # An order without a record fits, unless people are filtered.
    orders = orders.withColumn("person_fits", F.coalesce("person_fits", F.lit("customer" not in where)))

    lines = m.items.select("order_id", "product_id", line_revenue().alias("line_revenue"))
    if prod_by or "product" in where:
        lines = lines_with_categories(m, lines).withColumnRenamed("product_category_name_english", "category")
        lines = lines.where(where.get("product", F.lit(True)))
    lines = lines.select("order_id", "line_revenue", *prod_by)

    # Lines whose order is missing stay in, under a null slice value, unless a filter asks for their order.
    how = "left" if "customer" in where or "order" in where else "full"
    cells = person_cells(orders, lines, ["person_fits", "order_fits", *by], how)
    # Every person has a cell without orders, as people count without one.
    cells = cells.unionByName(people.select(PERSON, "person_fits", *cust_by).distinct(), allowMissingColumns=True).repartition(PERSON)
    cells = cells.withColumn("person_fits", F.coalesce("person_fits", F.lit(True))).withColumn("order_fits", F.coalesce("order_fits", F.col("n_lines") > 0, F.lit(False)))

    known, fits = F.col(PERSON).isNotNull(), F.col("person_fits") & F.col("order_fits")
    scope = ["order_fits", *order_by] if repeat_scope == "slice" else []
    own, own_orders = [PERSON, "person_fits", *cust_by], [PERSON, "person_fits", "order_fits", *cust_by, *order_by]
    first = lambda keys: F.row_number().over(Window.partitionBy(*keys).orderBy(PERSON)) == 1
    cells = cells.select(
        "*",
        F.when(known, F.sum("n_orders").over(Window.partitionBy(PERSON, *scope))).alias("class_n"),
        (known & F.col("person_fits") & first(own)).alias("is_person"),
        (known & fits & first(own_orders) & (F.sum("n_orders").over(Window.partitionBy(*own_orders)) > 1)).alias("is_repeater"),
    )
    revenue = F.when(fits, F.col("revenue"))
    table = cells.groupBy(*by).agg(
        F.count_if("is_person").alias("people"),
        F.count_if("is_repeater").alias("repeaters"),
        F.coalesce(F.sum(F.when(fits, F.col("n_orders"))), F.lit(0)).alias("orders"),
        F.coalesce(F.sum(F.when(fits, F.col("n_lines"))), F.lit(0)).alias("lines"),
        F.sum(revenue).alias("total"),
        F.sum(F.when(F.col("class_n") > 1, revenue)).alias("repeat"),
        F.sum(F.when(F.col("class_n") == 1, revenue)).alias("single"),
    )
    # Rows: slices that occur among lines, and among orders or people if these carry every slice column.
    occurs = F.lit(not by) | (F.col("lines") > 0)
    if not prod_by:
        occurs = occurs | (F.col("orders") > 0)
    if not prod_by and not order_by:
        occurs = occurs | (F.col("people") > 0)
    # The windows see one row per slice, so even one over all of them is small.
    of_people, of_orders = Window.partitionBy(*cust_by), Window.partitionBy(*cust_by, *order_by)
    return table.select(
        *by, "total", "repeat", "single", occurs.alias("occurs"),
        F.nullif(F.sum("people").over(of_people), F.lit(0)).alias("people"),
        F.nullif(F.sum("repeaters").over(of_orders), F.lit(0)).alias("repeaters"),
        F.nullif(F.sum("orders").over(of_orders), F.lit(0)).alias("total_orders"),
    ).where("occurs").drop("occurs")


def _measured(table: DataFrame) -> DataFrame:
    repeaters, people_col = F.col("repeaters"), F.col("people")
    one_time_people = people_col - F.coalesce(repeaters, F.lit(0))
    one_time_rev = F.when(
        F.col("total").isNotNull() | F.col("repeat").isNotNull(),
        F.coalesce("total", F.lit(0)) - F.coalesce("repeat", F.lit(0)),
    )
    columns = {
        "total_customers": people_col.cast("long"),
        "repeat_customers": repeaters.cast("long"),
        "one_time_customers": one_time_people.cast("long"),
        "repeat_rate": F.when(repeaters.isNotNull(), safe_fraction(repeaters, people_col)),
        "total_orders": F.col("total_orders").cast("long"),
        "total_item_revenue": F.col("total").cast(RESULT_MONEY),
        "repeat_revenue": F.col("repeat").cast(RESULT_MONEY),
        "one_time_revenue": one_time_rev.cast(RESULT_MONEY),
        "repeat_revenue_ratio": F.when(F.col("repeat").isNotNull(), safe_fraction("repeat", "total")),
        "new_customer_revenue": F.col("single").cast(RESULT_MONEY),
        "avg_spend_repeat": safe_fraction("repeat", repeaters),
        "avg_spend_one_time": F.when(one_time_rev.isNotNull(), safe_fraction(one_time_rev, one_time_people)),
    }
    return table.select(*[c for c in table.columns if c in SIDES], *[column.alias(name) for name, column in columns.items()])


def sliced_measures_by_status_category(m: Model) -> DataFrame:
    """The dashboard measures per order status and English category among the order lines."""
    table = sliced_measures(m, by=("order_status", "category"))
    return table.select(
        "order_status",
        "category",
        "total_customers",
        "repeat_customers",
        "one_time_customers",
        "repeat_rate",
        "total_orders",
        F.col("total_item_revenue").alias("total_revenue"),
        "repeat_revenue",
        "one_time_revenue",
        F.col("repeat_revenue_ratio").alias("repeat_revenue_share"),
        "new_customer_revenue",
        "avg_spend_repeat",
        "avg_spend_one_time",
    )
