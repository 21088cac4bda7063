"""Per-order and per-person frames that most analyses start from.

A person is ``customers.customer_unique_id``; an order reaches its person through the
customer record named by ``shop_orders.customer_id`` (exact string equality). Orders whose
record is missing have no person. ``shop_orders.order_id`` and ``customers.customer_id``
are unique keys, so counting an order's rows counts distinct orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import line_revenue, month_start, strict_line_value
from orderlens.operators.skew import lookup_join
from orderlens.sources.model import Model

PERSON = "customer_unique_id"


def order_people(m: Model) -> DataFrame:
    """One row per order with its month, person and customer state (null when unmatched)."""
    return m.shared("order_people", lambda: _order_people(m))


def _order_people(m: Model) -> DataFrame:
    orders = m.orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        month_start("order_purchase_timestamp").alias("month_start"),
    )
    people = m.customers.select("customer_id", PERSON, "customer_state")
    return lookup_join(orders, people, "customer_id", "left").drop("customer_id")


def person_order_counts(orders_with_people: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Orders per person (and per ``by`` slice), people without a person excluded."""
    return (
        orders_with_people.where(F.col(PERSON).isNotNull())
        .groupBy(PERSON, *by)
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def category_lines(m: Model, how: str = "left") -> DataFrame:
    """Order lines as (order_id, category, line_revenue), under the English category name."""
    lines = lines_with_categories(m, m.items.select("order_id", "product_id", line_revenue().alias("line_revenue")), how)
    return lines.select("order_id", F.col("product_category_name_english").alias("category"), "line_revenue")


def person_cells(orders: DataFrame, lines: DataFrame, by: Sequence[str] = (), how: str = "left") -> DataFrame:
    """Revenue, lines and orders per person and ``by`` values, in one pass over orders and lines.

    ``orders`` has order_id (null in a row that stands for no order), the person and attributes;
    ``lines`` has order_id, line_revenue and perhaps a category. Each column of ``by`` comes from one of
    them. Lines are summed per order first, so they meet orders once. An order is counted once, in
    the cell of one of its categories: ``n_orders`` adds up to orders over a person's cells.
    ``n_line_orders`` counts the orders with a line in the cell. ``how='full'`` keeps lines whose order is
    missing; they and orders without a person come together under a null person.
    """
    of_line = [c for c in by if c in lines.columns]
    sums = lines.groupBy("order_id", *of_line).agg(F.sum("line_revenue").alias("revenue"), F.count(F.lit(1)).alias("n_lines"))
    n_orders = F.when(F.col("order_id").isNotNull(), 1).otherwise(0)
    orders = orders.select("order_id", PERSON, *[c for c in by if c not in of_line], n_orders.alias("n_orders"))
    if of_line:
        # One entry for each category, so a list is short however many lines an order has.
        sums = sums.groupBy("order_id").agg(F.collect_list(F.struct(*of_line, "revenue", "n_lines")).alias("parts"))
        rows = orders.join(sums, "order_id", how).select("*", F.posexplode_outer("parts").alias("place", "part"))
        rows = rows.select(*orders.columns, "place", "part.*").withColumn("n_orders", F.when(F.coalesce("place", F.lit(0)) == 0, F.col("n_orders")))
    else:
        rows = orders.join(sums, "order_id", how)
    return rows.groupBy(PERSON, *by).agg(
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).alias("n_orders"),
        F.count_if((F.col("n_lines") > 0) & F.col("order_id").isNotNull()).alias("n_line_orders"),
    )


def person_revenue(
    m: Model, by: tuple[str, ...] = (), scope: tuple[str, ...] = (), lines: DataFrame | None = None, how: str = "left"
) -> DataFrame:
    """Line revenue per person and ``by`` values, with the person's ``n_orders`` per ``scope`` values.

    ``scope`` is part of ``by``; ``lines`` and ``how`` are those of ``person_cells``. No order is joined
    to its person's counts. A person's list of ``by`` values is bounded by the calendar, the states
    and the categories. Orders without a person come together under a null person, whose
    ``n_orders`` is null. ``n_lines`` counts the lines behind ``revenue``.
    """
    if lines is None:
        lines = m.items.select("order_id", line_revenue().alias("line_revenue"))
    cells = person_cells(order_people(m), lines, by, how)
    rest = [c for c in by if c not in scope]
    if rest:
        per_scope = cells.groupBy(PERSON, *scope).agg(
            F.sum("n_orders").alias("n_orders"), F.collect_list(F.struct(*rest, "revenue", "n_lines", "n_line_orders")).alias("parts")
        )
        cells = per_scope.select(PERSON, *scope, "n_orders", F.inline("parts"))
    return cells.withColumn("n_orders", F.when(F.col(PERSON).isNotNull(), F.col("n_orders")))


def item_order_totals(items: DataFrame) -> DataFrame:
    """Per ``order_id`` (null id its own group): sum of price plus freight, and number of lines.

    A line with a null part adds nothing; an order whose every line has a null part gets
    a null total. Repeated lines each add.
    """
    return items.groupBy("order_id").agg(
        F.sum(strict_line_value()).alias("total_order_value"), F.count(F.lit(1)).alias("n_lines")
    )


def payment_order_totals(payments: DataFrame) -> DataFrame:
    """Per ``order_id`` (null id its own group): sum of non-null payments, null if none, and number of payments."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"), F.count(F.lit(1)).alias("n_payments")
    )


def product_categories(m: Model, how: str = "left") -> DataFrame:
    """product_id with its local and English category names.

    With ``how='left'`` unmatched names stay as nulls; with ``how='inner'`` products whose
    name is not listed drop out. The translation table is a fixed list of category names,
    so Spark broadcasts it by its measured size.
    """
    return m.products.join(m.categories, "product_category_name", how).select(
        "product_id", "product_category_name", "product_category_name_english"
    )


def lines_with_categories(m: Model, lines: DataFrame | None = None, how: str = "left") -> DataFrame:
    """Order lines with their product's category names.

    ``how='inner'`` keeps only lines whose product and category name both match.
    """
    scan = lines is None
    lines = m.items if scan else lines
    return lookup_join(lines, product_categories(m, how), "product_id", how, bypass_nulls=scan)


def lines_with_orders(m: Model, orders: DataFrame, how: str = "left") -> DataFrame:
    """Order lines with ``line_revenue`` and the attributes of their order frame."""
    lines = m.items.withColumn("line_revenue", line_revenue())
    return lookup_join(lines, orders, "order_id", how)


def paid_people(m: Model) -> DataFrame:
    """Paying people: per person, paid orders and payment revenue.

    Payments are first reduced to one row per order, so the join to orders and people
    moves one row per paid order. ``paid_orders`` counts orders with at least one payment
    row; ``revenue`` sums their non-null payments and is null when all are null.
    """
    return m.shared("paid_people", lambda: _paid_people(m))


def _paid_people(m: Model) -> DataFrame:
    paid = payment_order_totals(m.payments).where(F.col("order_id").isNotNull())
    op = order_people(m).where(F.col(PERSON).isNotNull()).select("order_id", PERSON)
    return (
        paid.join(op, "order_id", "inner")
        .groupBy(PERSON)
        .agg(
            F.count(F.lit(1)).alias("paid_orders"),
            F.sum("total_payment_value").alias("revenue"),
        )
    )
