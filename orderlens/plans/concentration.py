"""Revenue concentration: how few people or categories make up 80% of revenue.

Running totals run from the largest value down; equal values share one running total, and
the group that crosses the share is left out.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import RESULT_MONEY, round_ratio, strict_line_value
from orderlens.operators.grains import PERSON, paid_people
from orderlens.operators.running import descending_running_total
from orderlens.operators.skew import lookup_join
from orderlens.sources.model import Model

SHARE = Decimal("0.8")


def _within(running: F.Column, total: F.Column, share: Decimal) -> F.Column:
    """``running <= share * total`` in exact decimal arithmetic."""
    return running <= total * F.lit(share)


def customer_pareto(m: Model, share: Decimal = SHARE) -> DataFrame:
    """Paid people, how many top payers fit within ``share`` of payments, and their percentage.

    One running-total pass also counts people whose revenue is null, so the population
    and the qualifying people come from the same aggregate.
    """
    running = descending_running_total(paid_people(m), "revenue", keep_nulls=True)
    within = _within(F.col("running_total"), F.col("grand_total"), share)
    both = running.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_customers"),
        F.sum(F.when(within, F.col("rows"))).cast("long").alias("customers_contributing_80pct"),
    )
    return both.select(
        "total_customers",
        F.when(F.col("customers_contributing_80pct") > 0, F.col("customers_contributing_80pct"))
        .cast("long")
        .alias("customers_contributing_80pct"),
        round_ratio("customers_contributing_80pct", "total_customers", times=100).alias(
            "percent_customers_of_80pct_revenue"
        ),
    )


def pareto_customer_list(m: Model, share: Decimal = SHARE) -> DataFrame:
    """The top-paying people whose running revenue stays within ``share`` of the total."""
    people = paid_people(m)
    running = descending_running_total(people, "revenue")
    qualifying = running.where(_within(F.col("running_total"), F.col("grand_total"), share)).select(
        F.col("value").alias("revenue"), "running_total", "grand_total"
    )
    listed = lookup_join(
        people.where(F.col("revenue").isNotNull()).select(PERSON, "revenue"),
        qualifying,
        "revenue",
        "inner",
    )
    return listed.select(
        PERSON,
        F.col("revenue").cast(RESULT_MONEY).alias("total_revenue"),
        F.col("running_total").cast(RESULT_MONEY).alias("cumulative_revenue"),
        round_ratio("running_total", "grand_total", num_scale=2, den_scale=2, times=100).alias(
            "cumulative_percent"
        ),
    )


def category_revenue(m: Model) -> DataFrame:
    """Revenue per English category name over lines whose product and category both match.

    Lines are first reduced to one row per product, which collapses best-selling products
    before any join; a null English name is one category.
    """
    per_product = m.items.groupBy("product_id").agg(
        F.sum(strict_line_value()).alias("revenue")
    )
    return (
        per_product.join(m.products, "product_id", "inner")
        .join(m.categories, "product_category_name", "inner")
        .groupBy(F.col("product_category_name_english").alias("category"))
        .agg(F.sum("revenue").alias("total_revenue"))
    )


def _ranked_categories(m: Model) -> DataFrame:
    # One row per category name: a fixed, small list, so one ordered window suffices.
    cats = category_revenue(m)
    by_revenue = Window.orderBy(F.col("total_revenue").desc_nulls_last())
    ties_together = by_revenue.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return cats.select(
        "category",
        "total_revenue",
        F.sum("total_revenue").over(ties_together).alias("cumulative_revenue"),
        F.sum("total_revenue").over(Window.partitionBy()).alias("grand_total"),
        F.rank().over(by_revenue).alias("revenue_rank"),
    )


def category_pareto(m: Model, share: Decimal = SHARE) -> DataFrame:
    """Categories, how many top ones fit within ``share`` of category revenue, and their percentage."""
    ranked = _ranked_categories(m)
    qualifies = F.col("total_revenue").isNotNull() & _within(
        F.col("cumulative_revenue"), F.col("grand_total"), share
    )
    return ranked.agg(
        F.count(F.lit(1)).alias("total_categories"),
        F.count_if(qualifies).alias("categories_for_80pct_revenue"),
    ).withColumn(
        "percent_categories_80pct",
        round_ratio("categories_for_80pct_revenue", "total_categories", times=100),
    )


def category_revenue_ranking(m: Model, share: Decimal = SHARE) -> DataFrame:
    """Every category's revenue, share, cumulative share and rank behind the 80/20 view."""
    ranked = _ranked_categories(m)
    return ranked.select(
        "category",
        F.col("total_revenue").cast(RESULT_MONEY).alias("total_revenue"),
        round_ratio("total_revenue", "grand_total", num_scale=2, den_scale=2, times=100).alias(
            "revenue_share"
        ),
        F.col("cumulative_revenue").cast(RESULT_MONEY).alias("cumulative_revenue"),
        F.coalesce(
            F.col("total_revenue").isNotNull()
            & _within(F.col("cumulative_revenue"), F.col("grand_total"), share),
            F.lit(False),
        ).alias("within_80pct"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    ).orderBy("revenue_rank", "category")
