"""The report's two insight cards under every choice of its filters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import safe_fraction
from orderlens.operators.grains import PERSON, category_lines, order_people, person_cells
from orderlens.plans.measures import top_category_label
from orderlens.sources.model import Model

FILTERS = ("purchase_year", "customer_state", "category")


def insight_cards(m: Model) -> DataFrame:
    """The top-category text and the mean monthly repeat share for each choice of year, state and category.

    ``filters`` names the columns that a row filters by; their values may be null. A person is a
    repeat person by orders of the chosen year, or of all years, and for the monthly share by
    orders of the month. Lines are reduced to sums per month, state and category, whose number the
    calendar and the lists of states and categories bound; only these sums are repeated for the choices.
    """
    orders = order_people(m).withColumn("purchase_year", F.year("month_start"))
    cells = person_cells(orders, category_lines(m), ["month_start", *FILTERS], how="full").repartition(PERSON)
    revenue = F.when(F.col(PERSON).isNotNull(), F.col("revenue"))

    def of_repeaters(*scope: str) -> F.Column:
        return F.when(F.sum("n_orders").over(Window.partitionBy(PERSON, *scope)) > 1, revenue)

    sums = (
        cells.select("*", of_repeaters("month_start").alias("by_month"), of_repeaters("purchase_year").alias("by_year"), of_repeaters().alias("by_life"))
        .where("n_lines > 0")
        .groupBy("month_start", *FILTERS)
        .agg(*[F.sum(c).alias(c) for c in ("revenue", "by_month", "by_year", "by_life")])
    )

    choices = [chosen for n in range(len(FILTERS) + 1) for chosen in combinations(FILTERS, n)]
    choice = F.explode(F.array(*(
        F.struct(
            F.lit(",".join(chosen)).alias("filters"),
            *((F.col(c) if c in chosen else F.lit(None)).cast(sums.schema[c].dataType).alias(c) for c in FILTERS),
            F.col("by_year" if "purchase_year" in chosen else "by_life").alias("repeat_revenue"),
        )
        for chosen in choices
    )))
    chosen = sums.select("month_start", F.col("category").alias("sold"), "revenue", "by_month", choice.alias("choice"))
    chosen = chosen.select("month_start", "sold", "revenue", "by_month", "choice.*")
    keys = ["filters", *FILTERS]
    months = chosen.groupBy(*keys, "month_start").agg(safe_fraction(F.sum("by_month"), F.sum("revenue")).alias("share"))
    categories = chosen.groupBy(*keys, "sold").agg(F.sum("repeat_revenue").alias("repeat_revenue"))
    return months.unionByName(categories, allowMissingColumns=True).groupBy(*keys).agg(
        top_category_label(category="sold").alias("label"), F.avg("share").alias("avg_monthly_repeat_share")
    )
