"""Dashboard measures on the line-revenue basis, each under its own filter rules.

Line revenue is price plus freight with a missing part counted as zero. Each quantity sees
a different set of slices, mirroring how a report model filters its tables:

* people are counted from customer records, so only customer attributes (state) apply;
* orders counted per person see customer and order attributes;
* when revenue is split into repeat and one-time, a person is classified by their orders
  within the order-side slice (for example the purchase month) across all their records;
* lines see every slice.

Every quantity is aggregated at its own grain and the small results are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import RESULT_MONEY, line_revenue, month_start, round_ratio, safe_fraction
from orderlens.operators.grains import (
    PERSON,
    category_lines,
    order_people,
    person_cells,
    person_revenue,
)
from orderlens.operators.skew import lookup_join
from orderlens.sources.model import Model

STATE = "customer_state"
MONTH = "month_start"


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    renamed = right.withColumnRenamed(key, "_right_key")
    return left.join(renamed, F.col(key).eqNullSafe(F.col("_right_key")), how).drop("_right_key")


# --------------------------------------------------------------------------- by state


def state_people(m: Model) -> DataFrame:
    """Per customer state: people with a record there, and those with several orders there.

    A person with records in two states counts in both; orders count under the state of
    the record they were placed with. ``repeat_customers`` is null when there are none.
    """
    per_person = (
        m.customers.select("customer_id", PERSON, STATE)
        .join(m.orders.select("order_id", "customer_id"), "customer_id", "left")
        .groupBy(STATE, PERSON)
        .agg(F.count("order_id").alias("n_orders"))
    )
    stats = per_person.groupBy(STATE).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("n_orders") > 1).alias("repeat"),
    )
    return stats.select(
        STATE,
        "total_customers",
        F.when(F.col("repeat") > 0, F.col("repeat")).alias("repeat_customers"),
    )


def total_customers(m: Model) -> DataFrame:
    """Distinct people per customer state, people who never ordered included."""
    return state_people(m).select(STATE, "total_customers")


def repeat_customers(m: Model) -> DataFrame:
    """People with more than one order under their records in each state."""
    return state_people(m).select(STATE, "repeat_customers")


def one_time_customers(m: Model) -> DataFrame:
    """People minus repeat people per state; people without orders count as one-time."""
    return state_people(m).select(
        STATE,
        (F.col("total_customers") - F.coalesce("repeat_customers", F.lit(0))).alias("one_time_customers"),
    )


def repeat_rate_ratio(m: Model) -> DataFrame:
    """Per state, the unrounded fraction of people who are repeat people; null when none are."""
    return state_people(m).select(
        STATE, safe_fraction("repeat_customers", "total_customers").alias("repeat_rate")
    )


def _repeat_sum() -> F.Column:
    """Revenue of people with more than one order, over rows of ``person_revenue``."""
    return F.sum(F.when(F.col("n_orders") > 1, F.col("revenue")))


def state_kpis(m: Model) -> DataFrame:
    """People, repeat people, line revenue and lifetime-repeat line revenue per state."""
    lines = m.items.select("order_id", line_revenue().alias("line_revenue"))
    cells = person_cells(order_people(m), lines, (STATE,)).where(F.col(PERSON).isNotNull())
    cells = cells.withColumn("lifetime", F.sum("n_orders").over(Window.partitionBy(PERSON)))
    # People without an order count too, so each state's people are stacked below their orders.
    people = m.customers.where(F.col(PERSON).isNotNull()).select(STATE, PERSON).distinct().select(STATE, F.lit(1).alias("person"))
    repeaters = F.count_if(F.col("n_orders") > 1)
    return cells.select(STATE, "revenue", "n_orders", "lifetime").unionByName(people, allowMissingColumns=True).groupBy(STATE).agg(
        F.sum("person").alias("total_customers"),
        F.nullif(repeaters, F.lit(0)).alias("repeat_customers"),
        F.sum("revenue").cast(RESULT_MONEY).alias("total_revenue"),
        F.sum(F.when(F.col("lifetime") > 1, F.col("revenue"))).cast(RESULT_MONEY).alias("repeat_revenue"),
    )


# --------------------------------------------------------------------------- by month


def month_line_stats(m: Model, scope: str = "month") -> DataFrame:
    """Per month occurring among orders: line revenue, repeat-person and one-order-person revenue.

    ``scope='month'`` classifies a person by their orders within the month;
    ``scope='lifetime'`` by all their orders. Lines whose order is missing have no month
    and are left out. Each sum is null when nothing qualifies.
    """
    if scope not in ("lifetime", "month"):
        raise ValueError(f"unknown repeat scope {scope!r}")
    people = person_revenue(m, (MONTH,), (MONTH,) if scope == "month" else ())
    return people.groupBy(MONTH).agg(
        F.sum("revenue").alias("total"),
        _repeat_sum().alias("repeat"),
        F.sum(F.when(F.col("n_orders") == 1, F.col("revenue"))).alias("single"),
    )


def total_item_revenue(m: Model) -> DataFrame:
    """Line revenue per purchase month; lines of missing or undated orders form the null month."""
    months = m.orders.select("order_id", month_start("order_purchase_timestamp").alias(MONTH))
    lines = m.items.select("order_id", line_revenue().alias("line_revenue"))
    return (
        lookup_join(lines, months, "order_id", "left")
        .groupBy(MONTH)
        .agg(F.sum("line_revenue").cast(RESULT_MONEY).alias("total_revenue"))
    )


def total_orders(m: Model) -> DataFrame:
    """Distinct orders per purchase month, the null month included."""
    return (
        m.orders.groupBy(month_start("order_purchase_timestamp").alias(MONTH))
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )


def repeat_revenue(m: Model) -> DataFrame:
    """Per month, line revenue of people with more than one order within that month."""
    return month_line_stats(m, "month").select(
        MONTH, F.col("repeat").cast(RESULT_MONEY).alias("repeat_revenue")
    )


def one_time_revenue(m: Model) -> DataFrame:
    """Per month, line revenue minus repeat revenue, blanks counted as zero.

    Lines whose order is missing belong to the null month.
    """
    strays = m.items.join(m.orders.select("order_id"), "order_id", "left_anti").select(line_revenue().alias("total"))
    strays = strays.groupBy(F.lit(None).cast("date").alias(MONTH)).agg(F.sum("total").alias("total"))
    s = month_line_stats(m, "month").select(MONTH, "total", "repeat").unionByName(strays, allowMissingColumns=True)
    s = s.groupBy(MONTH).agg(F.sum("total").alias("total"), F.sum("repeat").alias("repeat"))
    diff = F.coalesce("total", F.lit(0)) - F.coalesce("repeat", F.lit(0))
    value = F.when(F.col("total").isNotNull() | F.col("repeat").isNotNull(), diff)
    return s.select(MONTH, value.cast(RESULT_MONEY).alias("one_time_revenue"))


def _share() -> F.Column:
    return F.when(F.col("repeat").isNotNull(), safe_fraction("repeat", "total"))


def repeat_revenue_ratio(m: Model) -> DataFrame:
    """Per month, the unrounded fraction of line revenue from within-month repeat people."""
    return month_line_stats(m, "month").select(MONTH, _share().alias("repeat_revenue_share"))


def new_customer_revenue(m: Model) -> DataFrame:
    """Per month, line revenue of people with exactly one order that month."""
    return month_line_stats(m, "month").select(
        MONTH, F.col("single").cast(RESULT_MONEY).alias("new_customer_revenue")
    )


def avg_monthly_repeat_share(m: Model) -> DataFrame:
    """Unweighted mean of the monthly repeat shares, skipping blank months."""
    return month_line_stats(m, "month").agg(F.avg(_share()).alias("avg_monthly_repeat_share"))


def repeat_revenue_lifetime_by_month(m: Model) -> DataFrame:
    """Per month, line revenue from people with more than one order over all time."""
    return month_line_stats(m, "lifetime").select(
        MONTH, F.col("repeat").cast(RESULT_MONEY).alias("repeat_revenue")
    )


def repeat_revenue_by_state_month(m: Model) -> DataFrame:
    """Line revenue and within-month repeat revenue per customer state and purchase month.

    Repeat status counts a person's orders of the month across all their records,
    whatever the state of each record.
    """
    people = person_revenue(m, (STATE, MONTH), (MONTH,)).where(
        F.col(PERSON).isNotNull() & (F.col("n_lines") > 0)
    )
    return (
        people.groupBy(STATE, MONTH)
        .agg(F.sum("revenue").alias("total"), _repeat_sum().alias("repeat"))
        .select(
            STATE,
            MONTH,
            F.col("total").cast(RESULT_MONEY).alias("total_revenue"),
            F.col("repeat").cast(RESULT_MONEY).alias("repeat_revenue"),
            _share().alias("repeat_revenue_share"),
        )
    )


# --------------------------------------------------------------------------- unsliced


def lifetime_totals(m: Model) -> DataFrame:
    """One row: people, repeat people, line revenue and lifetime-repeat line revenue.

    Lines, people with orders and customers are stacked into one frame and summed by one aggregate.
    """
    none = {name: F.lit(None).cast(kind).alias(name) for name, kind in (("t", RESULT_MONEY), ("r", RESULT_MONEY), ("people", "long"), ("repeaters", "long"))}
    lines = m.items.select(*(none | {"t": line_revenue().cast(RESULT_MONEY).alias("t")}).values())
    repeat = person_revenue(m).where(F.col("n_orders") > 1)
    repeat = repeat.select(*(none | {"r": F.col("revenue").cast(RESULT_MONEY).alias("r"), "repeaters": F.lit(1).cast("long").alias("repeaters")}).values())
    people = m.customers.where(F.col(PERSON).isNotNull()).select(PERSON).distinct()
    people = people.select(*(none | {"people": F.lit(1).cast("long").alias("people")}).values())
    return lines.unionByName(repeat).unionByName(people).agg(
        F.sum("t").alias("total"),
        F.sum("r").alias("repeat"),
        F.coalesce(F.sum("people"), F.lit(0)).alias("people"),
        F.coalesce(F.sum("repeaters"), F.lit(0)).alias("repeaters"),
    )


def _one_time_revenue_col() -> F.Column:
    return F.coalesce("total", F.lit(0)) - F.coalesce("repeat", F.lit(0))


def avg_spend_repeat(m: Model) -> DataFrame:
    """Lifetime-repeat line revenue per repeat person; null when either is zero."""
    return lifetime_totals(m).select(
        F.when(F.col("repeat") != 0, safe_fraction("repeat", "repeaters")).alias("avg_spend_repeat")
    )


def avg_spend_one_time(m: Model) -> DataFrame:
    """Line revenue not from repeat people per person who is not a repeat person."""
    return lifetime_totals(m).select(
        safe_fraction(_one_time_revenue_col(), F.col("people") - F.col("repeaters")).alias(
            "avg_spend_one_time"
        )
    )


def _period_filter(period: tuple | None) -> dict | None:
    if period is None:
        return None
    first, last = period
    return {"order": F.col(MONTH).between(F.lit(first), F.lit(last))}


def sustainability_kpis(m: Model, period: tuple | None = None) -> DataFrame:
    """Headline revenue-sustainability figures in one row, unrounded.

    ``period`` is an optional (first month, last month) range of purchase months; orders
    outside it are filtered out, and repeat status is then judged within the period.
    """
    if period is not None:
        from orderlens.plans.sliced import sliced_measures

        s = sliced_measures(
            m,
            ["total_item_revenue", "total_customers", "repeat_customers", "repeat_revenue_ratio", "avg_spend_repeat", "avg_spend_one_time"],
            by=[],
            where=_period_filter(period),
        )
        return s.select(
            F.col("total_item_revenue").alias("total_revenue"),
            safe_fraction(F.coalesce("repeat_customers", F.lit(0)), "total_customers").alias("repeat_rate"),
            F.col("repeat_revenue_ratio").alias("repeat_revenue_share"),
            "avg_spend_repeat",
            "avg_spend_one_time",
        )
    return lifetime_totals(m).select(
        F.col("total").cast(RESULT_MONEY).alias("total_revenue"),
        safe_fraction("repeaters", "people").alias("repeat_rate"),
        safe_fraction("repeat", "total").alias("repeat_revenue_share"),
        safe_fraction("repeat", "repeaters").alias("avg_spend_repeat"),
        F.when(
            F.col("total").isNotNull(),
            safe_fraction(_one_time_revenue_col(), F.col("people") - F.col("repeaters")),
        ).alias("avg_spend_one_time"),
    )


def retention_kpis(m: Model, period: tuple | None = None) -> DataFrame:
    """Headline retention figures in one row, unrounded; ``period`` as in ``sustainability_kpis``."""
    if period is not None:
        from orderlens.plans.sliced import sliced_measures

        s = sliced_measures(
            m,
            ["total_customers", "repeat_customers", "repeat_revenue", "avg_spend_repeat"],
            by=[],
            where=_period_filter(period),
        )
        repeaters = F.coalesce("repeat_customers", F.lit(0))
        return s.select(
            repeaters.alias("repeat_customers"),
            "repeat_revenue",
            safe_fraction(repeaters, "total_customers").alias("repeat_rate"),
            "avg_spend_repeat",
        )
    return lifetime_totals(m).select(
        F.col("repeaters").cast("long").alias("repeat_customers"),
        F.col("repeat").cast(RESULT_MONEY).alias("repeat_revenue"),
        safe_fraction("repeaters", "people").alias("repeat_rate"),
        safe_fraction("repeat", "repeaters").alias("avg_spend_repeat"),
    )


# --------------------------------------------------------------------------- by category


def category_kpis(m: Model) -> DataFrame:
    """Per English category (unmatched lines in the null category): revenue, repeat revenue, orders."""
    people = person_revenue(m, ("category",), lines=category_lines(m), how="full").where("n_lines > 0")
    # Lines without any order id count as lines, but not as an order.
    return people.groupBy("category").agg(
        F.sum("revenue").cast(RESULT_MONEY).alias("total_revenue"),
        _repeat_sum().cast(RESULT_MONEY).alias("repeat_revenue"),
        F.sum("n_line_orders").cast("long").alias("orders"),
    )


def category_repeat_revenue(m: Model, by: tuple[str, ...] = (), carried: tuple[str, ...] = ()) -> DataFrame:
    """Per named category (and ``by`` values), line revenue from lifetime repeat people (categories with any).

    ``carried`` names more columns of orders, which leave the result as it is. With the columns that
    another part of the same query needs, Spark joins and shuffles orders once for both.
    """
    people = person_revenue(m, (*by, *carried, "category"), lines=category_lines(m))
    people = people.where(F.col(PERSON).isNotNull() & F.col("category").isNotNull())
    return people.groupBy(*by, "category").agg(_repeat_sum().alias("repeat_revenue")).where("repeat_revenue is not null")


def top_repeat_categories(m: Model, k: int = 10) -> DataFrame:
    """The ``k`` named categories with the most repeat-person line revenue; ties by name."""
    return (
        category_repeat_revenue(m)
        .orderBy(F.col("repeat_revenue").desc(), F.col("category").asc())
        .limit(k)
        .select("category", F.col("repeat_revenue").cast(RESULT_MONEY).alias("repeat_revenue"))
    )


LABEL_PREFIX = "Top Repeat Revenue Category: "


def top_category_label(revenue: str = "repeat_revenue", category: str = "category") -> F.Column:
    """Aggregate naming the category with the most revenue, and that revenue; null if none has any.

    The greatest revenue wins, then the greatest name. The amount is rounded half away
    from zero before formatting, because number formatting alone rounds half to even.
    """
    named = F.col(revenue).isNotNull() & F.col(category).isNotNull()
    best = F.max(F.when(named, F.struct(F.col(revenue).alias("revenue"), F.col(category).alias("category"))))
    amount = F.format_number(F.round(best["revenue"], 0), 0)
    return F.concat(F.lit(LABEL_PREFIX), F.translate(best["category"], "_", " "), F.lit(" ($"), amount, F.lit(")"))


def _top_category_labels(m: Model, by: tuple[str, ...] = (), carried: tuple[str, ...] = ()) -> DataFrame:
    """The insight ``label`` for each combination of ``by`` values; ``carried`` as in ``category_repeat_revenue``."""
    return category_repeat_revenue(m, by, carried).groupBy(*by).agg(top_category_label().alias("label"))


def top_repeat_category_label(m: Model) -> DataFrame:
    """A one-line insight naming the top repeat-revenue category and its whole-unit amount."""
    return _top_category_labels(m)


def insights_by_state(m: Model) -> DataFrame:
    """The top-category insight and the mean monthly repeat share, as filtered to each customer state.

    People are classified by all their orders, in whatever state; only the lines are filtered.
    """
    shares = repeat_revenue_by_state_month(m).groupBy(STATE).agg(
        F.avg("repeat_revenue_share").alias("avg_monthly_repeat_share")
    )
    states = _null_safe_join(m.customers.select(STATE).distinct(), shares, STATE)
    # The shares need the month of each order, so the labels carry it too.
    return _null_safe_join(states, _top_category_labels(m, (STATE,), carried=(MONTH,)), STATE)


def category_buyers(m: Model) -> DataFrame:
    """Each person and category they bought, with the person's ``n_orders`` in any category.

    Lines reach an English category through inner lookups, so unmatched lines drop out; a
    null English name is one category.
    """
    # Only people are counted here, so prices are neither read nor summed.
    lines = category_lines(m, how="inner").withColumn("line_revenue", F.lit(0))
    buyers = person_revenue(m, ("category",), lines=lines)
    return buyers.where(F.col(PERSON).isNotNull() & (F.col("n_lines") > 0)).select(PERSON, "category", "n_orders")


def category_repeat_rate(m: Model) -> DataFrame:
    """Per category of ``category_buyers``, the share of its buyers with more than one order."""
    return (
        category_buyers(m)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.count_if(F.col("n_orders") > 1).alias("repeat_customers"),
        )
        .withColumn(
            "repeat_customer_percent",
            round_ratio("repeat_customers", "total_customers", times=100),
        )
        .orderBy(F.col("repeat_customer_percent").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


# --------------------------------------------------------------------------- dashboard series


def revenue_trend(m: Model) -> DataFrame:
    """Line revenue per dated purchase month for the trend chart, ascending."""
    months = m.orders.select("order_id", month_start("order_purchase_timestamp").alias(MONTH)).where(
        F.col(MONTH).isNotNull()
    )
    return (
        m.items.select("order_id", line_revenue().alias("line_revenue"))
        .join(months, "order_id", "inner")
        .groupBy(MONTH)
        .agg(F.sum("line_revenue").cast(RESULT_MONEY).alias("revenue"))
        .orderBy(MONTH)
    )


def monthly_repeat_share(m: Model) -> DataFrame:
    """Monthly repeat-revenue share next to its mean over the dated months."""
    s = month_line_stats(m, "month").where(F.col(MONTH).isNotNull())
    # One row per calendar month, so the window over all months is small.
    return s.select(MONTH, _share().alias("share")).withColumn(
        "average_share", F.avg("share").over(Window.partitionBy())
    ).orderBy(MONTH)


def new_vs_repeat_trend(m: Model) -> DataFrame:
    """Per dated month: one-order and within-month repeat line revenue, and the repeat share."""
    s = month_line_stats(m, "month").where(F.col(MONTH).isNotNull())
    return s.select(
        MONTH,
        F.col("single").cast(RESULT_MONEY).alias("new_revenue"),
        F.col("repeat").cast(RESULT_MONEY).alias("repeat_revenue"),
        _share().alias("share"),
    ).orderBy(MONTH)


def repeat_rate_by_state(m: Model) -> DataFrame:
    """Per state, the fraction of its people with several orders there; null when none."""
    return repeat_rate_ratio(m)
