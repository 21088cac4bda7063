"""What to expect and whom to address: revenue without new customers, next purchases, likely returners.

Also how far faulty orders distort the headline figures that such decisions rest on.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import RESULT_MONEY, line_revenue, r2, round_ratio, safe_fraction
from orderlens.operators.cohorts import months_between_starts
from orderlens.operators.grains import PERSON, category_lines, item_order_totals, lines_with_categories, order_people, payment_order_totals
from orderlens.plans.quality import anomaly_flag
from orderlens.sources.model import Model
from orderlens.sources.storage import stored

RETURN_DAYS = 180


def _dated_orders(m: Model) -> DataFrame:
    """Orders that have a person and a purchase time."""
    return order_people(m).where(F.col(PERSON).isNotNull() & F.col("order_purchase_timestamp").isNotNull())


def revenue_without_acquisition(m: Model, months: int = 12) -> DataFrame:
    """Payment revenue of the coming months if only the people known so far kept buying.

    A cohort is expected to pay per person what older cohorts did at its age; at an age that none
    has reached, nothing. People are first reduced to sums per cohort and month, whose number the
    calendar bounds.
    """
    people = (
        _dated_orders(m).join(payment_order_totals(m.payments), "order_id", "left")
        .groupBy(PERSON, "month_start").agg(F.sum("total_payment_value").alias("revenue"))
        .withColumn("cohort", F.min("month_start").over(Window.partitionBy(PERSON)))
    )
    # Everyone is active in their cohort's own month, so people are counted there.
    newcomers = F.count_if(F.col("cohort") == F.col("month_start"))
    cells = people.groupBy("cohort", "month_start").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(RESULT_MONEY).alias("revenue"), newcomers.alias("people"))
    last = cells.agg(F.max("month_start").alias("last"))

    def later(month: str, n: F.Column) -> F.Column:
        return F.add_months(month, n)

    cohorts = cells.where("people > 0").select("cohort", "people").crossJoin(F.broadcast(last))
    ages = cohorts.select("cohort", "people", F.explode(F.sequence(F.lit(0), months_between_starts(F.col("last"), F.col("cohort")))).alias("age"))
    paid = cells.select("cohort", months_between_starts(F.col("month_start"), F.col("cohort")).alias("age"), "revenue")
    value = ages.join(paid, ["cohort", "age"], "left").groupBy("age").agg(safe_fraction(F.sum("revenue"), F.sum("people")).alias("value"))

    ahead = cohorts.select("cohort", "people", F.explode(F.transform(F.sequence(F.lit(1), F.lit(months)), lambda n: later("last", n))).alias("purchase_month"))
    ahead = ahead.withColumn("age", months_between_starts(F.col("purchase_month"), F.col("cohort"))).join(value, "age", "left")
    expected = ahead.groupBy("purchase_month").agg(F.sum(F.col("people") * F.coalesce("value", F.lit(0.0))).alias("expected_revenue"))
    earlier = cells.groupBy(later("month_start", F.lit(12)).alias("purchase_month")).agg(F.sum("revenue").alias("earlier"))
    earlier_revenue = F.coalesce("earlier", F.lit(0)).cast(RESULT_MONEY)
    return expected.join(earlier, "purchase_month", "left").select(
        "purchase_month", "expected_revenue", earlier_revenue.alias("revenue_year_earlier"),
        (100 * safe_fraction("expected_revenue", earlier_revenue)).alias("sustained_percent"),
    )


def next_purchase_categories(m: Model) -> DataFrame:
    """Which categories people buy in their second order, by category of their first.

    Only people with a named category in both orders count. ``lift`` compares a pair with how often
    all of them buy the second category.
    """
    in_order = F.row_number().over(Window.partitionBy(PERSON).orderBy("order_purchase_timestamp", "order_id"))
    two = _dated_orders(m).select("order_id", PERSON, in_order.alias("n")).where("n <= 2")
    bought = two.join(category_lines(m).where("category is not null").select("order_id", "category"), "order_id")
    own = [F.collect_set(F.when(F.col("n") == n, F.col("category"))).alias(name) for n, name in ((1, "first"), (2, "next"))]
    people = bought.groupBy(PERSON).agg(*own).where("size(first) > 0 and size(next) > 0")
    # A null stands for any category, so one aggregation counts pairs, their two sides and all people.
    any_one = F.array(F.lit(None).cast("string"))
    pairs = people.select(F.explode(F.concat("first", any_one)).alias("first_category"), "next")
    pairs = pairs.select("first_category", F.explode(F.concat("next", any_one)).alias("next_category"))
    counts = pairs.groupBy("first_category", "next_category").agg(F.count(F.lit(1)).alias("customers"))

    # The windows run over pairs of category names.
    def side(condition: str, *keys: str) -> F.Column:
        return F.max(F.when(F.expr(condition), F.col("customers"))).over(Window.partitionBy(*keys))

    counts = counts.select(
        "*", side("next_category is null", "first_category").alias("of_first"), side("first_category is null", "next_category").alias("of_next"),
        side("first_category is null and next_category is null").alias("everyone"),
    )
    percent = 100 * F.col("customers") / F.col("of_first")
    return counts.where("first_category is not null and next_category is not null").select(
        "first_category", "next_category", "customers", percent.alias("next_percent"), (percent / (100 * F.col("of_next") / F.col("everyone"))).alias("lift")
    )


def headline_distortion(m: Model) -> DataFrame:
    """The headline figures over all orders, and without those that have impossible times or unbalanced payments.

    One pass keeps four versions of each person's orders and payments side by side.
    """
    orders = m.orders.select("order_id", "customer_id", anomaly_flag().alias("anomaly"), F.lit(True).alias("ordered"))
    orders = orders.join(m.customers.select("customer_id", PERSON), "customer_id", "left").drop("customer_id")
    paid = payment_order_totals(m.payments).withColumn("paid", F.lit(True))
    paid = paid.join(item_order_totals(m.items), "order_id", "left")
    unbalanced = F.round("total_order_value", 2) != F.round("total_payment_value", 2)
    rows = orders.join(paid.withColumn("mismatch", unbalanced), "order_id", "full")

    anomaly, mismatch = (F.coalesce(c, F.lit(False)) for c in ("anomaly", "mismatch"))
    versions = {"all_orders": F.lit(True), "without_anomalies": ~anomaly, "without_mismatches": ~mismatch, "without_either": ~anomaly & ~mismatch}
    people = rows.groupBy(PERSON).agg(*[
        column.alias(f"{name}_{what}") for name, kept in versions.items() for what, column in (
            ("orders", F.count_if(kept & F.col("ordered"))),
            ("paid", F.count_if(kept & F.col("ordered") & F.col("paid"))),
            ("revenue", F.sum(F.when(kept, F.col("total_payment_value")))),
        )
    ])

    def figures(name: str) -> dict[str, F.Column]:
        n, paid, revenue = F.col(f"{name}_orders"), F.col(f"{name}_paid"), F.col(f"{name}_revenue")
        known = F.col(PERSON).isNotNull()
        one, many = F.when(known & (paid == 1), revenue), F.when(known & (paid > 1), revenue)
        of_many = F.sum(F.when(known & (paid > 0), F.when(paid > 1, revenue).otherwise(F.lit(0))))
        return {
            "total_revenue": r2(F.sum(revenue)),
            "total_orders": F.coalesce(F.sum(n), F.lit(0)),
            "repeat_rate_percent": round_ratio(F.count_if(known & (n > 1)), F.count_if(known & (n > 0)), times=100),
            "repeat_revenue_percent": round_ratio(of_many, F.sum(F.when(known & (paid > 0), revenue)), num_scale=2, den_scale=2, times=100),
            "avg_spend_onetime": round_ratio(F.sum(one), F.count(one), num_scale=2),
            "avg_spend_repeat_customer": round_ratio(F.sum(many), F.count(many), num_scale=2),
        }

    columns = {name: figures(name) for name in versions}
    totals = people.agg(*[column.cast(RESULT_MONEY).alias(f"{name}_{metric}") for name, found in columns.items() for metric, column in found.items()])
    return totals.select(F.inline(F.array(*(
        F.struct(F.lit(metric).alias("metric"), *(F.col(f"{name}_{metric}").alias(name) for name in versions)) for metric in columns["all_orders"]
    ))))


def first_orders(m: Model) -> DataFrame:
    """Each person's first order with what is known of it, and whether another followed within ``RETURN_DAYS``.

    ``returned`` is null while that time isn't over.
    """
    purchased = F.col("order_purchase_timestamp")
    person = Window.partitionBy(PERSON).orderBy("order_purchase_timestamp", "order_id")
    stages = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    orders = m.orders.where(purchased.isNotNull()).join(m.customers.select("customer_id", PERSON, "customer_state"), "customer_id").where(F.col(PERSON).isNotNull())
    latest = orders.agg(F.max("order_purchase_timestamp").alias("latest"))
    firsts = orders.select("*", F.row_number().over(person).alias("n"), F.lead("order_purchase_timestamp").over(person).alias("following")).where("n = 1")
    wait = F.expr(f"interval {RETURN_DAYS} days")
    returned = F.when(F.col("latest") - wait >= purchased, F.coalesce(F.col("following") <= purchased + wait, F.lit(False)))

    lines = lines_with_categories(m, m.items.select("order_id", "product_id", "price", "freight_value", line_revenue().alias("value")))
    lines = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("value").alias("value"), F.sum("freight_value").alias("freight"), F.max("price").alias("dearest"),
        F.min("product_category_name").alias("category"), F.max("product_category_name").alias("other_category"),
    )
    payments = m.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_payments"), F.sum("payment_value").alias("paid"))
    known = firsts.crossJoin(F.broadcast(latest)).join(lines, "order_id", "left").join(payments, "order_id", "left")
    money = [F.signum(c).cast("double") * F.log1p(F.abs(c).cast("double")) for c in ("value", "freight", "dearest", "paid")]
    return known.select(
        PERSON, returned.alias("returned"), "customer_state", "order_status", "category", "other_category",
        *[f(purchased).cast("string").alias(name) for f, name in ((F.month, "month"), (F.dayofweek, "weekday"), (F.hour, "hour"))],
        *[F.col(stage).isNull().cast("string").alias(f"no_{stage}") for stage in stages],
        *[(F.datediff(stage, purchased)).cast("double").alias(f"days_{stage}") for stage in stages],
        *[column.alias(name) for column, name in zip(money, ("value", "freight", "dearest", "paid"), strict=True)],
        F.col("n_lines").cast("double").alias("n_lines"), F.col("n_payments").cast("double").alias("n_payments"),
    )


def return_scores(m: Model) -> DataFrame:
    """How likely each person is to order again within ``RETURN_DAYS`` of their first order.

    A logistic regression learns from all people whose time is over. Without a penalty and with an
    intercept, its mean score equals the share who returned. Scores are null if all
    outcomes known so far are alike.
    """
    people = stored(first_orders(m), "first_orders")
    inputs = [c for c in people.columns if c not in (PERSON, "returned")]
    known = people.where("returned is not null")
    share = known.agg(F.avg(F.col("returned").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return people.select(PERSON, "returned", F.lit(None).cast("double").alias("score"))
    hashed = FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=1024)
    labelled = hashed.transform(known).select("features", F.col("returned").cast("double").alias("label"))
    model = LogisticRegression(maxIter=100, tol=1e-7).fit(labelled)
    likely = vector_to_array("probability")[1]
    # Rounding may take an extreme score to 0 or 1.
    return model.transform(hashed.transform(people)).select(PERSON, "returned", F.greatest(F.least(likely, F.lit(1 - 1e-9)), F.lit(1e-9)).alias("score"))
