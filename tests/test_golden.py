"""Hand-worked results on the small golden model."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderlens.plans import cohorts, concentration, growth, measures, quality, reconcile, retention, revenue, sliced
from orderlens.sources.model import Model, load_model
from orderlens.sources.schemas import SCHEMAS

from .conftest import data_dir
from .golden import golden_model


@pytest.fixture(scope="module")
def m(spark):
    return golden_model(spark)


def one(df):
    return tuple(df.first())


def rows(df, order_by):
    return [tuple(r) for r in df.orderBy(*order_by).collect()]


def test_quality(m):
    assert one(quality.lifecycle_violations(m)) == (1, 1, 1)
    assert one(quality.anomaly_summary(m)) == (8, 2, D("25.00"))
    assert [r.order_id for r in quality.unpaid_orders(m).collect()] == ["o5"]
    assert one(quality.invalid_review_scores(m)) == (1,)
    assert one(quality.reviews_before_delivery(m)) == (2,)
    assert one(quality.early_review_lead_hours(m)) == (D("58.00"),)
    assert one(quality.reviews_before_carrier(m)) == (1,)
    assert one(quality.delivered_without_review(m)) == (3,)
    assert one(quality.delivered_orders(m)) == (6,)


def test_reconciliation(m):
    assert one(reconcile.order_expected_revenue(m, "o5")) == (D("50.00"),)
    assert one(reconcile.order_expected_revenue(m, "nope")) == (None,)
    assert one(reconcile.fanout_mismatch_count(m)) == (4,)
    assert one(reconcile.mismatch_gap(m)) == (2, D("10.01"))
    assert one(reconcile.mismatch_count(m)) == (2,)
    assert one(reconcile.mismatch_over_tolerance(m)) == (1,)


def test_revenue(m):
    assert one(revenue.revenue_summary(m)) == (D("850.00"), 7, D("121.43"))
    growth = rows(revenue.monthly_growth(m), ["purchase_month"])
    assert [r[1] for r in growth] == [D("300.00"), D("300.00"), D("233.33"), D("183.33")]
    assert [r[3] for r in growth] == [None, D("0.00"), D("-66.67"), D("50.00")]


def test_retention(m):
    assert one(retention.repeat_rate(m)) == (5, 2, D("40.00"))
    assert one(retention.repeat_revenue_share(m)) == (D("850.00"), D("400.00"), D("47.06"))
    assert one(retention.spend_by_segment(m)) == (D("112.50"), D("400.00"))
    assert one(retention.repeat_target_uplift(m)) == (5, 1, D("20.00"), D("400.00"), D("0.25"), D("-300.00"))


def test_cohorts(m):
    cells = rows(cohorts.cohort_retention(m), ["cohort_month", "month_number"])
    assert cells == [
        (dt.date(2017, 11, 1), 0, 1),
        (dt.date(2017, 11, 1), 3, 1),
        (dt.date(2017, 12, 1), 0, 2),
        (dt.date(2017, 12, 1), 2, 1),
        (dt.date(2018, 3, 1), 0, 2),
    ]


def test_concentration(m):
    assert one(concentration.customer_pareto(m)) == (5, 1, D("20.00"))
    assert one(concentration.category_pareto(m)) == (2, 1, D("50.00"))
    assert rows(measures.category_repeat_rate(m), ["category"]) == [
        ("garden_tools", 3, 2, D("66.67")),
        ("home_goods", 2, 2, D("100.00")),
    ]


def test_measures(m):
    totals = one(measures.lifetime_totals(m))
    assert totals == (D("859.99"), D("600.00"), 6, 2)
    by_month = rows(measures.repeat_revenue(m), ["month_start"])
    assert [r[1] for r in by_month] == [D("300.00"), None, None, None]
    lifetime = rows(measures.repeat_revenue_lifetime_by_month(m), ["month_start"])
    assert [r[1] for r in lifetime] == [D("300.00"), D("150.00"), D("150.00"), None]
    assert one(measures.avg_monthly_repeat_share(m)) == (1.0,)
    assert one(measures.top_repeat_category_label(m)) == ("Top Repeat Revenue Category: home goods ($310)",)


def test_sliced_by_state(m):
    got = rows(
        sliced.sliced_measures(m, ["total_customers", "repeat_customers", "repeat_revenue"], by=["customer_state"]),
        ["customer_state"],
    )
    assert got == [("AC", 1, None, None), ("MG", 2, None, None), ("RJ", 2, None, D("150.00")), ("SP", 3, 1, D("450.00"))]


def test_sliced_unsliced_matches_lifetime(m):
    got = one(sliced.sliced_measures(m, ["total_customers", "repeat_customers", "total_item_revenue", "repeat_revenue", "one_time_revenue"], by=[]))
    assert got == (6, 2, D("859.99"), D("600.00"), D("259.99"))


def test_sliced_month_filter(m):
    got = one(
        sliced.sliced_measures(
            m, ["repeat_revenue", "total_orders"], by=[], where={"order": F.col("month_start") == F.lit(dt.date(2017, 11, 1))}
        )
    )
    assert got == (D("300.00"), 2)


def test_repeat_gaps(m):
    got = [(r.customer_unique_id, r.gap_days) for r in retention.repeat_gap_days(m).collect()]
    assert got == [("u1", 15), ("u2", 66)]
    assert rows(retention.repeat_gap_curve(m), ["gap_days"]) == [(15, 1, 1, D("50.00")), (66, 1, 2, D("100.00"))]


def test_repeat_gaps_ties_and_missing_times(spark):
    # Made-up people: t1 places two orders at the same minute, t2 has a third order with no
    # purchase time, t3 has one timed order and one untimed, t4's second order crosses
    # midnight, and an order naming no known customer belongs to nobody.
    def ts(text):
        return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M")

    customers = [("k1", "t1"), ("k2", "t1"), ("k3", "t2"), ("k4", "t3"), ("k5", "t4")]
    orders = [
        ("a1", "k1", "2018-01-01 10:00"),
        ("a2", "k2", "2018-01-01 10:00"),
        ("a3", "k1", "2018-01-03 10:00"),
        ("b1", "k3", "2018-01-05 08:00"),
        ("b2", "k3", None),
        ("b3", "k3", "2018-01-09 07:00"),
        ("c1", "k4", "2018-02-01 00:00"),
        ("c2", "k4", None),
        ("d1", "k5", "2018-03-01 23:50"),
        ("d2", "k5", "2018-03-02 00:10"),
        ("x1", "nobody", "2018-01-01 00:00"),
        ("x2", "nobody", "2018-01-02 00:00"),
    ]
    frames = {
        "customers": [(c, u, None, None, "SP") for c, u in customers],
        "shop_orders": [(o, c, "delivered", ts(p), None, None, None, None) for o, c, p in orders],
        "order_items": [],
        "order_payments": [],
        "order_reviews": [],
        "products": [],
        "category_translation": [],
    }
    small = Model.from_frames(
        {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in frames.items()}
    )
    got = rows(retention.repeat_gap_days(small), ["customer_unique_id"])
    assert got == [
        ("t1", ts("2018-01-01 10:00"), ts("2018-01-01 10:00"), 0),
        ("t2", ts("2018-01-05 08:00"), ts("2018-01-09 07:00"), 4),
        ("t4", ts("2018-03-01 23:50"), ts("2018-03-02 00:10"), 1),
    ]
    curve = rows(retention.repeat_gap_curve(small), ["gap_days"])
    assert curve == [(0, 1, 1, D("33.33")), (1, 1, 2, D("66.67")), (4, 1, 3, D("100.00"))]


def test_no_average_spend_without_repeat_revenue(spark):
    # A made-up person with two orders whose lines cost nothing.
    tables = {
        "customers": [("c1", "u1", 1, "x", "SP")],
        "shop_orders": [("o1", "c1", "delivered", *[None] * 5), ("o2", "c1", "delivered", *[None] * 5)],
        "order_items": [("o1", "p1", D("0.00"), D("0.00"))],
    }
    frames = {name: spark.createDataFrame(tables.get(name, []), schema) for name, schema in SCHEMAS.items()}
    assert one(measures.avg_spend_repeat(Model.from_frames(frames))) == (None,)


def test_sliced_orders_match_orders_per_month(spark):
    model = load_model(spark, data_dir("odd"))
    sliced_orders = rows(sliced.sliced_measures(model, ["total_orders"], by=["month_start"]).where("total_orders is not null"), ["month_start"])
    assert sliced_orders == rows(measures.total_orders(model), ["month_start"])


def test_monthly_revenue_bridge(m):
    # January has no buyers, so February compares with December.
    assert rows(growth.monthly_revenue_bridge(m), ["purchase_month"]) == [
        (dt.date(2017, 11, 1), D(0), D(300), D(0), D(0), D(0), D(0), D(300)),
        (dt.date(2017, 12, 1), D(300), D(300), D(0), D(0), D(0), D(300), D(300)),
        (dt.date(2018, 2, 1), D(300), D(0), D(100), D(0), D(0), D(300), D(100)),
        (dt.date(2018, 3, 1), D(100), D(150), D(0), D(0), D(0), D(100), D(150)),
    ]


def test_cohort_lifetime_value(m):
    assert rows(growth.cohort_lifetime_value(m), ["cohort_month", "month_number"]) == [
        (dt.date(2017, 11, 1), 0, 1, D(300), D(300), D(300)),
        (dt.date(2017, 11, 1), 3, 1, D(100), D(400), D(400)),
        (dt.date(2017, 12, 1), 0, 2, D(300), D(300), D(150)),
        (dt.date(2017, 12, 1), 2, 2, D(0), D(300), D(150)),
        (dt.date(2018, 3, 1), 0, 2, D(150), D(150), D(75)),
    ]


def test_campaign_targets(m):
    # Of the buyers of garden tools, u1 and u2 came back and u4 did not.
    assert rows(growth.campaign_targets(m), ["customer_unique_id"]) == [
        ("u3", "MG", D("0.00"), None, None),
        ("u4", "MG", D("0.00"), "garden_tools", D("66.67")),
        ("u5", "SP", D("33.33"), None, None),
    ]


def test_campaign_targets_with_repeated_and_missing_keys(m):
    """An order without an id and one matched by a repeated customer record count for their person."""
    again = m.customers.where("customer_unique_id = 'u4'")
    last = m.customers.where("customer_unique_id = 'u5'").select("customer_id")
    nameless = m.orders.join(last, "customer_id", "left_semi").withColumn("order_id", F.lit(None).cast("string"))
    odd = replace(m, customers=m.customers.unionByName(again), orders=m.orders.unionByName(nameless))
    assert [r[0] for r in rows(growth.campaign_targets(odd), ["customer_unique_id"])] == ["u3"]
    assert rows(growth.campaign_targets(replace(m, orders=nameless)), ["customer_unique_id"]) == [("u5", "SP", D("0.00"), None, None)]


def test_carried_columns_leave_category_revenue_as_it_is(m):
    """Also with repeated products, an undated copy of each order and orders without a person."""
    undated = m.orders.withColumn("order_purchase_timestamp", F.lit(None).cast("timestamp_ntz"))
    odd = replace(m, products=m.products.unionByName(m.products), orders=m.orders.unionByName(undated), customers=m.customers.where("customer_unique_id != 'u2'"))
    for model in (m, odd):
        plain = rows(measures.category_repeat_revenue(model, ("customer_state",)), ["customer_state", "category"])
        carried = rows(measures.category_repeat_revenue(model, ("customer_state",), carried=("month_start",)), ["customer_state", "category"])
        assert plain and carried == plain
