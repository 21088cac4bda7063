"""Relations that must hold between analyses on any data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.plans import cohorts, layout, measures, reconcile, revenue, sliced
from orderlens.sources.model import load_model

from .compare import spark_rows
from .conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def m(request, spark):
    return load_model(spark, data_dir(request.param))


def scalar(df):
    return df.first()[0]


def test_monthly_revenue_sums_to_paid_revenue(m):
    monthly = revenue.monthly_revenue(m).agg(F.sum("monthly_revenue")).first()[0]
    per_order = reconcile.order_payment_totals(m).where(F.col("order_id").isNotNull())
    paid = per_order.join(m.orders.select("order_id"), "order_id", "left_semi").agg(
        F.round(F.sum("total_payment_value"), 2)
    )
    # Each month is rounded to cents; the months may differ from the rounded total by at
    # most half a cent per month.
    months = revenue.monthly_revenue(m).count()
    assert abs(monthly - scalar(paid)) <= months * 0.005 + 1e-9


def test_cohort_month_zero_is_cohort_size(m):
    zero = cohorts.cohort_retention(m).where("month_number = 0").select("cohort_month", "active_customers")
    sizes = cohorts.cohort_sizes(m).where(F.col("first_purchase_month").isNotNull())
    assert spark_rows(zero)[1] == spark_rows(sizes)[1]


def test_stored_totals_equal_tolerance_count(spark, m):
    items = layout.save_table(reconcile.order_item_totals(m), "order_item_totals")
    pays = layout.save_table(reconcile.order_payment_totals(m), "order_payment_totals")
    stored = scalar(reconcile.mismatch_from_stored_totals(items, pays))
    assert stored == scalar(reconcile.mismatch_over_tolerance(m))
    assert stored <= scalar(reconcile.mismatch_count(m))


def test_repeat_plus_one_time_is_total(m):
    # Months are compared with the null month as a value of its own.
    key = F.coalesce("month_start", F.lit(dt.date(1900, 1, 1))).alias("k")
    repeat = measures.repeat_revenue(m).select(key, "repeat_revenue")
    one_time = measures.one_time_revenue(m).select(key, "one_time_revenue")
    total_by_month = measures.total_item_revenue(m).select(key, F.col("total_revenue").alias("total"))
    joined = total_by_month.join(repeat, "k", "full_outer").join(one_time, "k", "full_outer")
    bad = joined.where(
        F.coalesce("total", F.lit(0)) != F.coalesce("repeat_revenue", F.lit(0)) + F.coalesce("one_time_revenue", F.lit(0))
    )
    assert bad.count() == 0
    total = scalar(measures.total_item_revenue(m).agg(F.sum("total_revenue")))
    lifetime = measures.lifetime_totals(m).first()
    assert total == lifetime["total"]
    by_month = scalar(measures.repeat_revenue_lifetime_by_month(m).agg(F.sum("repeat_revenue")))
    assert by_month == lifetime["repeat"]


def test_results_do_not_depend_on_partitioning(spark, m):
    before = spark_rows(measures.category_kpis(m))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = spark_rows(measures.category_kpis(m))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_unsliced_measures_agree(m):
    everything = sliced.sliced_measures(m, ["total_item_revenue", "repeat_revenue"], by=[]).first()
    lifetime = measures.lifetime_totals(m).first()
    assert everything["total_item_revenue"] == lifetime["total"]


def test_period_covering_every_dated_order(m):
    whole = (dt.date(1900, 1, 1), dt.date(2999, 12, 1))
    got = measures.sustainability_kpis(m, period=whole).first()
    dated = sliced.sliced_measures(
        m, ["total_item_revenue"], by=[], where={"order": F.col("month_start").isNotNull()}
    ).first()
    assert got["total_revenue"] == dated["total_item_revenue"]
