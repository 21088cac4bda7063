"""Scores, insights and distorted headlines: worked by hand, or held against what they promise."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import insights, outlook, sliced
from orderlens.sources.model import Model, load_model

from .compare import spark_rows
from .conftest import data_dir
from .golden import golden_model


@pytest.fixture(scope="module")
def golden(spark):
    return golden_model(spark)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_scores_are_calibrated_and_tell_people_apart(spark, name):
    rows = jobs.return_scores(spark, data_dir(name)).collect()
    model = load_model(spark, data_dir(name))
    people = model.orders.where("order_purchase_timestamp is not null").join(model.customers, "customer_id").select("customer_unique_id").distinct().count()
    assert len({r.customer_unique_id for r in rows}) == len(rows) == people
    assert all(0 < r.score < 1 for r in rows)
    known = [(r.score, r.returned) for r in rows if r.returned is not None]
    share = sum(back for _, back in known) / len(known)
    assert 0 < len(known) < len(rows) and abs(sum(score for score, _ in known) / len(known) - share) < 0.002
    loss = -sum(math.log(score if back else 1 - score) for score, back in known) / len(known)
    assert loss < -(share * math.log(share) + (1 - share) * math.log(1 - share))


def test_outcomes_by_hand(golden):
    # u1 came back within 15 days; u2 and u3 would have until June, u4 and u5 longer; the data ends in mid-March.
    found = {r.customer_unique_id: r.returned for r in outlook.first_orders(golden).collect()}
    assert found == {"u1": None, "u2": None, "u3": None, "u4": None, "u5": None}
    later = golden.orders.withColumn("order_purchase_timestamp", F.when(F.col("order_id") == "o8", F.expr("timestamp_ntz'2018-06-08 10:00:00'")).otherwise(F.col("order_purchase_timestamp")))
    found = {r.customer_unique_id: r.returned for r in outlook.first_orders(_with_orders(golden, later)).collect()}
    assert found == {"u1": True, "u2": True, "u3": None, "u4": None, "u5": None}


def _with_orders(m: Model, orders) -> Model:
    frames = {"customers": m.customers, "shop_orders": orders, "order_items": m.items, "order_payments": m.payments, "order_reviews": m.reviews, "products": m.products, "category_translation": m.categories}
    return Model.from_frames(frames)


def test_scores_without_different_outcomes(golden):
    assert {r.score for r in outlook.return_scores(golden).collect()} == {None}


def test_next_categories_by_hand(golden):
    # Only u1 and u2 ordered twice. u1: home goods and garden tools, then home goods. u2: garden tools, then home goods.
    _, rows = spark_rows(outlook.next_purchase_categories(golden))
    assert rows == [("garden_tools", "home_goods", 2, 100.0, 1.0), ("home_goods", "home_goods", 1, 100.0, 1.0)]


def test_headlines_by_hand(golden):
    # o2 went out before its approval and o4 arrived before it went out; o7 was paid 120 for lines of 110, o6 a cent too much.
    rows = {r.metric: tuple(float(v) if v is not None else None for v in r[1:]) for r in outlook.headline_distortion(golden).collect()}
    assert rows["total_orders"] == (8, 6, 6, 4)
    assert rows["total_revenue"] == (850, 500, 580, 230)
    assert rows["repeat_rate_percent"] == (40, 20, 66.67, 33.33)


def test_cards_equal_sliced_insights(spark):
    model = load_model(spark, data_dir("odd"))
    cards = insights.insight_cards(model)
    for by in ([], ["purchase_year"], ["customer_state"], ["purchase_year", "category"]):
        measures = ["top_repeat_category_label", "avg_monthly_repeat_share"]
        found = sliced.sliced_measures(model, ["total_item_revenue", *measures], by=by)
        # Slices that occur only among orders or people have no line and no card.
        own = cards.where(F.col("filters") == ",".join(by)).select(*by, F.col("label").alias(measures[0]), measures[1])
        sold = found.where("total_item_revenue is not null").select(*by, *measures)
        assert set(map(str, spark_rows(sold)[1])) <= set(map(str, spark_rows(own)[1]))
        assert own.count() - sold.count() in (0, 1)
