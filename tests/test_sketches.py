"""Approximate distinct counts stay within 5% of the exact counts, group by group."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators.grains import PERSON, order_people
from orderlens.sources.model import load_model

from .conftest import data_dir


def _close(approx: dict, exact: dict) -> None:
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, (key, approx[key], n)


def test_customers_by_state(spark):
    folder = data_dir("sf0.1")
    m = load_model(spark, folder)
    exact = {
        r[0]: r[1]
        for r in m.customers.groupBy("customer_state").agg(F.count_distinct(PERSON)).collect()
    }
    approx = {r[0]: r[1] for r in jobs.approx_customers_by_state(spark, folder).collect()}
    _close(approx, exact)


def test_monthly_buyers(spark):
    folder = data_dir("odd")
    m = load_model(spark, folder)
    exact = {
        r[0]: r[1]
        for r in order_people(m)
        .where(F.col(PERSON).isNotNull())
        .groupBy("month_start")
        .agg(F.count_distinct(PERSON))
        .collect()
    }
    approx = {r[0]: r[1] for r in jobs.approx_monthly_buyers(spark, folder).collect()}
    _close(approx, exact)
