"""Physical-plan properties the analyses rely on at scale."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from orderlens.plans import cohorts, concentration, growth, layout, measures, quality, reconcile, retention, revenue, sliced
from orderlens.sources.model import load_model

from .conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def m(spark):
    return load_model(spark, data_dir("sf0.01"))


BATCH_PLANS = {
    "data_quality_scan": quality.data_quality_scan,
    "reconciliation_report": reconcile.reconciliation_report,
    "monthly_growth": revenue.monthly_growth,
    "repeat_target_uplift": retention.repeat_target_uplift,
    "repeat_gap_curve": retention.repeat_gap_curve,
    "cohort_retention": cohorts.cohort_retention,
    "customer_pareto": concentration.customer_pareto,
    "pareto_customer_list": concentration.pareto_customer_list,
    "category_kpis": measures.category_kpis,
    "state_kpis": measures.state_kpis,
    "sliced_measures": sliced.sliced_measures,
}


@pytest.mark.parametrize("name", sorted(BATCH_PLANS))
def test_no_python_in_batch_plans(m, name):
    text = plan_text(BATCH_PLANS[name](m))
    assert "Python" not in text and "ArrowEval" not in text


def test_person_running_total_is_partitioned(m):
    # Every window over people's values is partitioned by bucket; only the small bucket
    # table may be ordered in one partition.
    text = plan_text(concentration.pareto_customer_list(m))
    windows = re.findall(r"Window \[[^\n]*", text)
    assert any("bucket" in w and "value" in w for w in windows)


def test_second_purchase_needs_no_window_over_people(m):
    # Two aggregations find each person's first and next purchase time, so no window
    # partition has to hold one person's orders.
    assert "Window" not in plan_text(retention.repeat_gap_days(m))


def test_bucketed_reconciliation_needs_no_hash_shuffle(spark, m):
    items, payments = layout.bucketed_order_tables(m)
    text = plan_text(reconcile.mismatch_over_tolerance_of(items, payments))
    assert "hashpartitioning(order_id" not in text


def test_filters_reach_the_scan(m):
    df = quality.delivered_without_review(m)
    assert "EqualTo(order_status,delivered)" in plan_text(df)


def test_scans_read_only_needed_columns(m):
    text = plan_text(reconcile.mismatch_over_tolerance(m))
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(18,2)>" in text
    assert "product_id" not in text


def test_each_bucket_is_one_file(m):
    items, _ = layout.bucketed_order_tables(m)
    assert len(items.inputFiles()) == layout.default_bucket_count(m) == 8


@pytest.mark.parametrize("scope", ["month", "lifetime"])
def test_repeat_revenue_joins_orders_once(m, scope):
    # Customers and lines meet the orders; no order is joined to its person's counts.
    text = plan_text(measures.month_line_stats(m, scope)).split("Initial Plan")[-1]
    assert len(re.findall(r"\w+Join ", text)) == 2


def test_analyses_of_one_run_share_what_they_start_from(m):
    run = replace(m, keeps_shared=True, cache={})
    joined_once = (retention.spend_by_segment, retention.repeat_rate, revenue.monthly_revenue, reconcile.mismatch_gap, quality.early_review_lead_hours)
    for build in joined_once:
        assert "Join" in plan_text(build(m)) and "Join" not in plan_text(build(run))
        assert build(run).collect() == build(m).collect()
    assert build(run).inputFiles() == build(run).inputFiles()


def test_campaign_targets_shuffle_lines_once(m):
    # The rates of categories and what people bought come from the same shuffled people.
    found = growth.campaign_targets(m)
    found.collect()
    plan = plan_text(found).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[order_id#\d+,product_id#\d+", plan)) == 1
    assert "price#" not in plan


def test_insights_by_state_join_orders_to_people_once(spark, m):
    # Both insights need orders with their people, in the same columns. Large tables are not broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = measures.insights_by_state(m)
        found.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = plan_text(found).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[order_id#\d+,customer_id#\d+", plan)) == 1
