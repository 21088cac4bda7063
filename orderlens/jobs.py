"""Every analysis as a job over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder holding ``<table>.parquet`` for the
seven tables, and returns the result as a lazy DataFrame. Jobs whose purpose is to store
something (snapshots, bucketed copies, the fact table, check results) write it under the
shared storage folder and return what was stored.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import (
    cohorts,
    concentration,
    facts,
    growth,
    insights,
    layout,
    measures,
    outlook,
    quality,
    reconcile,
    reports,
    retention,
    revenue,
    sketches,
    sliced,
)
from orderlens.sources import constrained
from orderlens.sources.model import load_model, typed_model as _typed_model
from orderlens.sources.storage import save_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in the four critical order columns."""
    return quality.null_profile(load_model(spark, data_dir))

def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict inversions between adjacent order stages."""
    return quality.lifecycle_violations(load_model(spark, data_dir))

def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders with the lifecycle anomaly flag."""
    return quality.orders_enriched(load_model(spark, data_dir))

def anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of flagged orders."""
    return quality.anomaly_count(load_model(spark, data_dir))

def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged orders as a rounded percentage of all orders."""
    return quality.anomaly_summary(load_model(spark, data_dir))

def price_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with negative price, negative freight or zero price."""
    return quality.price_checks(load_model(spark, data_dir))

def unpaid_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with no payment row."""
    return quality.unpaid_order_count(load_model(spark, data_dir))

def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders with no payment row."""
    return quality.unpaid_orders(load_model(spark, data_dir))

def invalid_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews scored outside 1..5."""
    return quality.invalid_review_scores(load_model(spark, data_dir))

def reviews_before_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews created before delivery."""
    return quality.reviews_before_delivery(load_model(spark, data_dir))

def early_review_lead_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours early reviews precede delivery."""
    return quality.early_review_lead_hours(load_model(spark, data_dir))

def reviews_before_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews created before carrier pickup."""
    return quality.reviews_before_carrier(load_model(spark, data_dir))

def delivered_without_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders without a review."""
    return quality.delivered_without_review(load_model(spark, data_dir))

def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with status exactly 'delivered'."""
    return quality.delivered_orders(load_model(spark, data_dir))

def fanout_mismatch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inflated mismatch count of a fan-out join."""
    return reconcile.fanout_mismatch_count(load_model(spark, data_dir))

def mismatch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose rounded line and payment totals differ."""
    return reconcile.mismatch_count(load_model(spark, data_dir))

def mismatch_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatched orders and their rounded total gap."""
    return reconcile.mismatch_gap(load_model(spark, data_dir))

def mismatch_over_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose totals differ by more than one cent."""
    return reconcile.mismatch_over_tolerance(load_model(spark, data_dir))

def total_payment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded sum of all payments."""
    return revenue.total_payment_revenue(load_model(spark, data_dir))

def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, paid orders and mean order value."""
    return revenue.revenue_summary(load_model(spark, data_dir))

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment revenue, paid orders and mean order value per month."""
    return revenue.monthly_revenue(load_model(spark, data_dir))

def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with rolling mean and growth."""
    return revenue.monthly_growth(load_model(spark, data_dir))

def monthly_orders_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paid orders, revenue and revenue per order per month."""
    return revenue.monthly_orders_aov(load_model(spark, data_dir))

def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ordering people with several orders."""
    return retention.repeat_rate(load_model(spark, data_dir))

def repeat_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of payment revenue from repeat payers."""
    return retention.repeat_revenue_share(load_model(spark, data_dir))

def spend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lifetime payment of one-time and repeat payers."""
    return retention.spend_by_segment(load_model(spark, data_dir))

def repeat_target_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra revenue at a five percent repeat share."""
    return retention.repeat_target_uplift(load_model(spark, data_dir))

def repeat_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each repeat person's first order to their second."""
    return retention.repeat_gap_days(load_model(spark, data_dir))

def repeat_gap_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per time to second purchase, with the running share."""
    return retention.repeat_gap_curve(load_model(spark, data_dir))

def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's order count and payment total."""
    return retention.customer_order_summary(load_model(spark, data_dir))

def first_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ordering person's first purchase month."""
    return cohorts.first_purchase_month(load_model(spark, data_dir))

def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per first-purchase month."""
    return cohorts.cohort_sizes(load_model(spark, data_dir))

def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active people per cohort and months since."""
    return cohorts.cohort_retention(load_model(spark, data_dir))

def cohort_retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention cells with their share of the cohort."""
    return cohorts.cohort_retention_rates(load_model(spark, data_dir))

def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders with their purchase month start."""
    return cohorts.month_start_column(load_model(spark, data_dir))

def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many top payers make up 80% of payments."""
    return concentration.customer_pareto(load_model(spark, data_dir))

def pareto_customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top payers within 80% of payments."""
    return concentration.pareto_customer_list(load_model(spark, data_dir))

def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many top categories make up 80% of category revenue."""
    return concentration.category_pareto(load_model(spark, data_dir))

def category_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category revenue, share, cumulative share and rank."""
    return concentration.category_revenue_ranking(load_model(spark, data_dir))

def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people per customer state."""
    return measures.total_customers(load_model(spark, data_dir))

def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat people per customer state."""
    return measures.repeat_customers(load_model(spark, data_dir))

def one_time_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-time people per customer state."""
    return measures.one_time_customers(load_model(spark, data_dir))

def repeat_rate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat fraction per customer state."""
    return measures.repeat_rate_ratio(load_model(spark, data_dir))

def repeat_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat fraction per customer state, for the map visual."""
    return measures.repeat_rate_by_state(load_model(spark, data_dir))

def state_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and revenue measures per customer state."""
    return measures.state_kpis(load_model(spark, data_dir))

def total_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per purchase month."""
    return measures.total_item_revenue(load_model(spark, data_dir))

def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per purchase month."""
    return measures.total_orders(load_model(spark, data_dir))

def repeat_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-month repeat line revenue per month."""
    return measures.repeat_revenue(load_model(spark, data_dir))

def one_time_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue minus repeat revenue per month."""
    return measures.one_time_revenue(load_model(spark, data_dir))

def repeat_revenue_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-month repeat revenue fraction per month."""
    return measures.repeat_revenue_ratio(load_model(spark, data_dir))

def new_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue of one-order-in-month people per month."""
    return measures.new_customer_revenue(load_model(spark, data_dir))

def avg_monthly_repeat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the monthly repeat shares."""
    return measures.avg_monthly_repeat_share(load_model(spark, data_dir))

def avg_spend_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per repeat person."""
    return measures.avg_spend_repeat(load_model(spark, data_dir))

def avg_spend_one_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per one-time person."""
    return measures.avg_spend_one_time(load_model(spark, data_dir))

def repeat_revenue_lifetime_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime-repeat line revenue per month."""
    return measures.repeat_revenue_lifetime_by_month(load_model(spark, data_dir))

def repeat_revenue_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and repeat revenue per state and month."""
    return measures.repeat_revenue_by_state_month(load_model(spark, data_dir))

def sustainability_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline revenue-sustainability figures."""
    return measures.sustainability_kpis(load_model(spark, data_dir))

def retention_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline retention figures."""
    return measures.retention_kpis(load_model(spark, data_dir))

def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per month for the trend chart."""
    return measures.revenue_trend(load_model(spark, data_dir))

def monthly_repeat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly repeat share and its mean."""
    return measures.monthly_repeat_share(load_model(spark, data_dir))

def new_vs_repeat_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and repeat line revenue per month."""
    return measures.new_vs_repeat_trend(load_model(spark, data_dir))

def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, repeat revenue and orders per category."""
    return measures.category_kpis(load_model(spark, data_dir))

def category_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category's buyers who repeat."""
    return measures.category_repeat_rate(load_model(spark, data_dir))

def top_repeat_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten categories with the most repeat revenue."""
    return measures.top_repeat_categories(load_model(spark, data_dir))

def top_repeat_category_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line insight on the top repeat category."""
    return measures.top_repeat_category_label(load_model(spark, data_dir))


def typed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven typed tables by name and report their row counts."""
    return _typed_model(load_model(spark, data_dir), register=True)


def order_expected_revenue(spark: SparkSession, data_dir: str, order_id: str | None = None) -> DataFrame:
    """Price plus freight of one order; by default the smallest order id that has lines."""
    m = load_model(spark, data_dir)
    if order_id is None:
        order_id = m.items.agg(F.min("order_id")).first()[0]
    return reconcile.order_expected_revenue(m, order_id)


def data_quality_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every data-quality check in one job and store the counts as a table."""
    return save_table(quality.data_quality_scan(load_model(spark, data_dir)), "data_quality_scan")


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the orders whose rounded totals disagree."""
    return save_table(reconcile.reconciliation_report(load_model(spark, data_dir)), "reconciliation_report")


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-order line totals as a named snapshot and return it."""
    return layout.store_order_item_totals(load_model(spark, data_dir))


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-order payment totals as a named snapshot and return it."""
    return layout.store_order_payment_totals(load_model(spark, data_dir))


def mismatch_from_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both per-order snapshots, then run the tolerance check on the stored copies."""
    m = load_model(spark, data_dir)
    item_totals = layout.store_order_item_totals(m)
    payment_totals = layout.store_order_payment_totals(m)
    return reconcile.mismatch_from_stored_totals(item_totals, payment_totals)


def bucketed_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store lines and payments bucketed by order id; report the stored row counts."""
    items, payments = layout.bucketed_order_tables(load_model(spark, data_dir))
    return layout.stored_row_counts({"order_items": items, "order_payments": payments})


def mismatch_over_tolerance_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tolerance check over freshly stored bucketed copies of lines and payments."""
    items, payments = layout.bucketed_order_tables(load_model(spark, data_dir))
    return reconcile.mismatch_over_tolerance_of(items, payments)


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dashboard's central fact table and return it."""
    return save_table(facts.order_line_facts(load_model(spark, data_dir)), "order_line_facts")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store the seven dashboard datasets; one row per dataset with its row count."""
    m = replace(load_model(spark, data_dir), keeps_shared=True)
    stored = {name: save_table(build(m), f"dashboard_{name}") for name, build in reports.DASHBOARD.items()}
    return layout.stored_row_counts(stored).withColumnRenamed("table_name", "dataset")


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole analysis section by section, storing each step's result.

    The frames that several steps start from are stored once for all of them.
    Returns one row per step: its position, section, name and stored row count.
    """
    m = replace(load_model(spark, data_dir), keeps_shared=True)
    _typed_model(m, register=True)
    rows = []
    for step, (section, name, build) in enumerate(reports.ANALYSIS, start=1):
        stored = save_table(build(m), f"analysis_{name}")
        rows.append((step, section, name, stored.count()))
    return spark.createDataFrame(rows, "step int, section string, query string, row_count bigint")


def approx_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct people per customer state."""
    return sketches.approx_customers_by_state(load_model(spark, data_dir))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering people per purchase month."""
    return sketches.approx_monthly_buyers(load_model(spark, data_dir))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared keys and not-null rule, one row per rule."""
    return quality.constraint_audit(load_model(spark, data_dir))


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sliceable measures per customer state and purchase month."""
    return sliced.sliced_measures(load_model(spark, data_dir), by=("customer_state", "month_start"))


def sliced_measures_by_status_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard measures per order status and product category."""
    return sliced.sliced_measures_by_status_category(load_model(spark, data_dir))


def insights_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top repeat category and mean monthly repeat share per customer state."""
    return measures.insights_by_state(load_model(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running payment revenue per person of each cohort, to weigh against the cost of winning one."""
    return growth.cohort_lifetime_value(load_model(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What new, returning, growing, shrinking and lost people did to each month's revenue."""
    return growth.monthly_revenue_bridge(load_model(spark, data_dir))


def repeat_rate_by_first_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rate by the punctuality and rating of people's first order."""
    return growth.repeat_rate_by_first_experience(load_model(spark, data_dir))


def campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the one-time buyers that a retention campaign can address."""
    return save_table(growth.campaign_targets(load_model(spark, data_dir)), "campaign_targets")


def constrained_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rows that satisfy the declared keys and set the others aside."""
    return constrained.constrained_load(load_model(spark, data_dir))


def insight_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's two insight cards under every choice of year, state and category."""
    return insights.insight_cards(load_model(spark, data_dir))


def revenue_without_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the next twelve months if no new customer came, next to that of the last twelve."""
    return outlook.revenue_without_acquisition(load_model(spark, data_dir))


def next_purchase_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of people's second order by category of their first, to choose what to offer next."""
    return outlook.next_purchase_categories(load_model(spark, data_dir))


def headline_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures with and without orders that have impossible times or unbalanced payments."""
    return outlook.headline_distortion(load_model(spark, data_dir))


def return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's chance to order again, so that a retention campaign can start with the likeliest."""
    return outlook.return_scores(load_model(spark, data_dir))
