"""Whole runs: the dashboard datasets and the full analysis in the order its sections build on each other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderlens.plans import cohorts, concentration, measures, quality, reconcile, retention, revenue
from orderlens.sources.model import Model

# The seven datasets behind the report's visuals, in page order.
DASHBOARD: dict[str, Callable[[Model], DataFrame]] = {
    "sustainability_kpis": measures.sustainability_kpis,
    "revenue_trend": measures.revenue_trend,
    "monthly_repeat_share": measures.monthly_repeat_share,
    "retention_kpis": measures.retention_kpis,
    "top_repeat_categories": measures.top_repeat_categories,
    "repeat_rate_by_state": measures.repeat_rate_by_state,
    "new_vs_repeat_trend": measures.new_vs_repeat_trend,
}

# The full analysis, section by section: quality first, then reconciliation, revenue,
# retention, cohorts, concentration, category retention and the target uplift.
ANALYSIS: list[tuple[str, str, Callable[[Model], DataFrame]]] = [
    ("quality", "data_quality_scan", quality.data_quality_scan),
    ("quality", "anomaly_summary", quality.anomaly_summary),
    ("quality", "early_review_lead_hours", quality.early_review_lead_hours),
    ("reconciliation", "fanout_mismatch_count", reconcile.fanout_mismatch_count),
    ("reconciliation", "mismatch_gap", reconcile.mismatch_gap),
    ("reconciliation", "mismatch_over_tolerance", reconcile.mismatch_over_tolerance),
    ("reconciliation", "reconciliation_report", reconcile.reconciliation_report),
    ("revenue", "revenue_summary", revenue.revenue_summary),
    ("revenue", "monthly_revenue", revenue.monthly_revenue),
    ("revenue", "monthly_growth", revenue.monthly_growth),
    ("revenue", "monthly_orders_aov", revenue.monthly_orders_aov),
    ("retention", "repeat_rate", retention.repeat_rate),
    ("retention", "repeat_revenue_share", retention.repeat_revenue_share),
    ("retention", "spend_by_segment", retention.spend_by_segment),
    ("cohorts", "cohort_sizes", cohorts.cohort_sizes),
    ("cohorts", "cohort_retention", cohorts.cohort_retention),
    ("concentration", "customer_pareto", concentration.customer_pareto),
    ("concentration", "category_pareto", concentration.category_pareto),
    ("category_retention", "category_repeat_rate", measures.category_repeat_rate),
    ("target", "repeat_target_uplift", retention.repeat_target_uplift),
]
