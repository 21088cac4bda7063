"""Cohort cells: distinct active people by first-purchase month and months elapsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.grains import PERSON


def months_between_starts(later: F.Column, earlier: F.Column) -> F.Column:
    """Whole months between two month starts: year difference * 12 + month difference."""
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")


def person_months(orders_with_people: DataFrame) -> DataFrame:
    """Distinct (person, month) pairs of orders that have both."""
    return (
        orders_with_people.where(F.col(PERSON).isNotNull() & F.col("month_start").isNotNull())
        .select(PERSON, "month_start")
        .distinct()
    )


def first_months(orders_with_people: DataFrame) -> DataFrame:
    """Each person with an order, and the earliest non-null month among their orders."""
    return (
        orders_with_people.where(F.col(PERSON).isNotNull())
        .groupBy(PERSON)
        .agg(F.min("month_start").alias("first_purchase_month"))
    )


def cohort_cells(active: DataFrame) -> DataFrame:
    """(cohort_month, month_number, active_customers) from distinct (person, month) pairs.

    The pairs are already one row per person and month, so a person contributes at most
    one row per calendar month to the join that attaches their cohort; no person can
    dominate a task.
    """
    cohorts = active.groupBy(PERSON).agg(F.min("month_start").alias("cohort_month"))
    return (
        active.join(cohorts, PERSON)
        .groupBy(
            "cohort_month",
            months_between_starts(F.col("month_start"), F.col("cohort_month")).alias("month_number"),
        )
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
