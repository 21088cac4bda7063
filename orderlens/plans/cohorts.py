"""First-purchase cohorts and the retention matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_start, round_ratio
from orderlens.operators.cohorts import cohort_cells, first_months, person_months
from orderlens.operators.grains import PERSON, order_people
from orderlens.sources.model import Model


def month_start_column(m: Model) -> DataFrame:
    """Every order, unchanged, with the first day of its purchase month."""
    return m.orders.withColumn("month_start", month_start("order_purchase_timestamp"))


def first_purchase_month(m: Model) -> DataFrame:
    """Each ordering person with the month of their first purchase, ascending, nulls last."""
    return first_months(order_people(m)).orderBy(
        F.col("first_purchase_month").asc_nulls_last(), PERSON
    )


def cohort_sizes(m: Model) -> DataFrame:
    """People per first-purchase month; people whose purchase times are all null form a null cohort."""
    return (
        first_months(order_people(m))
        .groupBy("first_purchase_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
        .orderBy(F.col("first_purchase_month").asc_nulls_last())
    )


def cohort_retention(m: Model) -> DataFrame:
    """Distinct active people by cohort month and months since the cohort; sparse."""
    return cohort_cells(person_months(order_people(m))).orderBy("cohort_month", "month_number")


def cohort_retention_rates(m: Model) -> DataFrame:
    """The retention matrix with each cell's share of its cohort, rounded to cents."""
    cells = cohort_cells(person_months(order_people(m)))
    # Everyone is active in the first month of their cohort. A window sees a cohort's months.
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (
        cells.withColumn("cohort_size", size)
        .withColumn("retention_percent", round_ratio("active_customers", "cohort_size", times=100))
        .orderBy("cohort_month", "month_number")
    )
