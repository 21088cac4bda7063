"""Stored layouts that make repeated reconciliation cheap.

The per-order snapshots replace two aggregations over the largest tables with a read of
one row per order. The bucketed copies keep lines and payments clustered by ``order_id``
so that per-order aggregation and the join between them need no exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.reconcile import order_item_totals, order_payment_totals
from orderlens.sources.model import Model
from orderlens.sources.storage import save_bucketed_table, save_table

ITEM_TOTALS_TABLE = "order_item_totals"
PAYMENT_TOTALS_TABLE = "order_payment_totals"
BUCKETED_ITEMS_TABLE = "order_items_by_order"
BUCKETED_PAYMENTS_TABLE = "order_payments_by_order"
BUCKET_ROWS = 5_000_000


def store_order_item_totals(m: Model, name: str = ITEM_TOTALS_TABLE) -> DataFrame:
    """Write the per-order line totals as a named table and return the stored rows."""
    return save_table(order_item_totals(m), name)


def store_order_payment_totals(m: Model, name: str = PAYMENT_TOTALS_TABLE) -> DataFrame:
    """Write the per-order payment totals as a named table and return the stored rows."""
    return save_table(order_payment_totals(m), name)


def default_bucket_count(m: Model) -> int:
    """As many buckets as keep each near ``BUCKET_ROWS`` lines, at least eight."""
    return max(8, -(-m.rows("order_items") // BUCKET_ROWS))


def bucketed_order_tables(m: Model, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Write lines and payments bucketed and sorted by ``order_id``, same bucket count for both."""
    buckets = buckets or default_bucket_count(m)
    items = save_bucketed_table(m.items, BUCKETED_ITEMS_TABLE, "order_id", buckets)
    payments = save_bucketed_table(m.payments, BUCKETED_PAYMENTS_TABLE, "order_id", buckets)
    return items, payments


def stored_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for stored tables, counted from what was written."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out
