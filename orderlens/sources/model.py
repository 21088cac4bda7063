"""The seven-table model every analysis reads.

``load_model`` reads one Parquet table per name from a folder and gives each column its
declared type. Nothing is filtered, deduplicated or repaired: repeated lines, payments and
reviews are legal and are kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.schemas import COLUMN_ALIASES, SCHEMAS, TABLE_ALIASES
from orderlens.sources.storage import stored

TABLES: tuple[str, ...] = tuple(SCHEMAS)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` by name, cast to their declared types.

    Accepts the alternative spellings in ``COLUMN_ALIASES``. Casts that do not change the
    type are dropped by the optimizer, so filters on keys still reach the Parquet scan.
    """
    present = {c.lower(): c for c in df.columns}
    for alias, name in COLUMN_ALIASES.items():
        if name not in present and alias in present:
            df = df.withColumnRenamed(present[alias], name)
            present[name] = name
    cols = []
    for field in SCHEMAS[table].fields:
        source = present.get(field.name.lower())
        if source is None:
            raise ValueError(f"table {table!r} has no column {field.name!r}")
        cols.append(F.col(source).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _table_path(root: str, table: str) -> str:
    path = os.path.join(root, f"{table}.parquet")
    if os.path.exists(path) or "://" in root:
        return path
    for alias, name in TABLE_ALIASES.items():
        if name == table and os.path.exists(os.path.join(root, f"{alias}.parquet")):
            return os.path.join(root, f"{alias}.parquet")
    return path


@dataclass(frozen=True)
class Model:
    """The typed tables of one data set."""

    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    products: DataFrame
    categories: DataFrame
    # Whether frames that several analyses start from are stored when first used. Worth it for a run of many analyses.
    keeps_shared: bool = False
    # Memo of row counts and shared frames, computed at most once per model.
    cache: dict = field(default_factory=dict, compare=False, repr=False)

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A frame that several analyses start from; stored once for all of them if the model keeps such frames."""
        if not self.keeps_shared:
            return build()
        key = ("shared", name)
        if key not in self.cache:
            self.cache[key] = stored(build(), name)
        return self.cache[key]

    def rows(self, name: str) -> int:
        """Row count of a table, counted once (Parquet answers it from file footers)."""
        key = ("rows", name)
        if key not in self.cache:
            self.cache[key] = self.table(name).count()
        return self.cache[key]

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession

    def table(self, name: str) -> DataFrame:
        return {
            "customers": self.customers,
            "shop_orders": self.orders,
            "order_items": self.items,
            "order_payments": self.payments,
            "order_reviews": self.reviews,
            "products": self.products,
            "category_translation": self.categories,
        }[name]

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> Model:
        """Build a model from already loaded frames keyed by table name."""
        typed = {name: conform(frames[name], name) for name in TABLES}
        return cls(
            customers=typed["customers"],
            orders=typed["shop_orders"],
            items=typed["order_items"],
            payments=typed["order_payments"],
            reviews=typed["order_reviews"],
            products=typed["products"],
            categories=typed["category_translation"],
        )


def load_model(spark: SparkSession, root: str) -> Model:
    """Read the seven tables from ``root/<table>.parquet`` and type them."""
    frames = {name: spark.read.parquet(_table_path(root, name)) for name in TABLES}
    return Model.from_frames(frames)


def typed_model(model: Model, register: bool = True) -> DataFrame:
    """Register the typed tables as temporary views and report each table's row count.

    The counts are computed in one job: each table contributes one partial count and the
    seven partial counts are unioned, so no table is read twice.
    """
    counts = None
    for name in TABLES:
        df = model.table(name)
        if register:
            df.createOrReplaceTempView(name)
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts
