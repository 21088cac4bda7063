"""Stored tables kept current by merging batches of new rows.

A store lives in one folder and splits each table into parts by a hash of its key. A merge
rewrites only the parts that the batch has keys for, each into a fresh folder, and then commits
by writing one small ledger entry that names the folder of every part. Versions count up
from 1, so the newest entry is found by probing for names and no other is read.

A batch delivered twice after a failure is applied once: the ledger's newest entry or a marker
named after the batch tells that it was merged. A new store object on the same folder resumes from
the last commit. A store has one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import RESULT_MONEY, strict_line_value

_ENTRY = "batch_id string, parts int, folders string"


class Entry(NamedTuple):
    """A ledger entry: the batch merged last, the parts of a table, and each part's folder by table and number."""

    batch_id: str | None
    parts: int
    folders: dict[str, dict[str, str]]


class BatchStore:
    """Tables in one folder, split by key, with a ledger of merged batches.

    ``tables`` gives each table's columns as DDL; the first is its key. ``parts`` applies to a new
    store: choose it so that one task can merge a part. A table keeps rows with a null key in a part of their own.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, str], parts: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self._ddl = tables
        self._version, self._entry = 0, Entry(None, parts, {})
        self._pending: dict[str, dict[str, str]] = {}
        self.reload()

    def _read(self, path: str) -> Entry | None:
        """The entry at ``path``, or none if it is missing or was never finished."""
        try:
            row = self.spark.read.schema(_ENTRY).json(path).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row and Entry(row["batch_id"], row["parts"], json.loads(row["folders"]))

    def _entry_path(self, version: int) -> str:
        return f"{self.root}/_ledger/{version:010d}"

    def _marker(self, batch_id: str) -> str:
        return f"{self.root}/_applied/{hashlib.sha256(batch_id.encode()).hexdigest()}"

    def reload(self) -> None:
        """Find the newest commit, for example after another process merged batches."""
        # Steps double until a version is missing and then halve, so few names are tried.
        step, growing = 1, True
        while step:
            found = self._read(self._entry_path(self._version + step))
            if found:
                self._version, self._entry = self._version + step, found
            growing = growing and found is not None
            step = step * 2 if growing else step // 2
        self._pending = {}

    def is_applied(self, batch_id: str) -> bool:
        """Whether a batch of this id was merged."""
        return batch_id == self._entry.batch_id or self._read(self._marker(batch_id)) is not None

    def _rows(self, name: str, folders: dict[str, str], numbers: list[int] | None = None) -> DataFrame:
        chosen = folders if numbers is None else {str(n): folders[str(n)] for n in numbers if str(n) in folders}
        if not chosen:
            return no_rows(self.spark, self._ddl[name])
        return self.spark.read.schema(self._ddl[name]).parquet(*(f"{folder}/part={n}" for n, folder in chosen.items()))

    def table(self, name: str) -> DataFrame:
        """All rows of a table as of the last commit."""
        return self._rows(name, self._entry.folders.get(name, {}))

    def merge(self, name: str, changes: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Rewrite the parts of ``name`` that ``changes`` has keys for, and return their new rows.

        ``merged`` gets the present rows of these parts and ``changes``, and returns the rows
        that replace them. ``commit`` makes the new parts count.
        """
        return self._rewrite(name, changes, lambda old, part: merged(old, changes).select("*", part).repartition("part"))

    def merge_sums(self, name: str, changes: DataFrame, summed: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Like ``merge``, for new rows that come from grouping the present rows and the changes by key.

        ``summed`` gets both in one frame, told apart by ``is_new``, and groups them by ``part`` and the key.
        They are shuffled once, by part, and the groups are written where they are.
        """

        def rows(old: DataFrame, part: Column) -> DataFrame:
            both = old.withColumn("is_new", F.lit(False)).unionByName(changes.withColumn("is_new", F.lit(True)), allowMissingColumns=True)
            return summed(both.select("*", part).repartition("part"))

        return self._rewrite(name, changes, rows)

    def _rewrite(self, name: str, changes: DataFrame, new_rows: Callable[[DataFrame, Column], DataFrame]) -> DataFrame:
        """Replace the parts that ``changes`` has keys for by ``new_rows``, which come with their part and dealt by it."""
        key = self.spark.createDataFrame([], self._ddl[name]).columns[0]
        part = F.pmod(F.xxhash64(key), F.lit(self._entry.parts)).cast("int").alias("part")
        old = self._entry.folders.get(name, {})
        changes = changes.persist()
        try:
            # At most one row for each part.
            touched = [row["part"] for row in changes.select(part).distinct().collect()]
            if not touched:
                self._pending[name] = old
                return self._rows(name, {})
            folder = f"{self.root}/{name}/{self._version + 1:010d}-{uuid.uuid4().hex[:12]}"
            rows = new_rows(self._rows(name, old, touched), part)
            # Keys are most of a store; zstd halves hexadecimal ones, which snappy leaves as they are.
            rows.write.partitionBy("part").option("compression", "zstd").parquet(folder)
        finally:
            changes.unpersist()
        # The names of the files tell which parts have rows; each lies in <folder>/part=<number>/.
        files = self.spark.read.schema(self._ddl[name]).parquet(folder).inputFiles()
        written = {file.split("/")[-2].removeprefix("part="): folder for file in files}
        self._pending[name] = {n: f for n, f in old.items() if int(n) not in touched} | written
        return self._rows(name, written)

    def commit(self, batch_id: str) -> None:
        """Record the batch together with the parts written for it."""
        if self._entry.batch_id:
            # Only the newest entry may lack its marker, so it gets one before it is succeeded.
            self._write(self._marker(self._entry.batch_id), Entry(self._entry.batch_id, self._entry.parts, {}))
        entry = Entry(batch_id, self._entry.parts, self._entry.folders | self._pending)
        self._write(self._entry_path(self._version + 1), entry)
        self._version, self._entry, self._pending = self._version + 1, entry, {}

    def _write(self, path: str, entry: Entry) -> None:
        row = (entry.batch_id, entry.parts, json.dumps(entry.folders))
        self.spark.createDataFrame([row], _ENTRY).coalesce(1).write.mode("append").json(path)


def no_rows(spark: SparkSession, ddl: str) -> DataFrame:
    """An empty frame that the optimizer drops from unions; without the limit, tasks would start to read it."""
    return spark.createDataFrame([], ddl).limit(0)


def added(a: str, b: str) -> Column:
    """Sum of two nullable totals: null only when both are null."""
    return F.coalesce(F.col(a) + F.col(b), a, b)


# --------------------------------------------------------------------------- order totals

TOTALS_DDL = "order_id string, total_order_value decimal(38,2), total_payment_value decimal(38,2)"


class OrderTotalsStore:
    """Per-order line and payment totals, merged batch by batch."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.store = BatchStore(spark, root, {"order_totals": TOTALS_DDL}, parts)

    @property
    def totals(self) -> DataFrame:
        return self.store.table("order_totals")

    def merge(self, batch_id: str, items: DataFrame | None, payments: DataFrame | None) -> bool:
        """Upsert one batch of lines and payments; returns False for an already applied batch."""
        if self.store.is_applied(batch_id):
            return False
        rows = no_rows(self.store.spark, TOTALS_DDL)
        if items is not None:
            rows = rows.unionByName(items.select("order_id", strict_line_value().alias("total_order_value")), allowMissingColumns=True)
        if payments is not None:
            rows = rows.unionByName(payments.select("order_id", F.col("payment_value").alias("total_payment_value")), allowMissingColumns=True)
        self.store.merge_sums("order_totals", rows.where("order_id is not null"), _totals)
        self.store.commit(batch_id)
        return True


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("part", "order_id").agg(*[F.sum(c).cast(RESULT_MONEY).alias(c) for c in ("total_order_value", "total_payment_value")])


# --------------------------------------------------------------------------- person summary

LEVEL_DDL = "id string, owner string, orders bigint, revenue decimal(38,2), new_orders bigint, new_revenue decimal(38,2)"


class CustomerSummaryStore:
    """Per-person order count and payment total, merged as records, orders and payments arrive.

    Three tables pass sums upwards: orders to their customer record, and records to their person.
    A row that arrives before its owner is known keeps its sums, and passes them on when the
    owner arrives. So each batch touches only the orders, records and people that it changes.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.store = BatchStore(spark, root, {"orders": LEVEL_DDL, "records": LEVEL_DDL, "people": LEVEL_DDL}, parts)

    @property
    def summary(self) -> DataFrame:
        total_orders = F.nullif("orders", F.lit(0)).alias("total_orders")
        return self.store.table("people").select(F.col("id").alias("customer_unique_id"), total_orders, F.col("revenue").alias("total_revenue"))

    def merge(self, batch_id: str, customers: DataFrame | None = None, orders: DataFrame | None = None, payments: DataFrame | None = None) -> bool:
        """Merge one batch of any of the three tables; False for an already applied batch."""
        if self.store.is_applied(batch_id):
            return False
        rows = no_rows(self.store.spark, LEVEL_DDL)
        if orders is not None:
            placed = orders.select(F.col("order_id").alias("id"), F.col("customer_id").alias("owner"), F.lit(1).cast("long").alias("orders"))
            rows = rows.unionByName(placed, allowMissingColumns=True)
        if payments is not None:
            rows = rows.unionByName(payments.select(F.col("order_id").alias("id"), F.col("payment_value").alias("revenue")), allowMissingColumns=True)
        changed = self._pass_up("orders", rows, once=True)
        if customers is not None:
            records = customers.select(F.col("customer_id").alias("id"), F.col("customer_unique_id").alias("owner"))
            changed = changed.unionByName(records, allowMissingColumns=True)
        self._pass_up("people", self._pass_up("records", changed))
        self.store.commit(batch_id)
        return True

    def _pass_up(self, name: str, changes: DataFrame, once: bool = False) -> DataFrame:
        """Add changes to a level and return what its rows pass on to their owners.

        With ``once`` a row counts as one order however often it arrives.
        """

        def summed(rows: DataFrame) -> DataFrame:
            old, new = ~F.col("is_new"), F.col("is_new")
            placed = F.max if once else F.sum
            sums = rows.groupBy("part", "id").agg(
                F.max(F.when(old, F.col("owner"))).alias("known"), F.max(F.when(new, F.col("owner"))).alias("to"),
                F.coalesce(F.max(F.when(old, F.col("orders"))), F.lit(0)).alias("had"), F.coalesce(placed(F.when(new, F.col("orders"))), F.lit(0)).alias("more"),
                F.sum(F.when(old, F.col("revenue"))).alias("before"), F.sum(F.when(new, F.col("revenue"))).alias("paid"), F.max("is_new").alias("changed"),
            )
            more = F.greatest(F.col("more") - F.col("had"), F.lit(0)) if once else F.col("more")
            orders, revenue, arrived = F.col("had") + more, added("before", "paid"), F.col("known").isNull()
            return sums.select(
                "part", "id", F.coalesce("known", "to").alias("owner"), orders.alias("orders"), revenue.cast(RESULT_MONEY).alias("revenue"),
                F.when(F.col("changed"), F.when(arrived, orders).otherwise(more)).alias("new_orders"),
                F.when(F.col("changed"), F.when(arrived, revenue).otherwise(F.col("paid"))).cast(RESULT_MONEY).alias("new_revenue"),
            )

        changes = changes.select("id", "owner", "orders", "revenue").where("id is not null")
        written = self.store.merge_sums(name, changes, summed).where("owner is not null and new_orders is not null")
        none = F.lit(None).cast("string").alias("owner")
        return written.select(F.col("owner").alias("id"), none, F.col("new_orders").alias("orders"), F.col("new_revenue").alias("revenue"))
