"""Batch merge stores: out-of-order arrival, re-delivery and restart."""

from __future__ import annotations

import hashlib
import os
import tempfile
from decimal import Decimal as D

from orderlens.sources.merge import CustomerSummaryStore, OrderTotalsStore
from orderlens.sources.schemas import SCHEMAS

from .compare import spark_rows


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def test_order_totals(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = OrderTotalsStore(spark, root)
    pays1 = frame(spark, "order_payments", [("o1", D("10.00")), ("o2", None), (None, D("5.00"))])
    items1 = frame(spark, "order_items", [("o1", "p", D("8.00"), D("2.00")), ("o3", "p", D("1.00"), None)])
    items2 = frame(spark, "order_items", [("o1", "p", D("8.00"), D("2.00")), ("o2", "p", D("3.00"), D("1.00"))])
    assert store.merge("b1", None, pays1)
    assert store.merge("b2", items1, None)
    assert not store.merge("b2", items1, None)
    store = OrderTotalsStore(spark, root)
    assert not store.merge("b1", None, pays1)
    assert store.merge("b3", items2, None)
    _, got = spark_rows(store.totals)
    assert got == sorted(
        [
            ("o1", D("20"), D("10")),
            ("o2", D("4"), None),
            ("o3", None, None),
        ],
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def test_customer_summary_children_before_parents(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = CustomerSummaryStore(spark, root)
    store.merge("pay", payments=frame(spark, "order_payments", [("o1", D("7.00")), ("o1", D("3.00")), ("o9", D("1.00"))]))
    store.merge(
        "ord",
        orders=frame(
            spark,
            "shop_orders",
            [("o1", "c1", "delivered", None, None, None, None, None), ("o2", "c2", "shipped", None, None, None, None, None)],
        ),
    )
    assert store.summary.count() == 0
    store.merge(
        "cust",
        customers=frame(
            spark, "customers", [("c1", "u1", None, None, "SP"), ("c2", "u1", None, None, "RJ"), ("c3", "u2", None, None, "SP")]
        ),
    )
    store = CustomerSummaryStore(spark, root)
    assert not store.merge("pay", payments=frame(spark, "order_payments", [("o1", D("7.00"))]))
    _, got = spark_rows(store.summary)
    assert got == [("u1", D(2), D("10")), ("u2", None, None)]


def test_a_batch_writes_only_the_tables_it_changes(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = CustomerSummaryStore(spark, root)

    def written():
        return {name: len(os.listdir(f"{root}/{name}")) for name in ("orders", "records", "people") if os.path.exists(f"{root}/{name}")}

    # No order is known yet, so the payments wait and have nothing to pass on.
    store.merge("pay", payments=frame(spark, "order_payments", [("o1", D("7.00")), ("o1", None), (None, D("1.00"))]))
    assert written() == {"orders": 1}
    store.merge("none", payments=frame(spark, "order_payments", []))
    assert written() == {"orders": 1}
    order = ("o1", "c1", "delivered", None, None, None, None, None)
    store.merge("ord", orders=frame(spark, "shop_orders", [order, order, (None, "c1", *order[2:]), ("o2", None, *order[2:])]))
    assert written() == {"orders": 2, "records": 1}
    record = ("c1", "u1", None, None, "SP")
    store.merge("cust", customers=frame(spark, "customers", [record, (None, "u2", *record[2:]), ("c3", None, *record[2:])]))
    assert written() == {"orders": 2, "records": 2, "people": 1}
    _, got = spark_rows(CustomerSummaryStore(spark, root).summary)
    assert got == [("u1", D(1), D("7"))]


def test_a_small_batch_leaves_other_parts_alone(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = OrderTotalsStore(spark, root, parts=8)
    store.merge("all", None, frame(spark, "order_payments", [(f"o{i}", D("1.00")) for i in range(200)]))

    def files():
        return set(store.totals.inputFiles())

    before = files()
    assert len(before) == 8
    store.merge("one", None, frame(spark, "order_payments", [("o7", D("2.00"))]))
    assert len(files()) == 8 and len(files() - before) == 1
    # A batch of rows without an order changes nothing and still counts as merged.
    after = files()
    assert store.merge("none", None, frame(spark, "order_payments", [(None, D("2.00"))])) and files() == after
    again = OrderTotalsStore(spark, root)
    assert all(again.store.is_applied(b) for b in ("all", "one", "none")) and not again.store.is_applied("other")
    assert {r.order_id: r.total_payment_value for r in again.totals.where("order_id in ('o7', 'o8')").collect()} == {"o7": D("3.00"), "o8": D("1.00")}


def test_a_store_is_smaller_than_its_hexadecimal_keys(spark):
    store = OrderTotalsStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), parts=1)
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(5000)]
    store.merge("all", None, frame(spark, "order_payments", [(k, D("1.00")) for k in keys]))
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in store.totals.inputFiles())
    assert store.totals.count() == len(keys) and size < 24 * len(keys)


def test_an_interrupted_batch_is_merged_when_it_comes_again(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    payments = frame(spark, "order_payments", [("o1", D("1.00"))])
    store = OrderTotalsStore(spark, root)
    store.merge("first", None, payments)
    # Its parts are written, but the job ends before the commit.
    store.store.merge("order_totals", payments.selectExpr("order_id", "cast(null as decimal(38,2)) total_order_value", "cast(9 as decimal(38,2)) total_payment_value"), lambda old, new: new)
    again = OrderTotalsStore(spark, root)
    assert again.totals.first().total_payment_value == D("1.00")
    for batch in range(5):
        assert again.merge(f"b{batch}", None, payments)
    assert OrderTotalsStore(spark, root).store._version == 6 and not again.merge("b1", None, payments)
    assert OrderTotalsStore(spark, root).totals.first().total_payment_value == D("6.00")
