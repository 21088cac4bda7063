"""CSV ingest: selection by header name, typing, and quarantine of bad rows."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from orderlens.sources.csv_ingest import ingest_csv, loaded_rows, read_text_table, rejected_rows


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_ingest_types_and_rejects(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up rows for the test: reordered columns, an extra column and the misspelled
    # freight header; one price has three decimals, one is not a number.
    items = _write(
        folder,
        "order_items.csv",
        "note,frieght_value,price,product_id,order_id\n"
        "x,1.50,10.00,p1,o1\n"
        "x,,10.00,p1,o1\n"
        "x,1.00,10.005,p2,o2\n"
        "x,2.00,abc,p3,o3\n"
        "x,0,0,,\n",
    )
    orders = _write(
        folder,
        "shop_orders.csv",
        "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
        "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n"
        "o1,c1,delivered ,2021-01-01 10:00:00,,,,\n"
        "o2,c2,shipped,not a time,,,,\n",
    )
    out = os.path.join(folder, "loaded")
    report = {
        r["table_name"]: r.asDict()
        for r in ingest_csv(spark, {"order_items": items, "shop_orders": orders}, out).collect()
    }
    assert report["order_items"] == {
        "table_name": "order_items",
        "rows_read": 5,
        "rows_loaded": 3,
        "rows_rejected": 2,
    }
    assert report["shop_orders"]["rows_loaded"] == 1
    loaded = loaded_rows(spark, "order_items", out)
    assert loaded.columns == ["order_id", "product_id", "price", "freight_value"]
    rows = sorted((tuple(r) for r in loaded.collect() if r["order_id"]), key=str)
    assert rows == sorted(
        [("o1", "p1", Decimal("10.00"), None), ("o1", "p1", Decimal("10.00"), Decimal("1.50"))], key=str
    )
    rejected = rejected_rows(spark, "order_items", out)
    failed = sorted((r["raw_price"], tuple(r["failed_columns"])) for r in rejected.collect())
    assert failed == [("10.005", ("price",)), ("abc", ("price",))]
    kept = loaded_rows(spark, "shop_orders", out).first()
    assert kept["order_status"] == "delivered "


def test_quoted_line_breaks_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up reviews with a comment column that the table does not have.
    reviews = _write(
        folder,
        "order_reviews.csv",
        "review_id,comment,order_id,review_score,review_creation_date\n"
        'r1,"said ""fine"", then\nsent it back",o1,2,2021-01-01 00:00:00\n'
        'r2,"plain, with comma",o2,5,2021-01-02 00:00:00\n'
        "r3,,o3,4,2021-01-03 00:00:00\n",
    )
    report = ingest_csv(spark, {"order_reviews": reviews}, os.path.join(folder, "loaded")).first()
    assert (report["rows_loaded"], report["rows_rejected"]) == (3, 0)
    rows = loaded_rows(spark, "order_reviews", os.path.join(folder, "loaded")).orderBy("review_id").collect()
    assert [(r["review_id"], r["order_id"], r["review_score"], r["review_creation_date"].day) for r in rows] == [
        ("r1", "o1", 2, 1), ("r2", "o2", 5, 2), ("r3", "o3", 4, 3)
    ]


def test_plain_files_are_shared_by_tasks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = "".join(f"o{i},{i}.25\n" for i in range(300_000))
    path = _write(folder, "order_payments.csv", "order_id,payment_value\n" + rows)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        assert read_text_table(spark, path).rdd.getNumPartitions() == 1
        assert read_text_table(spark, path, plain=True).rdd.getNumPartitions() > 2
        report = ingest_csv(spark, {"order_payments": path}, os.path.join(folder, "loaded"), plain=["order_payments"]).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert tuple(report) == ("order_payments", 300_000, 300_000, 0)


def test_a_file_without_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = _write(folder, "order_payments.csv", "order_id,payment_value\n")
    assert tuple(ingest_csv(spark, {"order_payments": path}, folder).first()) == ("order_payments", 0, 0, 0)
