"""Streaming order intake over files that land in two rounds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from orderlens.sources.schemas import SCHEMAS
from orderlens.streaming.orders import ingest_orders_stream


def test_quarantine_dedup_and_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    t = dt.datetime(2022, 5, 1, 10, 0)
    old = dt.datetime(2021, 1, 1, 9, 0)

    def land(rows):
        spark.createDataFrame(rows, SCHEMAS["shop_orders"]).coalesce(1).write.mode("append").parquet(landing)

    def order(oid, ts, status="delivered"):
        return (oid, "c", status, ts, None, None, None, None)

    land([order("o1", t), order(None, t), order("o2", None)])
    first = ingest_orders_stream(spark, landing, out)
    assert sorted(r.order_id for r in first.collect()) == ["o1"]
    # Second round after a stop: a repeat of o1 and a late order with an old purchase time.
    land([order("o1", t, "shipped"), order("o3", old)])
    final = ingest_orders_stream(spark, landing, out)
    rows = {r.order_id: r.order_status for r in final.collect()}
    assert rows == {"o1": "delivered", "o3": "delivered"}
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 2
