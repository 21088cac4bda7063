"""A small hand-built model whose expected results are worked out by hand.

All names and values are made up for the tests. The rows separate the rules most easily
misread: two revenues (payments versus lines), repeat classification within a month
versus over a lifetime, ties in running totals, a missing month in a series, one-cent
gaps and lifecycle inversions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from orderlens.sources.model import Model
from orderlens.sources.schemas import SCHEMAS


def _ts(text: str | None):
    return None if not text else dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def _d(text: str | None):
    return None if text in (None, "") else Decimal(text)


CUSTOMERS = [
    ("c1", "u1", "SP"),
    ("c2", "u1", "SP"),
    ("c3", "u1", "RJ"),
    ("c4", "u2", "SP"),
    ("c5", "u2", "RJ"),
    ("c6", "u3", "MG"),
    ("c7", "u4", "MG"),
    ("c8", "u5", "SP"),
    ("c9", "u6", "AC"),
]
ORDERS = [
    ("o1", "c1", "delivered", "2017-11-05 10:00", "2017-11-05 12:00", "2017-11-07 10:00", "2017-11-10 10:00"),
    ("o2", "c2", "delivered", "2017-11-20 10:00", "2017-11-22 10:00", "2017-11-21 10:00", "2017-11-25 10:00"),
    ("o3", "c3", "delivered", "2018-02-03 10:00", "2018-02-03 09:00", "2018-02-05 10:00", "2018-02-09 10:00"),
    ("o4", "c4", "delivered", "2017-12-10 10:00", "2017-12-10 12:00", "2017-12-14 10:00", "2017-12-13 10:00"),
    ("o5", "c5", "shipped", "2018-02-14 10:00", "2018-02-14 12:00", "2018-02-16 10:00", None),
    ("o6", "c6", "delivered", "2017-12-31 23:59", "2018-01-01 02:00", "2018-01-03 10:00", "2018-01-08 10:00"),
    ("o7", "c7", "delivered", "2018-03-01 00:00", "2018-03-01 02:00", "2018-03-02 10:00", "2018-03-06 10:00"),
    ("o8", "c8", "canceled", "2018-03-15 10:00", None, None, None),
]
ITEMS = [
    ("o1", "p1", "50.00", "10.00"),
    ("o1", "p2", "30.00", "10.00"),
    ("o2", "p1", "180.00", "20.00"),
    ("o3", "p2", "90.00", "10.00"),
    ("o4", "p2", "140.00", "10.00"),
    ("o5", "p1", "40.00", "10.00"),
    ("o6", "p3", "140.00", "9.99"),
    ("o7", "p4", "40.00", "10.00"),
    ("o7", "p2", "50.00", "10.00"),
]
PAYMENTS = [
    ("o1", "100.00"),
    ("o2", "120.00"),
    ("o2", "80.00"),
    ("o3", "100.00"),
    ("o4", "150.00"),
    ("o6", "150.00"),
    ("o7", "120.00"),
    ("o8", "30.00"),
]
REVIEWS = [
    ("r1", "o1", 5, "2017-11-11 00:00"),
    ("r2", "o2", 4, "2017-11-25 00:00"),
    ("r3", "o2", 6, "2017-11-21 00:00"),
    ("r4", "o3", None, "2018-02-10 00:00"),
    ("r5", "o5", 1, "2018-02-20 00:00"),
]
PRODUCTS = [("p1", "cat_a"), ("p2", "cat_b"), ("p3", "cat_c"), ("p4", None)]
CATEGORIES = [("cat_a", "home_goods"), ("cat_b", "garden_tools")]


def golden_model(spark: SparkSession) -> Model:
    frames = {
        "customers": [(c, u, None, None, s) for c, u, s in CUSTOMERS],
        "shop_orders": [
            (o, c, st, _ts(p), _ts(a), _ts(ca), _ts(de), None) for o, c, st, p, a, ca, de in ORDERS
        ],
        "order_items": [(o, p, _d(pr), _d(f)) for o, p, pr, f in ITEMS],
        "order_payments": [(o, _d(v)) for o, v in PAYMENTS],
        "order_reviews": [(r, o, s, _ts(t)) for r, o, s, t in REVIEWS],
        "products": PRODUCTS,
        "category_translation": CATEGORIES,
    }
    return Model.from_frames(
        {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()}
    )
