"""Exact rounding of ratios."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderlens.functions import round_ratio


@pytest.mark.parametrize(
    ("num", "den", "expected"),
    [
        ("90071992547409.93", 1, "90071992547409.93"),
        ("92233720368547759.00", 1, "92233720368547759.00"),
        ("-0.05", 10, "-0.01"),
        ("0.05", -10, "-0.01"),
        ("0.04", 10, "0.00"),
        ("1.00", 0, None),
    ],
)
def test_round_ratio(spark, num, den, expected):
    row = spark.range(1).select(round_ratio(F.lit(D(num)).cast("decimal(38,2)"), F.lit(den), num_scale=2)).first()
    assert row[0] == (expected and D(expected))
