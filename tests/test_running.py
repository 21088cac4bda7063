"""The bucketed running total equals an ordinary single-window running total."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.running import descending_running_total

money = st.one_of(
    st.none(),
    st.sampled_from([Decimal("0.00"), Decimal("1.00"), Decimal("-3.50"), Decimal("250.00")]),
    st.decimals(min_value=Decimal("-1000000"), max_value=Decimal("1000000"), places=2, allow_nan=False, allow_infinity=False),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(money, min_size=0, max_size=60))
def test_matches_plain_window(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    got = {
        r["value"]: (r["rows"], r["running_total"], r["grand_total"])
        for r in descending_running_total(df, "v").collect()
    }
    w = Window.orderBy(F.col("v").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    plain = df.where(F.col("v").isNotNull()).select(
        "v", F.sum("v").over(w).alias("run"), F.sum("v").over(Window.partitionBy()).alias("total")
    )
    expected = {}
    for r in plain.collect():
        n = expected.get(r["v"], (0,))[0] + 1
        expected[r["v"]] = (n, r["run"], r["total"])
    assert got == expected
