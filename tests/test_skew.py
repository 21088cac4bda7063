"""Lookups keep every row, whichever way null keys take."""

from __future__ import annotations

from orderlens.operators.skew import lookup_join

from .compare import spark_rows


def test_null_keys_may_skip_the_join(spark):
    fact = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), (None, 4), ("zzz", 5)], "k string, v int")
    dim = spark.createDataFrame([("a", "A"), ("b", "B"), (None, "N")], "k string, name string")
    plain = spark_rows(lookup_join(fact, dim, "k").select("k", "v", "name"))
    assert spark_rows(lookup_join(fact, dim, "k", bypass_nulls=True).select("k", "v", "name")) == plain
    matched = lookup_join(fact, dim, "k", null_safe=True).where("k is null").select("name").collect()
    assert [r.name for r in matched] == ["N", "N"]
