from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.llm import jobs, mix
from tests.conftest import data_dir
from tests.llm.corpus import WORD, prose


def targets(spark, sizes: dict, **options) -> dict:
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    return {r.source: round(r.target, 6) for r in mix.source_targets(rows, **options).collect()}


def test_targets_follow_weights(spark):
    assert targets(spark, {"a": 500, "b": 200, "c": 100}) == {"a": 500.0, "b": 200.0, "c": 100.0}
    # a stops at 3 x 10; the other 770 are shared 2 : 1.
    assert targets(spark, {"a": 10, "b": 500, "c": 290}) == {"a": 30.0, "b": 513.333333, "c": 256.666667}
    # c and the null source are small: c stops at 30 and null at 3, both before a and b share the rest 5 : 2.
    assert targets(spark, {"b": 700, "a": 700, "c": 10, None: 1}) == {"a": 984.285714, "b": 393.714286, "c": 30.0, None: 3.0}


# Whole documents are taken, so a source of few documents may miss its target by more.
@pytest.mark.parametrize(("name", "miss"), [("odd", 0.15), ("sf0.01", 0.1), ("sf0.1", 0.02)])
def test_sources_come_near_their_targets(spark, name, miss):
    docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet")
    got = jobs.source_mixture(spark, data_dir(name)).toPandas()
    assert len(got) == docs.count()
    sizes = docs.select("doc_id", "text").toPandas()
    words = sizes["text"].map(lambda t: len(WORD.findall(t or "")))
    assert sorted(words) == sorted(got["size"])
    assert (got["taken"] <= 3 * got["size"]).all() and (got["taken"] % got["size"].clip(lower=1) == 0).all()
    for _, rows in got.groupby("source", dropna=False):
        assert rows["source_size"].nunique() == 1 and rows["source_size"].iloc[0] == rows["size"].sum()
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= miss * rows["target"].iloc[0]
    again = jobs.source_mixture(spark, data_dir(name)).toPandas()
    columns = list(got.columns)
    assert got.sort_values(columns, ignore_index=True).equals(again.sort_values(columns, ignore_index=True))


def test_mixed_documents_repeat_whole_rows(spark):
    rows = [(i, prose(i, 20), "a" if i < 5 else "b", i, "x") for i in range(200)] + [(300, None, "a", 1, "x"), (None, "one", None, 1, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long, _ticket string")
    mixed = mix.mixed_documents(df)
    assert mixed.columns == df.columns
    # Source a holds little, so its five documents are each taken three times.
    assert {r["doc_id"]: r["n"] for r in mixed.where("source = 'a'").groupBy("doc_id").agg(F.count("*").alias("n")).collect()} == dict.fromkeys(range(5), 3)
    assert mix.mixed_documents(df.limit(0)).count() == 0
