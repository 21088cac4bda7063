from __future__ import annotations

import numpy as np

from orderlens.llm import jobs, toxicity
from tests.conftest import data_dir
from tests.llm.corpus import prose


def test_learns_from_toxic_and_unlabelled_rows(spark):
    # Made-up insults mark the toxic texts; most toxic texts have no label.
    bad = ["grobnak", "vilzor", "snurf", "plokkit"]
    docs = [(i, prose(i, 40) + (f" {bad[i // 20 % 4]} {bad[(i // 20 + 1) % 4]} {bad[(i // 20 + 2) % 4]}" if i % 20 == 0 else "")) for i in range(3000)]
    labels = [(i, int(i % 20 == 0)) for i in range(0, 3000, 3)] + [(None, 1), (1, None)]
    table = spark.createDataFrame([*docs, (None, None), (9000, "")], "doc_id long, text string")
    model = toxicity.fit_toxicity(table.where("doc_id % 7 <> 0"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    for row in toxicity.toxicity_scores(table, model).collect():
        toxic = row.doc_id is not None and row.doc_id < 9000 and row.doc_id % 20 == 0
        assert row.predicted == int(toxic) == int(row.score >= 0.5), row


def test_nothing_labelled_toxic(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for labels in ([], [(1, 0)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.toxicity_scores(docs, model).collect() == [(1, 0.0, 0)]


def test_corrected_risk_finds_the_hidden_positives():
    rng = np.random.default_rng(1)
    positive = rng.random((500, 3)) < [0.9, 0.5, 0.5]
    unlabelled = np.vstack([rng.random((300, 3)) < [0.9, 0.5, 0.5], rng.random((700, 3)) < [0.05, 0.5, 0.5]])
    weights, bias = toxicity.fit_nonnegative(positive.astype(float), unlabelled.astype(float), 0.3)
    assert weights[0] + bias > 0 > bias and abs(weights[1:]).max() < 0.5 * weights[0]


def test_held_out_documents(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").where("toxic is not null")
    got = jobs.toxicity_by_document(spark, data_dir("sf0.1")).join(labels, "doc_id").where("held_out")
    counts = got.selectExpr("count_if(toxic = 1) toxic", "count_if(toxic = 1 and predicted = 1) hits", "count_if(toxic = 0) clean", "count_if(toxic = 0 and predicted = 1) wrong").first()
    # Some labelled texts hold nothing to tell them by.
    assert counts.hits >= 0.8 * counts.toxic > 0 and counts.wrong <= 0.02 * counts.clean
