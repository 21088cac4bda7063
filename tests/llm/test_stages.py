"""Stages of the corpus pipeline, each on rows made up for the test, and columns under the stages' own names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import language, lines, quality
from tests.llm.corpus import SYLLABLES, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SHARED = "A line that many of these documents share, long enough to count."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"{prose(i, 60, SYLLABLES['aa' if i % 2 else 'bb'])}\n{SHARED}", "aa" if i % 2 else "bb", "web" if i % 3 else "books") for i in range(120)]
    rows += [(500, prose(1, 60), "aa", "web"), (501, prose(1, 60) + " more", None, "web"), (502, None, "aa", None), (503, "", None, "web"), (504, "12 34", "bb", "web")]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], COLUMNS)


def stage(spark, name, docs):
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    return out, {r.doc_id: r for r in out.collect()}


def test_language_stage_drops_texts_without_letters(spark, docs):
    out, kept = stage(spark, "language", docs)
    assert out.columns == docs.columns
    assert not {502, 503, 504} & kept.keys() and len(kept) >= 115
    assert all(r.lang is not None for r in kept.values())


def test_lines_stage_keeps_one_copy(spark, docs):
    out, kept = stage(spark, "lines", docs)
    assert out.columns == docs.columns and len(kept) == 125
    assert [i for i, r in kept.items() if SHARED in (r.text or "")] == [119]
    assert kept[5].n_chars == len(kept[5].text) and kept[502].text is None


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs):
    out, kept = stage(spark, "near duplicates", docs.where("doc_id >= 500 or doc_id < 3"))
    assert out.columns == docs.columns and kept.keys() == {0, 1, 2, 502, 503, 504}


def test_mixture_stage_takes_from_every_source(spark, docs):
    out, kept = stage(spark, "mixture", docs)
    assert out.columns == docs.columns and {r.source for r in kept.values()} >= {"web", "books"}


def test_stages_on_no_documents(spark, docs):
    for name in ("language", "lines", "near duplicates", "mixture"):
        assert stage(spark, name, docs.limit(0))[1] == {}


def test_columns_under_the_operators_names_give_way(spark, docs):
    clashing = docs.select("*", *[F.lit("old").alias(name) for name in ("lang_pred", "score", "rejected", "n_lines", "n_dropped", *quality.COUNTS)])
    model = language.fit_languages(clashing)
    assert {r.score for r in language.identified(clashing, model).select("score").collect()} != {"old"}
    assert lines.without_repeated_lines(clashing).select("n_lines").where("doc_id = 5").first()[0] == 2
    assert quality.text_counts(clashing).select("n_words").where("doc_id = 504").first()[0] == 2
