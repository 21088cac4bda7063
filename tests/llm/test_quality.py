from __future__ import annotations

from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from orderlens.llm import jobs, quality
from tests.conftest import data_dir
from tests.llm.corpus import WORD, prose


def expected(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(lines.values()) - len(lines), len(repeated), failed


def test_counts_of_sample_documents(spark):
    for name in ("odd", "sf0.001"):
        docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()
        got = jobs.quality_verdicts(spark, data_dir(name)).select("doc_id", *quality.COUNTS, "base_failed").collect()
        assert sorted(map(tuple, got), key=str) == sorted(((i, *expected(text)) for i, text in docs), key=str)


def test_counts_of_odd_texts(spark):
    texts = [None, "", "\n", "\n\n", "a\na", "a\n a\na ", "a b c a b c", "a a a a", "ü ü ü\nü ü ü", "x\n\nx\n", "<b>#1</b>", "w " * 3000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bounds string").coalesce(1)
    got = quality.text_counts(df).select(*quality.COUNTS, quality.base_failed()).collect()
    assert list(map(tuple, got)) == [expected(t) for t in texts]
    assert quality.text_counts(df.limit(0)).collect() == []


@pytest.mark.parametrize(("documents", "share", "error"), [(10, 0.01, 0.05), (500, 0.01, 0.01), (2000, 0.02, 0.05), (400, 0.01, 0.0179)])
def test_binomial_bound(documents, share, error):
    k = quality.most_rejections(documents, share, error)
    at_most = [sum(comb(documents, j) * share**j * (1 - share) ** (documents - j) for j in range(n + 1)) for n in range(k + 2)]
    assert at_most[k + 1] > error and (k < 0 or at_most[k] <= error)


def test_cutoffs_keep_good_documents(spark):
    noisy = [(i, prose(i, 60) + " #" * 200, "s", 0) for i in range(50)]
    good = [(100 + i, prose(100 + i, 60), "s", 1) for i in range(900)]
    few = [(2000 + i, prose(i, 60) + " #" * 200, None, i % 2) for i in range(20)]
    counted = quality.text_counts(spark.createDataFrame([*noisy, *good, *few], "doc_id long, text string, stratum string, quality int"))
    cutoffs = quality.fit_cutoffs(counted)
    # The stratum with 20 labelled rows proves nothing, so it gets no cutoff.
    assert {stratum for stratum, _ in cutoffs} == {"s"} and ("s", "symbols") in cutoffs
    kept = quality.judged(counted, cutoffs).groupBy("stratum", "quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    assert {(r.stratum, r.quality): r.share for r in kept.collect() if r.stratum} == {("s", 0): 0.0, ("s", 1): 1.0}


def test_all_rules_together_keep_their_promise(spark):
    # Each measure is high in 0.8 % of good rows, always others, so no two rules may be used.
    def row(i: int, kind: int, quality: int) -> tuple:
        return ("s", quality, 1000, 5000, 2000 if kind == 0 else 0, 500 if kind == 1 else 0, 500 if kind == 2 else 0, i)

    good = [row(i, i % 125, 1) for i in range(20_000)]
    bad = [row(i, i % 3, 0) for i in range(900)]
    counted = spark.createDataFrame([*good, *bad], "stratum string, quality int, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, id long")
    cutoffs = quality.fit_cutoffs(counted)
    kept = quality.judged(counted, cutoffs).where("quality = 1").agg(F.avg((~F.col("kept")).cast("int"))).first()[0]
    assert len(cutoffs) == 1 and 0 < kept <= 0.01
