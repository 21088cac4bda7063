from __future__ import annotations

import hashlib
from collections import defaultdict

from orderlens.llm import jobs, lines
from tests.conftest import data_dir
from tests.llm.corpus import lowered, prose


def expected(rows: list[tuple[int | None, str | None]], min_docs: int = 5, min_chars: int = 40) -> list[tuple]:
    def key(line: str) -> str:
        return lowered(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else []:
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        own = (text or "").split("\n")
        left = [x for x in own if i is None or len(holders.get(key(x), ())) < min_docs or i == max(holders[key(x)])]
        out.append((i, len(own), len(own) - len(left), hashlib.sha256("\n".join(left).encode()).hexdigest()))
    return sorted(out, key=str)


def test_sample_documents_lose_the_same_lines(spark):
    for name in ("odd", "sf0.001"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()]
        assert sorted((tuple(r) for r in jobs.repeated_lines(spark, data_dir(name)).collect()), key=str) == expected(rows)


def test_a_line_over_many_ranges(spark):
    common, rare = prose(1, 12), prose(2, 12)
    rows = [(i, f"{common.upper() if i % 2 else common} \nown line {i}\n{common}") for i in range(300)]
    rows += [(1000 + i, f"{rare}\n\n" + "\n" * 70 + rare) for i in range(5)] + [(2000, None), (2001, ""), (None, common)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = lines.without_repeated_lines(df)
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in got.collect()), key=str) == expected(rows)


def test_other_columns_stay(spark):
    df = spark.createDataFrame([(1, "x", "k", 5)], "doc_id long, text string, keep string, version int")
    assert lines.without_repeated_lines(df).collect() == [(1, "x", "k", 5, 1, 0)]
    assert lines.without_repeated_lines(df.limit(0)).collect() == []
