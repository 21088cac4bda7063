from __future__ import annotations

from itertools import combinations

import pytest

from orderlens.llm import jobs, near_text
from tests.conftest import data_dir
from tests.llm.corpus import WORD, lowered, prose, smallest_reachable


def shingles(text: str | None, length: int) -> set[tuple[str, ...]]:
    words = WORD.findall(lowered(text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))}


def expected(rows: list[tuple[int, str | None]], length: int, percent: int) -> list[tuple]:
    sets = [(i, shingles(text, length)) for i, text in rows]
    filled = [(i, s) for i, s in sets if s and i is not None]
    links = [(a, b) for (a, x), (b, y) in combinations(filled, 2) if 100 * len(x & y) >= percent * len(x | y)]
    of = smallest_reachable({i for i, _ in rows if i is not None}, links)
    return sorted(((i, len(s), of.get(i), of.get(i) == i) for i, s in sets), key=str)


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select("doc_id", "n_shingles", "component_id", "kept").collect()), key=str)


def edited(text: str, places: list[int]) -> str:
    words = text.split()
    for place in places:
        words[place] = f"other{place}"
    return " ".join(words)


@pytest.fixture
def small_nodes(monkeypatch):
    """Nodes and blocks so small that few rows already need deeper levels and paired blocks."""
    monkeypatch.setattr(near_text, "NODE_ROWS", 4)


def rows_with_copies() -> list[tuple[int, str | None]]:
    rows: list[tuple[int, str | None]] = []
    for k in range(12):
        base = prose(k, 120)
        rows += [(100 * k + 7, base), (100 * k + 3, base.upper()), (100 * k + 5, edited(base, [60])), (100 * k + 9, edited(base, [20, 90]))]
    chain = prose(99, 200)
    rows += [(5000 + i, edited(chain, [10 * j for j in range(i)])) for i in range(15)]
    return [*rows, (9001, None), (9002, ""), (9003, " \n\t"), (9004, "two words"), (9005, "Two  words"), (9006, "one"), (9007, "ünï one")]


def test_groups_match_all_pairs(spark, small_nodes):
    rows = rows_with_copies()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(near_text.near_duplicates(df, 3, 85)) == expected(rows, 3, 85)


def test_sample_documents_match_all_pairs(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text").collect()]
    assert found(jobs.near_duplicate_documents(spark, data_dir("sf0.001"))) == expected(rows, 3, 85)


def test_repeated_ids_and_other_columns(spark):
    text = prose(1, 60)
    rows = [(4, text, 1, "a"), (4, text, 2, "b"), (2, text, 3, "c"), (None, text, 4, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component long, cell string")
    assert found(near_text.near_duplicates(df)) == sorted([(4, 56, 2, False), (4, 56, 2, False), (2, 56, 2, True), (None, 56, None, True)], key=str)


def test_empty_table(spark):
    assert found(near_text.near_duplicates(spark.createDataFrame([], "doc_id long, text string"))) == []
