from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orderlens.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """Root of one tree, and for each node its runs of siblings (with itself as None) on the way up."""
    ways, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, at in zip(ways, where):
            run = nodes[at - at % 8 : at - at % 8 + 8]
            way.append([None if k == at % 8 else one for k, one in enumerate(run)])
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        where = [at // 8 for at in where]
    return nodes[0], ways


def expected(leaves: list[tuple]) -> list[tuple]:
    parts = {}
    for part, key, leaf, claimed in sorted(leaves, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(part, []).append((key, leaf, claimed))
    trees = [tree([leaf for _, leaf, _ in rows]) for rows in parts.values()]
    root, upper = tree([subroot for subroot, _ in trees])
    out = []
    for rows, (subroot, ways), above in zip(parts.values(), trees, upper):
        for (key, leaf, claimed), way in zip(rows, ways):
            folded = claimed or leaf
            for run in way + above:
                folded = sha("".join(one or folded for one in run))
            proof = sha("".join(one for run in way + above for one in run if one))
            out.append((key, leaf, subroot, root, proof, folded, folded == root))
    return out


def rows(sizes: dict) -> list[tuple]:
    made = [(part, i * 7 % size, sha(f"{part}{i}"), None) for part, size in sizes.items() for i in range(size)]
    return [(p, k, leaf, sha("changed") if k % 3 == 0 else leaf if k % 3 == 1 else None) for p, k, leaf, _ in made]


@pytest.mark.parametrize("levels", [1, 2, 4])
@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, "b": 9, None: 1, "": 2}, {"b": 600, "é": 64, "z": 65, None: 3}, {str(i): 1 + i % 3 for i in range(75)}])
def test_equals_plain_trees(spark, sizes, levels):
    leaves = rows(sizes)
    table = spark.createDataFrame(leaves, "part string, id long, leaf string, claimed string").repartition(5)
    got = sorted(map(tuple, manifest.proven_rows(table, levels).collect()), key=str)
    assert got == sorted(expected(leaves), key=str)


def test_null_and_repeated_ids_extra_columns_and_no_rows(spark):
    leaves = [("a", None, sha("x"), None), ("a", None, sha("x"), None), ("a", 1, sha("z"), None), ("a", 1, sha("y"), sha("q")), (None, None, sha("x"), None)] * 3
    table = spark.createDataFrame([(*r, "clash", 1) for r in leaves], "part string, id long, leaf string, claimed string, tree string, place int")
    assert sorted(map(tuple, manifest.proven_rows(table, 1).collect()), key=str) == sorted(expected(leaves), key=str)
    assert manifest.proven_rows(table.limit(0)).collect() == []


def test_row_digest_tells_values_apart(spark):
    table = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("é", "-")], "x string, y string")
    found = [r[0] for r in table.select(manifest.row_digest(F.col("x"), F.col("y"))).collect()]
    assert found == [sha(t) for t in ("2:ab1:c", "1:a2:bc", "-3:abc", "0:3:abc", "2:é1:-")]
