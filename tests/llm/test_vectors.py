from __future__ import annotations

import numpy as np

from orderlens.llm import jobs, vectors
from tests.conftest import data_dir
from tests.llm.corpus import smallest_reachable


def expected(rows: list[tuple]) -> list[tuple]:
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v in good])
    ids = np.array([i for i, _ in good])
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))
    links = list(zip(ids[a].tolist(), ids[b].tolist(), strict=True))
    of = smallest_reachable({i for i, _ in rows if i is not None}, links)
    counts = np.bincount(np.concatenate([a, b]), minlength=len(ids))
    n = dict(zip(ids.tolist(), counts.tolist(), strict=True))
    return sorted((i, n.get(i, 0), of[i], of[i] == i) for i, _ in rows)


def found(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select("vec_id", "n_links", "component_id", "kept").collect())


def test_sample_vectors_match_all_pairs(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert found(jobs.near_duplicate_vectors(spark, data_dir("sf0.01"))) == expected(rows)


def test_groups_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAST_SHARDS", 2)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    near = np.vstack([c + 0.05 * rng.normal(size=(size, 16)) for c, size in zip(centres, [300, *[20] * 39], strict=True)])
    rows: list[tuple] = [(i, v.tolist()) for i, v in enumerate(near)]
    rows += [(5000 + k, rows[3][1]) for k in range(30)]
    rows += [(6000, None), (6001, []), (6002, [0.0] * 16), (6003, [1.0, None]), (6004, [float("nan"), 1.0]), (6005, [float("inf"), 1.0])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, copies int, v string").repartition(5)
    assert found(vectors.near_vectors(df)) == expected(rows)
    assert found(vectors.near_vectors(df.limit(0))) == []
