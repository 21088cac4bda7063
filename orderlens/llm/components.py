"""Connected components of link tables, and spanning forests of links within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.storage import stored


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by the fewest that join the same ids: each id with its group's smallest."""
    if not len(a):
        return a, b
    ids, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = codes[: len(a)], codes[len(a) :]
    root = np.arange(len(ids))
    while True:
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return ids[moved], ids[root[moved]]


def components(links: DataFrame) -> DataFrame:
    """Give every id that occurs in ``links`` (a long, b long) its component's smallest id.

    Returns (id, component). Each round gives every vertex the least name among itself and its
    neighbours and keeps only links between different names. Names are one-to-one hashes of the
    ids, so the order is random and the graph shrinks by a constant factor a round even where it
    is one long chain. A hub's links are reduced before the shuffle. Null ids link with nothing.
    """
    links = links.where("a is not null and b is not null and a <> b")
    links = stored(links, "links")
    edges = stored(links.select(F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v")).distinct(), "links")
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    names = ids.select("id", F.xxhash64("id").alias("name"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("to"))
        least = stored(least, "names")
        names = names.join(least, names["name"] == least["u"], "left").select(
            "id", F.coalesce("to", "name").alias("name")
        )
        left, right = least.toDF("u", "left"), least.toDF("v", "right")
        edges = stored(
            edges.join(left, "u").join(right, "v").where("left <> right")
            .select(F.least("left", "right").alias("u"), F.greatest("left", "right").alias("v")).distinct(),
            "links",
        )
    names = stored(names, "names")
    smallest = names.groupBy("name").agg(F.min("id").alias("component"))
    return names.join(smallest, "name").select("id", "component")
