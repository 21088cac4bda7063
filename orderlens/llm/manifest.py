"""Tamper-evident manifests: a hash tree with eight branches over all rows of a data set.

Every part of the data (say, a language) has a tree over its rows in order, and one more tree joins
the parts' roots. A row is proven by its siblings' digests on the way to the root, so a reader
can check one row without the others.

No task ever holds a whole tree. Rows are numbered by range, and each run of ``FAN ** levels``
rows is a superblock that one task can hold. Superblocks are reduced to their heads, heads to
theirs, up to the root. On the way back, each superblock meets the few outer nodes that its rows
need in one cogroup, where its own levels are built, joined to the outer ones and folded.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.storage import stored

FAN = 8
_HEADS = "tree string, place long, size long, digest string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as text behind its length in bytes and a colon, or ``-`` for a null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proven_rows(leaves: DataFrame, levels: int = 4) -> DataFrame:
    """Prove every leaf against the root, and fold the digest that a reader claims for it.

    ``leaves`` has part, id, leaf (a digest) and claimed (the digest of the row as a reader now
    has it; null if it is the leaf). Parts are ordered as text with null first, and leaves by id
    with null first, then by digest. Returns id, leaf, subroot (of its part), root, proof_sha256
    (of the siblings' digests from the leaf up, left to right), folded_root (what the claimed
    digest gives with those siblings) and verified (whether that is the root), one row per leaf.
    Equal leaves under one id are neighbours with proofs of their own. Without leaves there is no row.
    """
    # Keeps null apart from an empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), "id", F.col("leaf").alias("digest"), F.nullif("claimed", "leaf").alias("claimed"))
    storeys = _storeys(_placed(rows, "id", "digest"), levels)
    parts = storeys[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest")
    upper = _storeys(_placed(parts, "part"), levels)

    no_siblings = F.array().cast("array<string>")
    outer = upper[-1].select("tree", "place", no_siblings.alias("before"), no_siblings.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[1:-1]):
        outer = _paths(nodes, outer, levels)
    subroots = _paths(upper[0], outer, levels, keep="part")
    outer = subroots.select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(storeys[1:-1]):
        outer = _paths(nodes, outer, levels)
    return _exchanged(storeys[0], stored(outer, "outer_nodes"), levels)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Number each tree's nodes from 0 in the given order, and add the tree's size.

    The order is made by ranges, so a large tree is spread over tasks; the few rows that say
    where a tree goes on are one for each tree and range.
    """
    # Numbered first, so that even rows equal in all columns can part into ranges.
    rows = stored(nodes.withColumn("_row", F.monotonically_increasing_id()), "tree_rows")
    keys = ["tree", *order, "_row"]
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row").withColumn("at", F.monotonically_increasing_id()), "tree_ranges")
    ranged = ranged.withColumn("range", F.shiftright("at", 33))
    runs = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "range", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranged.join(runs, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _storeys(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the heads of their superblocks, those heads' heads and so on to one node a tree."""

    def head(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        first = block.iloc[0]
        top = _levels(block["digest"].tolist(), _height(first["size"], levels))[-1]
        size = -(-first["size"] // FAN**levels)
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["place"] // FAN**levels], "size": [size], "digest": top})

    storeys, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(storeys) == 1 or largest > 1:
        below = storeys[-1].select("tree", "place", "size", "digest")
        storeys.append(stored(below.groupBy("tree", _block(levels)).applyInPandas(head, _HEADS), "tree_heads"))
        largest = -(-largest // FAN**levels)
    return storeys


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / FAN**levels).alias("block")


def _paths(nodes: DataFrame, outer: DataFrame, levels: int, keep: str | None = None) -> DataFrame:
    """Each node's siblings on the way to the root, given those of its superblock's head."""
    kept = [keep] if keep else []

    def joined(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        paths = _siblings(block, above, levels)
        found = block[["tree", "place", *kept, "digest"]].assign(before=[[b for b, _ in path] for path in paths], after=[[a for _, a in path] for path in paths])
        return found.assign(subroot=above["subroot"].iloc[0], root=above["root"].iloc[0])

    names = "".join(f"{name} string, " for name in kept)
    schema = f"tree string, place long, {names}digest string, before array<string>, after array<string>, subroot string, root string"
    found = _cogrouped(nodes.select("tree", "place", "size", "digest", *kept), outer, levels).applyInPandas(joined, schema)
    return found if keep else found.drop("digest")


def _exchanged(leaves: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """Finish every superblock of leaves: build its levels, join the outer ones, fold and compare."""

    def finished(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        paths, root = _siblings(block, above, levels), above["root"].iloc[0]
        claimed = block["claimed"].where(block["claimed"].notna(), block["digest"])
        folded = [_folded(digest, path) for digest, path in zip(claimed, paths)]
        return pd.DataFrame({
            "id": block["id"], "leaf": block["digest"], "subroot": above["subroot"].iloc[0], "root": root,
            "proof_sha256": [_digest("".join(b + a for b, a in path)) for path in paths],
            "folded_root": folded, "verified": [one == root for one in folded],
        })

    schema = f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _cogrouped(leaves, outer, levels).applyInPandas(finished, schema)


def _cogrouped(nodes: DataFrame, outer: DataFrame, levels: int):
    return nodes.groupBy("tree", _block(levels)).cogroup(outer.groupBy("tree", F.col("place").alias("block")))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _height(size: int, levels: int) -> int:
    """Levels to build above a superblock's nodes, in a tree of ``size`` nodes."""
    return next((height for height in range(levels) if FAN**height >= size), levels)


def _levels(digests: list[str], height: int) -> list[list[str]]:
    """A superblock's nodes, level by level; the last run of a level may be short, even one node."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def _siblings(block: pd.DataFrame, above: pd.DataFrame, levels: int) -> list[list[tuple[str, str]]]:
    """For each node of a sorted superblock: the digests before and after it, level by level to the root."""
    paths = [list(zip(above["before"].iloc[0], above["after"].iloc[0]))]
    for level in reversed(_levels(block["digest"].tolist(), _height(block["size"].iloc[0], levels))[:-1]):
        paths = [[_beside(level, i), *paths[i // FAN]] for i in range(len(level))]
    return paths


def _beside(level: list[str], i: int) -> tuple[str, str]:
    first = i - i % FAN
    return "".join(level[first:i]), "".join(level[i + 1 : first + FAN])


def _folded(digest: str, path: list[tuple[str, str]]) -> str:
    for before, after in path:
        digest = _digest(before + digest + after)
    return digest
