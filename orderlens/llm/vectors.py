"""Near-duplicate embeddings by cosine, found with one small-world graph per shard.

Equal vectors are folded into one first. Every distinct vector is then looked up in every shard's
graph. Each graph is audited when it is built: vectors at exactly the wanted cosine from its
members must lead back to them. The beam widens until they do, or until the whole shard is
compared, and is stored with the graph. A query whose beam holds nothing but links goes on to the whole
shard too, so large groups lose no links. Each link is checked in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.storage import stored
from .components import components, spanning_forest
from .graph import Graph, build, search

LEAST_SHARDS = 8
SHARD_ROWS = 16384
QUERY_ROWS = 32768
BEAMS = (8, 12, 16, 24, 32, 48, 96, 192)
AUDIT_QUERIES = 256
AUDIT_RECALL = 0.995


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``least`` and group them over links.

    Takes vec_id and embedding (array of numbers); other columns are ignored. Returns vec_id,
    n_links (other rows linked directly), component_id (smallest vec_id reachable) and kept
    (vec_id is that one), one row per input row. A vector that is null, empty or zero, or holds a
    null or non-finite number, links with nothing; so do vectors of different lengths. A row with
    a null vec_id links with nothing and is kept.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    usable = F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    keys = [F.when(usable, F.xxhash64("v")).alias("h1"), F.when(usable, F.xxhash64(F.lit(1), "v")).alias("h2")]
    keyed = stored(rows.select("vec_id", "v", *keys), "vectors")
    classes = keyed.where("h1 is not null and vec_id is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v")
    )
    classes = stored(classes.withColumn("dims", F.size("v")), "distinct_vectors")
    found = stored(_linked(classes, least), "vector_links")

    grouped = components(found.where("b is not null").select("a", "b"))
    links = found.where("b is null").groupBy(F.col("a").alias("linked")).agg(F.sum("n_links").alias("n_links"))
    known = classes.join(links, classes["rep"] == links["linked"], "left").join(grouped, classes["rep"] == grouped["id"], "left")
    known = known.select("h1", "h2", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return keyed.join(known, ["h1", "h2"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _linked(classes: DataFrame, least: float) -> DataFrame:
    """Rows (a, null, n): n linked rows found for a in one shard; rows (a, b, null): links that join all linked vectors."""
    total = classes.count()
    shards, blocks = max(LEAST_SHARDS, -(-total // SHARD_ROWS)), max(1, -(-total // QUERY_ROWS))
    member = classes.select("dims", F.pmod(F.xxhash64("rep", F.lit(7)), F.lit(shards)).cast("int").alias("shard"), "rep", "copies", "v")

    def index(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rep")
        order = np.random.default_rng(5).permutation(rows.num_rows)
        raw = _matrix(rows)[order]
        graph = build(_unit(raw).astype(np.float32))
        return pa.table(
            {
                "dims": rows["dims"][:1], "shard": rows["shard"][:1], "rep": [rows["rep"].to_numpy()[order].tobytes()],
                "copies": [rows["copies"].to_numpy()[order].tobytes()], "raw": [raw.tobytes()], "beam": [audited_beam(graph, least)],
                "sizes": [graph.sizes], "links": [[x.tobytes() for x in graph.links]],
            },
            schema=shape,
        )

    shape = pa.schema([("dims", pa.int32()), ("shard", pa.int32()), *((n, pa.binary()) for n in ("rep", "copies", "raw")), ("beam", pa.int32()), ("sizes", pa.list_(pa.int32())), ("links", pa.list_(pa.binary()))])
    graphs = stored(
        member.groupBy("dims", "shard").applyInArrow(index, "dims int, shard int, rep binary, copies binary, raw binary, beam int, sizes array<int>, links array<binary>"), "vector_graphs"
    )

    def answer(graph: pa.Table, queries: pa.Table) -> pa.Table:
        out = [pa.table({"a": [], "b": [], "n_links": []}, schema=links_shape)]
        if graph.num_rows and queries.num_rows:
            own = graph.to_pylist()[0]
            raw = np.frombuffer(own["raw"], np.float64).reshape(-1, own["dims"])
            unit = _unit(raw)
            links = [np.frombuffer(x, np.int32).reshape(size, -1) for x, size in zip(own["links"], own["sizes"], strict=True)]
            members = Graph(unit.astype(np.float32), own["sizes"], links)
            ids, copies = np.frombuffer(own["rep"], np.int64), np.frombuffer(own["copies"], np.int64)
            asked, rep = _unit(_matrix(queries)), queries["rep"].to_numpy()
            total, a, b = np.zeros(len(rep), np.int64), [rep[:0]], [rep[:0]]
            for query, hit in linked_pairs(members, own["beam"], unit, asked, least):
                other = rep[query] != ids[hit]
                query, hit = query[other], hit[other]
                total += np.bincount(query, copies[hit], len(rep)).astype(np.int64)
                forest = spanning_forest(rep[query], ids[hit])
                a.append(forest[0])
                b.append(forest[1])
            some = np.flatnonzero(total)
            forest = spanning_forest(np.concatenate(a), np.concatenate(b))
            out.append(pa.table([pa.array(rep[some]), pa.nulls(len(some), pa.int64()), pa.array(total[some])], schema=links_shape))
            out.append(pa.table([pa.array(forest[0]), pa.array(forest[1]), pa.nulls(len(forest[0]), pa.int64())], schema=links_shape))
        return pa.concat_tables(out)

    links_shape = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n_links", pa.int64())])
    block = F.pmod(F.xxhash64("rep", F.lit(8)), F.lit(blocks)).cast("int")
    asked = classes.select("dims", "rep", "v", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    indexed = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["dims", "shard", "block"]
    return indexed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(answer, "a long, b long, n_links long")


def audited_beam(graph: Graph, least: float) -> int:
    """The narrowest beam that finds enough members from ``least`` away; 0 if none much shorter than the shard does."""
    return next((beam for beam in BEAMS if 4 * beam < len(graph.vectors) and _recall(graph, least, beam) >= AUDIT_RECALL), 0)


def linked_pairs(graph: Graph, beam: int, unit: np.ndarray, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, member) with a cosine of at least ``least``, by a search of this beam (0: by comparing all)."""
    approximate = np.float32(least - 1e-5)
    rest = np.arange(len(queries))
    if beam:
        found, near = search(graph, queries.astype(np.float32), beam)
        full = near[:, -1] >= approximate
        query, place = np.nonzero((near >= approximate) & ~full[:, None])
        yield _exact(unit, queries, query, found[query, place], least)
        rest = np.flatnonzero(full)
    for part in np.array_split(rest, len(rest) * len(unit) // 4_000_000 + 1):
        query, hit = np.nonzero(queries[part].astype(np.float32) @ graph.vectors.T >= approximate)
        yield _exact(unit, queries, part[query], hit, least)


def _recall(graph: Graph, least: float, beam: int) -> float:
    """Share of members found from vectors that lie just at the wanted cosine from them."""
    random = np.random.default_rng(9)
    member = random.integers(0, len(graph.vectors), AUDIT_QUERIES)
    own = graph.vectors[member].astype(float)
    aside = random.normal(size=own.shape)
    aside -= (aside * own).sum(axis=1, keepdims=True) * own
    moved = least * own + np.sqrt(1 - least**2) * _unit(aside)
    found, near = search(graph, moved.astype(np.float32), beam)
    # A full beam of links counts as found, since such queries are compared with the whole shard.
    return float(((found == member[:, None]).any(axis=1) | (near[:, -1] >= least)).mean())


def _exact(unit: np.ndarray, queries: np.ndarray, query: np.ndarray, hit: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    parts = range(0, len(query), 100_000)
    cosine = [np.einsum("ij,ij->i", queries[query[i : i + 100_000]], unit[hit[i : i + 100_000]]) for i in parts]
    good = np.concatenate([np.zeros(0), *cosine]) >= least
    return query[good], hit[good]


def _matrix(rows: pa.Table) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy() for chunk in rows["v"].chunks]).reshape(rows.num_rows, -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
