"""Near-duplicate documents by a chosen-path set similarity join.

Each document is the set of its word shingles. In each of several independent trees it walks
down a path: at every node it takes the shingle that hashes lowest under a hash drawn for that
node. Two sets of similarity J take the same branch with probability J, so similar documents
keep meeting and others part. A node that is small enough is compared exhaustively by short
sketches; a larger one branches further. Documents that may be alike are then compared on their
full sets, and links join documents into groups.

Exact copies are folded into one representative first. A group that stays large, however deep
it is branched, is cut into blocks and every pair of blocks is compared, so no link is given up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.storage import stored
from .blocks import mixed, shingle_sets, text_blocks, whole_groups
from .components import components, spanning_forest

# Eight trees of three levels bring together two sets of similarity 0.85 with probability
# 0.9999997 when their node is small at once and 0.9995 when all three levels are needed.
TREES = 8
LEVELS = 3
NODE_ROWS = 1024
SKETCH_BINS = 128
# Over four standard errors of a similarity estimated from 128 bins.
SKETCH_MARGIN = 0.15


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links) and kept (doc_id is that one), one
    row per input row. A document with fewer words than a shingle has its whole sequence as its
    only one; one without words, or with a null text, links with nothing. A null doc_id links with
    nothing and is kept, its component_id null. Rows that repeat a doc_id share its component.
    """
    signed = stored(_signatures(docs, shingle_words), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep")), "classes")
    of_class = [filled["doc_id"] == classes["rep"], filled["set_a"] == classes["set_a"], filled["set_b"] == classes["set_b"]]
    reps = filled.join(classes, of_class)
    reps = stored(reps.select("rep", classes["set_a"], classes["set_b"], "sketch", "nodes").dropDuplicates(["rep", "set_a", "set_b"]), "representatives")

    maybe = components(_likely_links(reps, percent / 100 - SKETCH_MARGIN))
    links = _checked_links(docs, maybe, shingle_words, percent)
    # A repeated doc_id with different texts joins the classes of those texts.
    same = filled.join(classes, ["set_a", "set_b"]).where("doc_id <> rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    grouped = components(links.unionByName(same))
    return signed.join(grouped, signed["doc_id"] == grouped["id"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                values, bounds = shingle_sets(block, shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.stop - block.first), *signature_columns(values, bounds)],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "nodes"],
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, nodes array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def signature_columns(values: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Per set: its size, two hashes of the whole set, a sketch, and its node at each level of each tree."""
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    starts, counts = bounds[full], sizes[full]
    whole = np.zeros((2, len(sizes)), np.uint64)
    sketch = np.zeros((len(sizes), SKETCH_BINS), np.uint8)
    nodes = np.zeros((len(sizes), TREES * LEVELS), np.uint64)
    if len(full):
        for k in range(2):
            whole[k, full] = np.add.reduceat(mixed(values, 11 + 3 * k), starts)
        for tree in range(TREES):
            path = np.full(len(full), mixed(np.array([tree + 1], np.uint64), 17)[0])
            for level in range(LEVELS):
                lowest = np.minimum.reduceat(mixed(values ^ np.repeat(path, counts), 20), starts)
                path = mixed(path + lowest * np.uint64(3), 23)
                nodes[full, tree * LEVELS + level] = path
        spread = mixed(values, 26)
        place = np.repeat(full.astype(np.uint64), counts) * np.uint64(SKETCH_BINS) + (spread & np.uint64(SKETCH_BINS - 1))
        order = np.sort((place << np.uint64(40)) | (spread >> np.uint64(24)))
        place = order >> np.uint64(40)
        least = np.concatenate([[True], place[1:] != place[:-1]])
        sketch.reshape(-1)[place[least].astype(np.int64)] = (order[least] & np.uint64(0xFFFFFF)) % np.uint64(255) + np.uint64(1)
    return [
        pa.array(sizes.astype(np.int64)),
        *(pa.array(w.view(np.int64)) for w in whole),
        pa.array([row.tobytes() for row in sketch], pa.binary()),
        pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * (TREES * LEVELS)), pa.array(nodes.reshape(-1).view(np.int64))),
    ]


def _likely_links(reps: DataFrame, least: float) -> DataFrame:
    """Links that join all representatives which a shared node's sketches call similar."""
    trees = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.slice("nodes", t * LEVELS + 1, LEVELS)))
    walks = reps.select("rep", trees.alias("path"))
    large: list[DataFrame] = []
    for level in range(LEVELS):
        step = F.col("path")[level]
        sized = walks.groupBy(step.alias(f"node{level}")).agg(F.count(F.lit(1)).alias(f"rows{level}"))
        large.append(stored(sized.where(F.col(f"rows{level}") > NODE_ROWS), "nodes"))
        if large[-1].isEmpty():
            break
        walks = walks.join(large[-1], step == F.col(f"node{level}"), "left_semi")
    left = reps.select("rep", "sketch", trees.alias("path"))
    cells = []
    for level, above in enumerate(large):
        step = F.col("path")[level]
        in_large = step == F.col(f"node{level}")
        cells.append(left.join(above, in_large, "left_anti").select("rep", "sketch", step.alias("cell")))
        left = left.join(above, in_large)
    if len(large) == LEVELS:
        cells.append(_paired_cells(left, F.col(f"node{LEVELS - 1}"), F.col(f"rows{LEVELS - 1}"), F.lit(NODE_ROWS), ["rep", "sketch"]))
    cells = reduce(DataFrame.unionByName, cells)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "cell"):
            ids = batch.column("rep").to_numpy()
            flat = b"".join(batch.column("sketch").to_pylist())
            yield _as_links(*alike(batch.column("cell").to_numpy(), ids, np.frombuffer(flat, np.uint8).reshape(len(ids), -1), least))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def alike(cells: np.ndarray, ids: np.ndarray, sketches: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the ids whose sketches agree on ``least`` of their bins within a cell."""
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    ends = np.repeat(np.append(starts[1:], len(cells)), np.diff(np.append(starts, len(cells))))
    left, found_a, found_b, step = np.arange(len(cells)), [ids[:0]], [ids[:0]], 1
    while True:
        left = left[left + step < ends[left]]
        if not len(left):
            break
        for part in np.array_split(left, len(left) // 50_000 + 1):
            a, b = sketches[part], sketches[part + step]
            same = np.count_nonzero((a == b) & (a != 0), axis=1)
            used = np.count_nonzero(a | b, axis=1)
            hits = part[same >= least * used]
            found_a.append(ids[hits])
            found_b.append(ids[hits + step])
        step += 1
    return spanning_forest(np.concatenate(found_a), np.concatenate(found_b))


def _paired_cells(df: DataFrame, group: F.Column, rows: F.Column, block: F.Column, keep: list[str]) -> DataFrame:
    """Deal each group's rows into cells so that every two rows of a group meet in one.

    A group of at most ``block`` rows is one cell. A larger one is cut into blocks by hash, and
    each pair of blocks is a cell.
    """
    blocks = F.greatest(F.ceil(rows / block), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("rep", F.lit(5)), F.col("_blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda j: (j != F.col("_own")) | (F.col("_blocks") == 1))
    cells = F.transform(others, lambda j: F.xxhash64("_group", F.least(j, "_own"), F.greatest(j, "_own")))
    return (
        df.select(*keep, group.alias("_group"), blocks.alias("_blocks"))
        .withColumn("_own", own)
        .select(*keep, F.explode(cells).alias("cell"))
    )


def _checked_links(docs: DataFrame, maybe: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between representatives of one likely group that hold on the full shingle sets."""
    sizes = maybe.groupBy("component").agg(F.count(F.lit(1)).alias("rows"))
    members = maybe.join(sizes, "component").select(F.col("id").alias("rep"), "component", "rows")
    # Blocks grow with the group, so that a text is sent to about 32 cells before they reach full size.
    block = F.least(F.greatest(F.col("rows") / 32, F.lit(64)), F.lit(NODE_ROWS))
    cells = _paired_cells(members, F.col("component"), F.col("rows"), block, ["rep"])
    whole = docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
    # Merged at every size: the list of documents to compare grows with the corpus.
    placed = whole.join(cells.groupBy("rep").agg(F.collect_list("cell").alias("cells")).hint("merge"), "rep").select("rep", "text", F.explode("cells").alias("cell"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "cell"):
            sets: list[np.ndarray] = []
            for texts in text_blocks(batch.column("text")):
                values, bounds = shingle_sets(texts, shingle_words)
                sets += np.split(values, bounds[1:-1])
            cell, ids = batch.column("cell").to_numpy(), batch.column("rep").to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(cell[1:] != cell[:-1]) + 1, [len(cell)]])
            pairs = [similar_sets(ids[i:j], sets[i:j], percent) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
            yield _as_links(*spanning_forest(*(np.concatenate(x) for x in zip(*pairs, strict=True))))

    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def similar_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets with 100 * intersection >= percent * union, by exact counts.

    Sets are taken by size, so that each meets only those large enough to qualify.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sizes = ids[order], sizes[order]
    bounds = np.append(0, np.cumsum(sizes))
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    has = np.zeros(len(codes) + 1, np.int32)
    a, b = [ids[:0]], [ids[:0]]
    for i in range(len(ids) - 1):
        end = int(np.searchsorted(sizes * percent, 100 * sizes[i], "right"))
        if end <= i + 1 or not sizes[i]:
            continue
        own = codes[bounds[i] : bounds[i + 1]]
        has[own] = 1
        shared = np.add.reduceat(has[codes[bounds[i + 1] : bounds[end]]], bounds[i + 1 : end] - bounds[i + 1])
        has[own] = 0
        hits = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1 : end] - shared)) + i + 1
        a.append(np.full(len(hits), ids[i]))
        b.append(ids[hits])
    return np.concatenate(a), np.concatenate(b)


def _as_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
