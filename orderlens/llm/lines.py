"""Removal of lines that many documents share, decided by one sorted pass over line hashes.

Long lines become (hash, document, position) rows, range-partitioned and sorted so that the rows
of a line follow each other with the largest document first. A task streams over its range and
decides every line that lies wholly inside it. A line so common that it fills several ranges is
decided from per-range counts instead; there are at most two such lines a range. The result is a
sparse bitmap per document, so texts are not moved until they are rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.storage import stored
from .blocks import whole_groups

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def keep_bitmaps(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """For each text that loses lines: which of its lines stay, 64 to a word.

    A line's key is the line without spaces at its ends and with A-Z in lower case. Keys of at
    least ``min_chars`` characters that at least ``min_docs`` documents hold lose all their lines
    except those of the largest doc_id. Returns doc_id, version (a hash of the text) and keep, a
    map from word number to bits; lines of a missing word all stay. Rows that repeat a doc_id
    count as one document. A null doc_id is no document: its lines neither count nor go.
    """
    key = F.translate(F.btrim("line", F.lit(SPACES)), UPPER, LOWER)
    split = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = split.select("doc_id", "version", "line_no", key.alias("key")).where(F.char_length("key") >= min_chars)
    hashed = lines.select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), F.col("doc_id").cast("long"), "version", "line_no"
    )
    order = ["h1", "h2", F.col("doc_id").desc()]

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = True, None
        for batch in whole_groups(batches, "h1"):
            if held is not None:
                yield repeated_lines(held, min_docs, first, False)
                first = False
            held = batch
        if held is not None:
            yield repeated_lines(held, min_docs, first, True)

    # Stored, as finding the ranges reads the rows one more time.
    hashed = stored(hashed, "line_hashes")
    ranged = hashed.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranged.mapInArrow(stream, f"{_fields(hashed)}, open boolean"), "repeated_lines")
    unsettled = found.where("open")
    counts = unsettled.select("h1", "h2", "doc_id").distinct().groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
    # At most two lines a range are open, so this table has a few rows for each task.
    settled = unsettled.join(F.broadcast(counts.where(F.col("docs") >= min_docs)), ["h1", "h2"]).where("doc_id <> keeper")
    dropped = found.where("not open").select("doc_id", "version", "line_no").unionByName(settled.select("doc_id", "version", "line_no"))
    bits = F.bitwise_not(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line_no") % 64)))
    by_word = dropped.groupBy("doc_id", "version", F.expr("line_no div 64").cast("int").alias("word")).agg(bits.alias("bits"))
    return by_word.groupBy("doc_id", "version").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def _fields(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def repeated_lines(batch: pa.RecordBatch, min_docs: int, first: bool, last: bool) -> pa.RecordBatch:
    """Lines to drop among sorted rows, and all rows of lines that may go on in another range.

    The first line of a range's first batch and the last line of its last batch are such, and
    are marked open.
    """
    h1, h2, doc = (batch.column(name).to_numpy() for name in ("h1", "h2", "doc_id"))
    new_line = np.concatenate([[True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
    new_doc = new_line | np.concatenate([[True], doc[1:] != doc[:-1]])
    starts, line = np.flatnonzero(new_line), np.cumsum(new_line) - 1
    docs = np.add.reduceat(new_doc.astype(np.int64), starts)
    is_open = (first & (line == 0)) | (last & (line == line[-1]))
    drop = (docs[line] >= min_docs) & (doc != doc[starts][line])
    chosen = np.flatnonzero(drop | is_open)
    out = batch.take(pa.array(chosen))
    return pa.RecordBatch.from_arrays([*out.columns, pa.array(is_open[chosen])], names=[*batch.schema.names, "open"])


def without_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Rewrite ``text`` without the lines that ``keep_bitmaps`` drops; add n_lines and n_dropped.

    All other columns pass through; those under the two names give way. A null or empty text is one
    empty line; a null stays null. ``doc_id`` has to be a whole number.
    """
    docs = docs.drop("n_lines", "n_dropped")
    maps = keep_bitmaps(docs, min_docs, min_chars).select(
        F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), F.col("keep").alias("_keep")
    )
    joined = docs.join(maps, (docs["doc_id"] == F.col("_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_version")), "left")
    lines = F.split(docs["text"], "\n")
    left = F.when(F.col("_keep").isNotNull(), F.filter(lines, _stays))
    text = F.coalesce(F.array_join(left, "\n"), docs["text"])
    n_lines = F.coalesce(F.size(lines), F.lit(1))
    return joined.select(
        *(text.alias("text") if name == "text" else docs[name] for name in docs.columns),
        F.greatest(n_lines, F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(F.size(lines) - F.size(left), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _stays(line: Column, place: Column) -> Column:
    word = F.try_element_at("_keep", F.floor(place / 64).cast("int"))
    return F.coalesce(F.getbit(word, place % 64) == 1, F.lit(True))
