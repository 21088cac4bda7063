"""Quality rules whose cutoffs keep a promise: few good documents are rejected.

Each rule rejects texts in which one measure is too high. Rules are added one after another. A
cutoff for the next one is tested on labelled documents, from loose to tight, with an exact binomial
test that all rules together reject no more than a given share of a stratum's good documents. Testing stops at
the first cutoff that fails, so the order costs no confidence. The allowed error is divided among
strata, rules, and the choices that earlier rules could have made, so the promises hold together
with the chosen confidence. A stratum with too few labelled documents gets no cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import HASH_BITS, WHITESPACE, TextBlock, segment_hashes, text_blocks, windows, words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Measures and their cutoffs from loose to tight: symbols per character, repeated lines and words per word.
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04, 0.02]
MEASURES = {"symbols": ("n_symbols", "word_chars"), "repeated_lines": ("n_dup_lines", "n_words"), "repeated_words": ("n_repeat_words", "n_words")}


def text_counts(docs: DataFrame) -> DataFrame:
    """Count words, and signs of poor text, in every whole text; all zero for a null or empty one.

    Adds n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``), n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words inside three-word windows
    that occur more than once) to all columns of ``docs`` but text; those under the five names give way.
    """
    docs = docs.drop(*COUNTS)
    place = docs.columns.index("text")
    names = [name for name in docs.columns if name != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                rows = batch.slice(block.first, block.stop - block.first)
                rest = [x for i, x in enumerate(rows.columns) if i != place]
                yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, block_counts(block))], names=[*names, *COUNTS])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(run, ", ".join([*fields, *(f"{name} long" for name in COUNTS)]))


def block_counts(block: TextBlock) -> list[np.ndarray]:
    """The five counts of ``text_counts`` for each text of a block."""
    data, bounds = block.data, block.bounds
    found = words(block)
    texts = len(found.counts)

    def per_text(marks: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(marks, dtype=np.int64))
        return total[bounds[1:]] - total[bounds[:-1]]

    inside = ~WHITESPACE[data]
    keys, at = windows(found, 3)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.append(same, False) | np.append(False, same)
    first = at[order[twice]]
    repeated = np.zeros(len(found.hashes), bool)
    for k in range(3):
        repeated[first + k] = True
    owner = np.repeat(np.arange(texts), found.counts)

    # Lines begin at a text's first byte and after every line break.
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = data == 10
    begins[bounds[:-1]] = True
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts[1:], len(data))
    text = np.searchsorted(bounds, starts, "right") - 1
    # A line's last byte is its break except at the end of a text, so the break is left out of the hash.
    hashes = segment_hashes(data, starts, skip=10)
    has_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    lines = (text[has_word].astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes[has_word] >> np.uint64(64 - HASH_BITS))
    distinct = np.unique(lines)
    n_dup = np.bincount(text[has_word], minlength=texts) - np.bincount((distinct >> np.uint64(HASH_BITS)).astype(np.int64), minlength=texts)
    return [found.counts.astype(np.int64), per_text(inside & ((data & 0xC0) != 0x80)), per_text(SYMBOLS[data]), n_dup.astype(np.int64), np.bincount(owner[repeated], minlength=texts)]


def most_rejections(documents: int, share: float, error: float) -> int:
    """The largest k for which k rejections among ``documents`` show, by an exact binomial test, a rate of at most ``share``.

    That is the largest k with P(Binomial(documents, share) <= k) <= error; -1 if there is none.
    """
    total, k = 0.0, -1
    while k < documents:
        log = math.lgamma(documents + 1) - math.lgamma(k + 2) - math.lgamma(documents - k)
        total += math.exp(log + (k + 1) * math.log(share) + (documents - k - 1) * math.log1p(-share))
        if total > error:
            break
        k += 1
    return k


def fit_cutoffs(counted: DataFrame, share: float = 0.01, error: float = 0.05) -> dict[tuple[str | None, str], float]:
    """Choose cutoffs per stratum and measure from labelled rows.

    ``counted`` has the columns of ``text_counts``, stratum, and quality (1: good). With confidence
    1 - ``error``, the chosen rules together reject no more than ``share`` of any stratum's good
    documents. Of the cutoffs that pass, the loosest is taken that rejects the most bad documents
    less ten times the share of good ones. Rows with a null quality are left out.
    """
    # How many of its cutoffs a measure exceeds, so a stratum has at most 16 ** 3 kinds of rows.
    exceeded = [reduce(add, (_above(name, cutoff).cast("int") for cutoff in CUTOFFS)).alias(name) for name in MEASURES]
    kinds = counted.where("quality is not null").groupBy("stratum", (F.col("quality") == 1).alias("good"), *exceeded).agg(F.count(F.lit(1)).alias("rows")).collect()
    strata = {row["stratum"] for row in kinds}
    chosen = {}
    for stratum in strata:
        rows = [row for row in kinds if row["stratum"] == stratum]
        good, n = np.array([row["good"] for row in rows]), np.array([row["rows"] for row in rows])
        totals = {label: max(int(n[good == label].sum()), 1) for label in (False, True)}
        rejected, gain = np.zeros(len(rows), bool), 0.0
        for place, name in enumerate(MEASURES):
            earlier = (len(CUTOFFS) + 1) ** place
            limit = most_rejections(int(n[good].sum()), share, error / (len(strata) * len(MEASURES) * earlier))
            level, before = np.array([row[name] for row in rows]), rejected
            for i, cutoff in enumerate(CUTOFFS):
                hit = before | (level >= len(CUTOFFS) - i)
                if n[hit & good].sum() > limit:
                    break
                value = n[hit & ~good].sum() / totals[False] - 10 * n[hit & good].sum() / totals[True]
                if value > gain:
                    gain, rejected, chosen[stratum, name] = value, hit, cutoff
    return chosen


def _above(name: str, cutoff: float) -> Column:
    part, whole = MEASURES[name]
    return F.col(part) > F.col(whole) * cutoff


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judged(counted: DataFrame, cutoffs: dict[tuple[str | None, str], float]) -> DataFrame:
    """Add base_failed and kept: false if the base rule or a rule of the row's stratum rejects it."""
    rejected = F.lit(False)
    for (stratum, name), cutoff in cutoffs.items():
        rejected |= F.col("stratum").eqNullSafe(F.lit(stratum)) & _above(name, cutoff)
    return counted.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)
