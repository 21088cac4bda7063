"""Language identification by nearest centroid.

A text is the vector of its letter trigrams, weighted by TF-IDF and scaled to length one. Each
language has several centroids, found by clustering texts known to be in it, so that it may hold
different kinds of text. A text gets the language of the centroid with the highest cosine, and is
rejected if even that one is further off than nearly all texts of that length in that language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import LETTERS, TextBlock, text_blocks

GRAMS = 4096
CENTROIDS = 4
# Texts per language that centroids are fitted on; trigram frequencies come from all texts.
SAMPLE = 800
# A text in an unknown language comes no nearer as it grows, so from 128 trigrams on one cutoff holds.
LENGTH_CLASSES = 8
# The share of known texts of a length that may be further off than the cutoff.
REJECTED_SHARE = 0.01
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Trigram weights, centroids with their languages, and each centroid's least cosine by text length."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


def _folding() -> np.ndarray:
    table = np.where(LETTERS, np.arange(256), 32).astype(np.uint8)
    table[65:91] += 32
    return table


_FOLDED = _folding()


def gram_counts(block: TextBlock) -> np.ndarray:
    """Trigrams of each text, hashed to ``GRAMS`` columns. Letters are folded to lower case as far as Latin-1 goes."""
    data = _FOLDED[block.data]
    # In UTF-8 the capitals A-grave to Thorn follow the byte C3; small letters are 32 higher.
    after = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[after] += 32
    # Two spaces around every text, so its first and last letters count as the ends of words.
    texts = len(block.bounds) - 1
    padded = np.full(len(data) + 2 * texts + 2, 32, np.uint32)
    text = np.repeat(np.arange(texts), np.diff(block.bounds))
    padded[np.arange(len(data)) + 2 * text + 2] = data
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    real = np.flatnonzero((b != 32) | ((a != 32) & (c != 32)))
    grams = ((a[real] * np.uint32(0x9E3779B1) + b[real] * np.uint32(0x85EBCA77) + c[real] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)).astype(np.int64)
    owner = np.searchsorted(block.bounds[1:] + 2 * np.arange(1, texts + 1), real, "right")
    owner = np.minimum(owner, texts - 1)
    return np.bincount(owner * GRAMS + grams, minlength=texts * GRAMS).reshape(texts, GRAMS)


def unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without trigrams stays zero."""
    vectors = np.log1p(counts, dtype=np.float32) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(counts.sum(axis=1), 1)), LENGTH_CLASSES - 1).astype(int)


def cluster(vectors: np.ndarray, most: int = CENTROIDS, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from vectors far from each other; at most ``most`` centroids."""
    centres = vectors.mean(axis=0, keepdims=True)
    while len(centres) < min(most, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in np.unique(nearest)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def least_cosines(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The cosine by text length that nearly all texts of one language reach with centroids they had no part in.

    The beginnings of each half of the texts are compared with centroids of the other half. A length
    that less than half of the texts have takes the next shorter one's cosine. Few texts show little of
    how far off others may be, so the fewer they are, the lower the result; up to four give only zeros.
    """
    halves = [texts.take(pa.array(np.arange(k, len(texts), 2))) for k in range(2)]
    found: list[list[np.ndarray]] = [[] for _ in range(LENGTH_CLASSES)]
    for half, other in (halves, halves[::-1]):
        if not len(half) or not len(other):
            continue
        centres = cluster(unit_vectors(_all_counts(other), weights))
        for k in range(LENGTH_CLASSES):
            # Between the least length of this class and that of the next.
            counts = _all_counts(pc.utf8_slice_codeunits(half, 0, 3 << k >> 1))
            nearest, length = (unit_vectors(counts, weights) @ centres.T).max(axis=1), _length_class(counts)
            for c in np.unique(length):
                found[c].append(nearest[length == c])
    least = [np.quantile(np.concatenate(x), REJECTED_SHARE) if x and 2 * sum(map(len, x)) >= len(texts) else 0 for x in found]
    return np.maximum.accumulate(least) * max(0, 1 - 2 / max(len(texts), 1) ** 0.5)


def _all_counts(texts: pa.Array) -> np.ndarray:
    return np.concatenate([gram_counts(block) for block in text_blocks(texts, block_texts=256)])


def sampled(known: DataFrame, sample: int) -> DataFrame:
    """About ``sample`` different texts of each language (lang, text), chosen by hash; copies count once."""
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    share = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1_000_000)) * F.col("texts") < F.lit(sample * 1_000_000)
    return known.join(F.broadcast(sizes), "lang").where(share).select("lang", "text").distinct()


def fit_languages(known: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit centroids on texts whose language is known (columns text and lang; others are ignored).

    Rows with a null in either are left out. Document frequencies count all texts. Centroids are
    fitted on about ``sample`` different texts a language.
    """
    known = known.where("text is not null and lang is not null").select("lang", "text")

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has, texts = np.zeros(GRAMS, np.int64), 0
        for batch in batches:
            for block in text_blocks(batch.column(0), block_texts=256):
                counts = gram_counts(block)
                has += (counts > 0).sum(axis=0)
                texts += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(GRAMS + 1)), pa.array(np.append(has, texts))], names=["gram", "texts"])

    rows = known.select("text").mapInArrow(frequencies, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts")).collect()
    found = np.zeros(GRAMS + 1)
    for row in rows:
        found[row["gram"]] = row["texts"]
    weights = np.log1p(found[-1] / (1 + found[:-1])).astype(np.float32)

    def fit(texts: pa.Table) -> pa.Table:
        column = texts.column("text").combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
        counts = _all_counts(column)
        column = column.filter(pa.array(counts.any(axis=1)))
        vectors = unit_vectors(counts[counts.any(axis=1)], weights)
        centres = cluster(vectors) if len(vectors) else np.zeros((0, GRAMS), np.float32)
        floors = least_cosines(column, weights).tolist()
        return pa.table({"lang": [texts.column("lang")[0].as_py()] * len(centres), "centre": [c.tolist() for c in centres], "floors": [floors] * len(centres)}, schema=shape)

    shape = pa.schema([("lang", pa.string()), ("centre", pa.list_(pa.float32())), ("floors", pa.list_(pa.float64()))])
    fitted = sorted(sampled(known, sample).groupBy("lang").applyInArrow(fit, "lang string, centre array<float>, floors array<double>").collect())
    centroids = np.array([row["centre"] for row in fitted], np.float32).reshape(-1, GRAMS)
    floors = np.array([row["floors"] for row in fitted]).reshape(-1, LENGTH_CLASSES)
    # A language with too few texts for cutoffs of its own takes the lowest of the others.
    own = floors.any(axis=1)
    if own.any():
        floors[~own] = floors[own].min(axis=0)
    return LanguageModel(weights, centroids, [row["lang"] for row in fitted], floors)


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (cosine with the nearest centroid, 0 to 1) and rejected to every row.

    The whole text counts. A null text and one without a letter are ``und``, score 0, rejected; so
    is every text if the model knows no language. All other columns of ``docs`` stay as they are; those
    under the three names give way.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, centroids, languages, floors = shared.value
        names = np.array([*languages, UNDETERMINED], object)
        floors = np.vstack([floors, np.full((1, LENGTH_CLASSES), np.inf)])
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            # Trigrams take every character beyond ASCII for a letter, also dashes, currency signs and emoji.
            lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            for block in text_blocks(texts, block_texts=256):
                counts = gram_counts(block)
                cosine = np.hstack([unit_vectors(counts, weights) @ centroids.T, np.zeros((len(counts), 1), np.float32)])
                best = np.where(lettered[block.first : block.stop], cosine[:, : max(1, len(languages))].argmax(axis=1), len(languages))
                score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(float)
                rejected = score < floors[best, _length_class(counts)]
                rows = batch.slice(block.first, block.stop - block.first)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)],
                    names=[*batch.schema.names, "lang_pred", "score", "rejected"],
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double, rejected boolean")
