"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic documents too, so it can't serve as clean examples. The classifier
minimises the non-negative risk for positive and unlabelled data: the risk of calling unlabelled
text clean, less the part that toxic documents among it account for given their share, and never
below zero. Features are the words that confirmed toxic texts hold more often than others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.storage import stored
from .blocks import LETTERS, text_blocks, words

# Texts the classifier is fitted on, at most about this many of each kind.
TOXIC_SAMPLE = 4000
UNLABELLED_SAMPLE = 12000
VOCABULARY = 256
ID_BUCKETS = 1 << 18
# A word counts if at least so many toxic texts hold it, and that number is so many standard
# deviations above one more than its frequency in unlabelled text gives.
LEAST_TEXTS, LEAST_LIFT = 4, 4.0


class ToxicityModel(NamedTuple):
    """Hashes of the words that count, in order, with their weights, and the score of a text without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _text_words(column: pa.Array, vocabulary: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block (first text, stop, text numbers, word hashes) of distinct words; only those in the sorted vocabulary if given."""
    if vocabulary is not None:
        likely = np.zeros(1 << 16, bool)
        likely[vocabulary >> np.uint64(48)] = True
    for block in text_blocks(column):
        found = words(block, ~LETTERS, fold_case=True)
        text, hashes = np.repeat(np.arange(len(found.counts)), found.counts), found.hashes
        if vocabulary is not None:
            maybe = np.flatnonzero(likely[hashes >> np.uint64(48)])
            maybe = maybe[np.isin(hashes[maybe], vocabulary)]
            text, hashes = text[maybe], hashes[maybe]
        order = np.lexsort([hashes, text])
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        yield block.first, block.stop, text[new], hashes[new]


def _word_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words in order, next to the batch's first column."""
    for batch in batches:
        for first, stop, text, hashes in _text_words(batch.column(1)):
            bounds = np.searchsorted(text, np.arange(stop - first + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, stop - first), lists], names=["toxic", "words"])


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a block hold each word."""
    for batch in batches:
        for _, _, _, hashes in _text_words(batch.column(0)):
            found, texts = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(texts)], names=["word", "texts"])


def _bucket() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS)).alias("bucket")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) as unlabelled text and the rows of ``labels`` (doc_id, toxic).

    Labelled rows give the toxic examples and the share of toxic documents. Words are chosen by their
    counts in all texts; only the classifier is fitted on samples, which are bounded (``TOXIC_SAMPLE``,
    ``UNLABELLED_SAMPLE``) and chosen by hash. Null ids, texts and labels are left out. Without any
    toxic example every score is 0.
    """
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    known = labels.where("doc_id is not null and toxic is not null")
    counts = known.agg(F.count(F.lit(1)).alias("rows"), F.sum("toxic").alias("toxic")).first()
    labelled, toxic = counts["rows"], int(counts["toxic"] or 0)
    if not toxic:
        return nothing
    texts = docs.where("text is not null").select("doc_id", "text")
    ids = known.where("toxic = 1").select("doc_id", _bucket()).distinct()
    # The ids' buckets are few enough to send everywhere, and keep most other texts out of the shuffle.
    likely = texts.withColumn("bucket", _bucket()).join(F.broadcast(ids.select("bucket").distinct()), "bucket", "left_semi")
    confirmed = likely.join(ids, "doc_id", "left_semi")
    # Copies of a text say no more than one, so texts with the same words count once.
    positive = stored(confirmed.select(F.lit(True).alias("toxic"), "text").mapInArrow(_word_lists, "toxic boolean, words array<long>").distinct(), "toxic_texts")
    n_positive, n_texts = positive.count(), texts.count()
    if not n_positive:
        return nothing

    often = positive.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= LEAST_TEXTS)
    everywhere = texts.select("text").mapInArrow(_word_counts, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    expected = (F.col("texts") + 1) * n_positive / (n_texts + 1)
    lifted = often.join(everywhere, "word").select("word", ((F.col("found") - expected) / F.sqrt(expected + 1)).alias("lift"))
    top = lifted.where(F.col("lift") >= LEAST_LIFT).orderBy(F.desc("lift"), "word").limit(VOCABULARY)
    vocabulary = np.sort(np.array([row["word"] for row in top.collect()], np.int64).view(np.uint64))

    def some(df: DataFrame, by: str, most: int, of: int) -> DataFrame:
        return df.where(F.pmod(F.xxhash64(by, F.lit(11)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(of, 1))))

    unlabelled = some(texts, "doc_id", UNLABELLED_SAMPLE, n_texts).select(F.lit(False).alias("toxic"), "text").mapInArrow(_word_lists, "toxic boolean, words array<long>")
    sample = some(positive, "words", TOXIC_SAMPLE, n_positive).unionByName(unlabelled.distinct())
    chosen = F.array_intersect("words", F.array(*[F.lit(int(w)) for w in vocabulary.view(np.int64)])) if len(vocabulary) else F.array().cast("array<long>")
    rows_by_kind = sample.select("toxic", chosen.alias("words")).toArrow()
    lists = rows_by_kind.column("words").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    features = np.zeros((len(lists), len(vocabulary)), np.float32)
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    features[owner, np.searchsorted(vocabulary, lists.flatten().to_numpy().view(np.uint64))] = 1
    is_toxic = rows_by_kind.column("toxic").to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return nothing
    weights, bias = fit_nonnegative(features[is_toxic], features[~is_toxic], toxic / labelled)
    return ToxicityModel(vocabulary, weights, bias)


def fit_nonnegative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 2000, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier under the non-negative positive-unlabelled risk.

    ``prior`` is the share of positives among the unlabelled rows. While the corrected risk of
    the negative class is below zero, steps go against its gradient, which undoes overfitting.
    """
    weights = np.zeros(positive.shape[1] + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    # Most texts hold few telling words, so equal rows are many and are worked on once.
    (p, share_p), (u, share_u) = (np.unique(np.hstack([x, np.ones((len(x), 1))]), axis=0, return_counts=True) for x in (positive, unlabelled))
    share_p, share_u = prior * share_p / share_p.sum(), share_u / share_u.sum()
    for step in range(1, steps + 1):
        zp, zu = p @ weights, u @ weights
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        negative = share_u @ np.logaddexp(0, zu) - share_p @ np.logaddexp(0, zp)
        as_negative = u.T @ (share_u * su) - p.T @ (share_p * sp)
        as_positive = p.T @ (share_p * (sp - 1))
        gradient = (as_positive + as_negative if negative >= 0 else -as_negative) + decay * np.append(weights[:-1], 0)
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and predicted (1 from 0.5 on).

    A null or empty text scores like one without any telling word.
    """
    vocabulary, weights, bias = model

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, text, hashes in _text_words(batch.column(1), vocabulary):
                total = np.bincount(text, weights[np.searchsorted(vocabulary, hashes)], stop - first) + bias
                with np.errstate(over="ignore"):
                    score = 1 / (1 + np.exp(-total))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, stop - first), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                    names=["doc_id", "score", "predicted"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
