"""Corpus jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.storage import stored
from . import language, lines, mix, near_text, personal, pieces, quality, toxicity, url_rules, vectors

# Hosts and paths that the URL filter judges; a URL that none fits is allowed.
URL_RULES = """
select * from values
  ('org', '/', 'allow'),
  ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'),
  ('com', '/de/', 'block')
as rules(host, path, verdict)
"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by their ids, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def default_pieces() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2 and 1 takes from each document."""
    taken = F.col("size") * F.col("copies")
    return mix.mixture(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies")


def piece_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encoded(_table(spark, folder, "documents"), pieces.load_pieces(model or default_pieces()))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = _table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    found = language.identified(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def toxicity_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from those not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs.where(~held_out()), labels.where(~held_out()))
    return toxicity.toxicity_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs fitted per language on labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.col("lang").alias("stratum"))
    counted = stored(quality.text_counts(docs), "text_counts")
    labels = _table(spark, folder, "labels").select(F.col("doc_id").alias("labelled"), "quality")
    cutoffs = quality.fit_cutoffs(counted.join(labels, F.col("doc_id") == F.col("labelled")))
    return quality.judged(counted, cutoffs).drop("stratum")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because later documents repeat them, and a hash of the rest."""
    rest = lines.without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_text.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def surrogate_texts(spark: SparkSession, folder: str, key: str = "orderlens") -> DataFrame:
    """Every document with its personal data replaced by surrogates; keep ``key`` secret in production."""
    return personal.without_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), key)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, and by which rule."""
    return url_rules.judged_urls(_table(spark, folder, "pages"), spark.sql(URL_RULES))
