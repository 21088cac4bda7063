"""A training corpus from raw documents, in five stages that each read what the one before stored.

Each stage takes the session, the documents so far and the folder of tables, and returns the
documents that go on, with the same columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import jobs, language, lines, mix, near_text, pieces
from orderlens.sources.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language; the others' missing ``lang`` is filled in."""
    model = language.fit_languages(docs)
    found = language.identified(docs, model).where(~F.col("rejected"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many documents share, all but one time."""
    rest = lines.without_repeated_lines(docs)
    return rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    copies = near_text.near_duplicates(docs, shingle_words=5, percent=80).where(~F.col("kept"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their weights; a document taken several times is there several times."""
    return mix.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document into SentencePiece ids."""
    return pieces.encoded(docs, pieces.load_pieces(jobs.default_pieces()))


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near duplicates", distinct_documents),
    ("mixture", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each stored before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
