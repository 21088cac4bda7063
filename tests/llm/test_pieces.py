from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import jobs, pieces
from tests.conftest import data_dir

ODD_TEXTS = ["", " ", "  a  b ", "▁", "a▁b ▁", "ünïcödé", "日本語 text", "\x00\x01", "line\nbreak\ttab\r", "🙂🙂", "x" * 5000, "don't  stop"]


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(3)
    words = {"".join(rng.choices("ab ", k=rng.randint(1, 4))).replace(" ", "▁") for _ in range(40)} | {"a", "b", "é", "▁"}
    scores = {i + 256: (word, -rng.uniform(1, 9)) for i, word in enumerate(sorted(words))}
    return scores, pieces.make_pieces(scores, {b: b for b in range(256)})


def best_score(text: str, scores: dict, byte_score: float) -> float:
    """The highest total score of any split, position by position."""
    data = (" " + text).encode()
    known = {word.replace("▁", " ").encode(): score for word, score in scores.values()}
    best = [0.0] + [-np.inf] * len(data)
    for i in range(len(data)):
        best[i + 1] = max(best[i + 1], best[i] + byte_score)
        for word, score in known.items():
            if data.startswith(word, i):
                best[i + len(word)] = max(best[i + len(word)], best[i] + score)
    return best[-1]


def test_splits_have_the_best_score(vocabulary):
    scores, own = vocabulary
    rng = random.Random(5)
    texts = ["".join(rng.choices("aab  cé", k=rng.randint(1, 30))) for _ in range(300)]
    tokens = pieces.encode(pa.array(texts), own).to_pylist()
    for text, ids in zip(texts, tokens, strict=True):
        total = sum(scores[i][1] if i >= 256 else own.byte_score for i in ids)
        assert total == pytest.approx(best_score(text, scores, own.byte_score)), text


def test_round_trip_of_odd_texts(vocabulary):
    texts = pa.array([*ODD_TEXTS, None])
    for own in (vocabulary[1], pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))):
        tokens = pieces.encode(texts, own)
        assert pieces.decode(tokens, own).to_pylist() == texts.to_pylist()
        assert tokens.to_pylist()[0] == [] and tokens.to_pylist()[-1] is None


def test_all_sample_documents_come_back(spark):
    got = jobs.piece_tokens(spark, data_dir("odd"))
    rows = got.selectExpr("count(*) n", "count_if(lossless) same", "count_if(n_tokens = coalesce(size(tokens), 0) or tokens is null) sized").first()
    assert rows.n == rows.same == rows.sized == spark.read.parquet(f"{data_dir('odd')}/documents.parquet").count()


def test_empty_table(spark, vocabulary):
    assert pieces.encoded(spark.createDataFrame([], "doc_id long, text string, tokens string"), vocabulary[1]).collect() == []
