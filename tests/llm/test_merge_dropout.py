"""Tests for BPE merge dropout, using SentencePiece as the reference implementation."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.rows import values
from txlake.llm import pieces, queries
from txlake.llm.merge_dropout import decode, encode
from txlake.llm.pieces import PieceModel
from txlake.llm.tokenization import tokenizer_file

TEXT = prose(random.Random(5), 4000)


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_path) -> PieceModel:
    return PieceModel(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def encode_with_dropout(
    model: PieceModel, texts: list[str], dropout: float
) -> list[list[int]]:
    return [
        ids.tolist()
        for ids in model.encode(
            texts, np.arange(len(texts), dtype=np.uint64), dropout
        ).split()
    ]


def test_token_ids_match_sentencepiece_without_dropout(model, library, small_snapshot):
    texts = pq.read_table(f"{small_snapshot}/documents.parquet")["text"].to_pylist()
    texts += [text.replace("▁", "") for text in EDGE_CASE_TEXTS[1:-1]] + [
        " " * 700,
        "ab" * 400,
    ]
    assert encode_with_dropout(model, texts, 0) == library.encode(texts)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text() | st.text("ab ▁\n\0"), min_size=1, max_size=4),
    st.sampled_from([0, 0.3, 1]),
)
def test_arbitrary_text_round_trips(model, library, texts, dropout):
    encoded = model.encode(texts, np.zeros(len(texts), np.uint64), dropout)
    assert model.decode(encoded) == texts
    assert [library.decode(ids.tolist()) for ids in encoded.split()] == texts


@pytest.mark.parametrize("dropout", [0.1, 0.5])
def test_dropout_rate_matches_sentencepiece(model, library, dropout):
    sampled = library.encode(
        [TEXT] * 10, enable_sampling=True, alpha=dropout, nbest_size=-1
    )
    assert sum(
        map(len, encode_with_dropout(model, [TEXT] * 10, dropout))
    ) == pytest.approx(sum(map(len, sampled)), rel=0.01)


def test_heap_and_linear_scan_apply_same_merges(model, monkeypatch):
    linear_scan_ids = encode_with_dropout(model, [TEXT], 0.2)
    monkeypatch.setattr(pieces, "_LONGEST_SCANNED", 0)
    assert encode_with_dropout(model, [TEXT], 0.2) == linear_scan_ids


def test_segmentations_vary_by_seed_and_id_but_not_by_partitioning(spark, model_path):
    docs = make_documents_df(spark, [TEXT] * 3, [1, 2, 2])
    baseline = values(encode(docs, model_path), "doc_id", "ids")
    assert baseline[0][1] != baseline[1][1] == baseline[2][1]
    assert values(encode(docs.coalesce(1), model_path), "doc_id", "ids") == baseline
    assert values(encode(docs, model_path, seed=1), "doc_id", "ids") != baseline


def test_edge_case_rows_round_trip(spark, model_path):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, EDGE_CASE_TEXTS, [None, *range(1, len(EDGE_CASE_TEXTS))]
        )
    )
    assert values(decode(encode(docs, model_path), model_path)) == values(
        docs.fillna(""), "doc_id", "text"
    )
    assert decode(encode(docs.limit(0), model_path), model_path).isEmpty()


def test_decode_handles_null_and_invalid_token_ids(spark, model_path):
    rows = list(enumerate([None, [], [1, None, 2], [-5, 99_999, 0], [258]]))
    texts = values(
        decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"), model_path)
    )
    assert [text for _, text in texts] == ["", "", "", "���", "�"]


def test_dropout_segmentations_query_is_lossless(spark, small_snapshot):
    assert set(
        values(queries.dropout_segmentations(spark, small_snapshot), "is_lossless")
    ) == {True}
