"""Tests for the Bloom filter language model, checked against exact n-gram counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    split_lowercase_words,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tests.rows import get_query_plan, values
from txlake.llm import queries
from txlake.llm.count_store import (
    CountStore,
    build_shard,
    is_unigram,
    serialize_shards,
    quantize_counts,
    get_shard_ids,
)
from txlake.llm.language_model import Smoothing, score_texts, train_model


def reference_score(train_texts: list[str], text: str, order: int) -> float:
    """Score a text by applying the model's smoothing to a dictionary of quantized n-gram counts."""
    smoothing = Smoothing()

    def extract_ngrams(doc: str) -> list[list[tuple]]:
        tokens = [None] * (order - 1) + split_lowercase_words(doc) + [" "]
        ends = range(order, len(tokens) + 1)
        return [
            [tuple(tokens[end - length : end]) for length in range(1, order + 1)]
            for end in ends
        ]

    counts = Counter(
        ngram
        for doc in train_texts
        for suffixes in extract_ngrams(doc)
        for ngram in suffixes
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def quantized_count(ngram: tuple) -> float:
        upper_bound = (
            2 ** (counts[ngram] if any(ngram) else len(train_texts)).bit_length()
        )
        return math.sqrt(upper_bound / 2 * (upper_bound - 1))

    log_probability = 0.0
    for unigram, *higher_order_ngrams in extract_ngrams(text):
        probability = (quantized_count(unigram) + 0.1) / (
            sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        )
        for ngram in higher_order_ngrams:
            prior = (
                smoothing.prior
                * max(quantized_count(ngram[:-1]), 1) ** smoothing.growth
            )
            probability = (quantized_count(ngram) + prior * probability) / (
                quantized_count(ngram[:-1]) + prior
            )
        log_probability += math.log10(probability)
    return log_probability


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys, absent_keys = np.sort(rng.integers(0, 2**64, (2, 50_000), np.uint64))
    counts = rng.zipf(1.7, len(keys))
    shard_masks = {
        shard_id: get_shard_ids(keys, 7) == shard_id for shard_id in rng.permutation(7)
    }
    shards = [
        {"shard": shard_id, **build_shard(keys[mask], counts[mask], 12)}
        for shard_id, mask in shard_masks.items()
    ]
    store = CountStore(b"".join(serialize_shards(shards, 7)))
    assert (store.levels(keys) >= quantize_counts(counts)).all()
    assert (store.levels(keys) > quantize_counts(counts)).mean() < 0.01
    assert (store.levels(absent_keys) > 0).mean() < 0.01
    assert (
        store.exact_counts(keys[is_unigram(keys)]) == counts[is_unigram(keys)]
    ).all()
    assert not store.exact_counts(absent_keys).any()


@pytest.mark.parametrize("order", [1, 2, 3])
def test_oversized_bloom_filter_matches_reference_scores(spark, order):
    rng = random.Random(order)
    train_texts = [prose(rng, 80) for _ in range(12)] * 2 + ["", "the the the the"]
    texts = [train_texts[0], prose(rng, 80), "", "the the", "unheard of"]
    scores = score_texts(
        make_documents_df(spark, texts),
        train_model(make_documents_df(spark, train_texts), order, bits_per_entry=4096),
    )
    expected = [reference_score(train_texts, text, order) for text in texts]
    assert [score for _, score in values(scores, "doc_id", "score")] == pytest.approx(
        expected
    )


def test_base_scores_match_sql_and_model_outperforms_baseline(
    spark, small_snapshot, tmp_path
):
    texts = pq.read_table(f"{small_snapshot}/documents.parquet")["text"].to_pylist()
    table = make_documents_table(texts + EDGE_CASE_TEXTS)
    pq.write_table(table, tmp_path / "documents.parquet")
    scores = queries.language_model_scores(spark, str(tmp_path))
    expected = run_sql(queries.UNIGRAM_SCORES_SQL, table)
    assert_same_table(scores.drop("score"), expected)
    held_out = scores.filter("held_out").toPandas()
    assert (held_out.score > held_out.base_score).mean() > 0.8
    assert held_out.score.max() < 0


def test_scores_match_with_and_without_broadcast(spark):
    ids = [None, None, *[7] * (len(EDGE_CASE_TEXTS) - 2)]
    docs = with_conflicting_columns(
        spark.createDataFrame(make_documents_table(EDGE_CASE_TEXTS, ids))
    )
    model = train_model(make_documents_df(spark, EDGE_CASE_TEXTS[::2]))
    broadcast_scores = score_texts(docs, model)
    assert "Exchange" not in get_query_plan(broadcast_scores)
    assert len(values(broadcast_scores)) == len(EDGE_CASE_TEXTS)
    assert values(
        score_texts(docs.repartition(3), model, max_broadcast_bytes=0)
    ) == values(broadcast_scores)


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 2**20])
def test_empty_tables(spark, max_broadcast_bytes):
    docs = make_documents_df(spark, ["a b"])
    model = train_model(docs.limit(0))
    assert values(
        score_texts(docs, model, max_broadcast_bytes=max_broadcast_bytes)
    ) == [(0, 3, 0, 0.0, 0.0)]
    assert score_texts(
        docs.limit(0), model, max_broadcast_bytes=max_broadcast_bytes
    ).isEmpty()
