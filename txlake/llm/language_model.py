"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

Each text is ASCII-lowercased, split into words and terminated with an end token. Training counts
every n-gram. Counts are pre-aggregated within each task before the shuffle, so frequent words do
not cause skew.

If the filter's measured size is within the broadcast threshold, it is broadcast and the texts are
not shuffled. Otherwise, the distinct keys of each slice of texts are shuffled to the filter's
shards. Both strategies probe the same bits and produce identical scores.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.functions.columns import zero_if_null
from txlake.llm import count_store
from txlake.llm.arrays import Lists, combine_hashes, run_starts
from txlake.llm.batches import (
    Columns,
    iter_rows,
    map_batches,
    slice_batches,
    text_or_empty,
)
from txlake.llm.byte_planes import pack_counts, pack_keys, unpack_counts, unpack_keys
from txlake.llm.count_store import (
    CountStore,
    group_by_shard,
    is_unigram,
    serialize_shards,
)
from txlake.llm.shared_bytes import SharedBytes
from txlake.llm.words import hash_lowercase_words
from txlake.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_BROADCAST_BYTES = 256 * 2**20

# Arbitrary sentinel hashes for the start-of-text and end-of-text tokens.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0xB7E151628AED2A6B)

_MIN_SHARDS = 256
_TEXT_BYTES_PER_SHARD = 16 * 2**20
_BUFFERED_KEYS = 2**21

_SHARD_SCHEMA = "shard int, words binary, top_level int, token_keys binary, token_counts binary, distinct_tokens long, tokens long"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting counts to probabilities.

    Unigrams use ``additive`` smoothing over the vocabulary plus one unknown token. A longer
    context seen ``c`` times is interpolated with the next lower order, weighted by a pseudocount
    of ``prior * c ** growth``. By Heaps' law, this approximates the number of distinct successors.
    """

    additive: float = 0.1
    prior: float = 5.0
    growth: float = 0.8


class CorpusStats(NamedTuple):
    """The n-gram ``order``, the number of filter ``shards``, and the total and distinct training token counts."""

    order: int
    shards: int
    tokens: int
    distinct_tokens: int


class LanguageModel(NamedTuple):
    """A trained model: the table of Bloom filter shards, their size in bytes, and the corpus statistics."""

    table: DataFrame
    size_bytes: int
    corpus: CorpusStats


def train_model(
    docs: DataFrame, order: int = 2, bits_per_entry: int = 12
) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order`` in the full text of every document.

    A null or empty text counts as a single end token, and rows are not deduplicated. Empty input
    produces a model in which every token is unknown.
    """
    texts_df = docs.select(text_or_empty())
    (text_bytes,) = texts_df.agg(zero_if_null(F.sum(F.octet_length("text")))).first()
    shards = max(_MIN_SHARDS, math.ceil(order * text_bytes / _TEXT_BYTES_PER_SHARD))
    counts_df = map_batches(
        texts_df,
        partial(_count_ngrams, order, shards),
        "shard int, keys binary, counts binary",
    )
    shards_df = map_batches(
        _repartition_and_sort(counts_df, "shard"),
        partial(_build_shards, bits_per_entry),
        _SHARD_SCHEMA,
    )
    size_col = F.expr("length(words) + 16 * distinct_tokens")
    shards_df, (size_bytes, *totals) = checkpoint_with_metrics(
        shards_df, F.sum(size_col), F.sum("tokens"), F.sum("distinct_tokens")
    )
    return LanguageModel(shards_df, size_bytes, CorpusStats(order, shards, *totals))


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Score the full text of each document, returning one row per input row. IDs may be null or duplicated.

    - ``n_tokens`` and ``n_known``: total and in-vocabulary token counts. A null text is a single end token.
    - ``base_score``: log10 probability based on the exact unigram counts.
    - ``score``: log10 probability based on the filter's quantized n-gram counts.
    """
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    corpus = model.corpus
    if model.size_bytes > max_broadcast_bytes:
        return _score_with_shuffle(texts_df, model, smoothing)
    shard_rows = model.table.toLocalIterator(prefetchPartitions=True)
    shared_buffer = SharedBytes(
        docs.sparkSession, serialize_shards(shard_rows, corpus.shards)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        store = CountStore(shared_buffer.view())
        for batch in slice_batches(batches):
            ngrams = _NGrams(batch["text"], corpus.order)
            yield {
                "doc_id": batch["doc_id"],
                **ngrams.scores(*_lookup_counts(store, ngrams.keys), corpus, smoothing),
            }

    return map_batches(texts_df, score_partition, _SCORES_SCHEMA)


def _ngram_keys(texts: pa.Array, order: int) -> tuple[Lists, np.ndarray]:
    """Return the token hashes and a matrix of keys for the n-grams ending at each token, one row per order."""
    tokens = hash_lowercase_words(texts).append(_END)
    keys = [tokens.values | np.uint64(1)]
    text_starts = tokens.offsets[:-1]
    for context_length in range(1, order):
        context = np.roll(keys[-1], 1)
        context[text_starts] = _START + np.uint64(context_length)
        keys.append(combine_hashes(context, tokens.values) & ~np.uint64(1))
    return tokens, np.array(keys)


class _NGrams:
    """The n-grams of a slice of texts, stored as sorted distinct ``keys`` and each n-gram's index into them."""

    def __init__(self, texts: pa.Array, order: int):
        self._tokens, keys = _ngram_keys(texts, order)
        self.keys, self._places = np.unique(keys, return_inverse=True)

    def scores(
        self,
        levels: np.ndarray,
        token_counts: np.ndarray,
        corpus: CorpusStats,
        smoothing: Smoothing,
    ) -> Columns:
        """Compute the score columns from the quantized level of each key and the exact count of each unigram key."""
        tokens = self._tokens
        smoothed_total = corpus.tokens + smoothing.additive * (
            corpus.distinct_tokens + 1
        )
        exact_counts = np.zeros(len(self.keys))
        exact_counts[is_unigram(self.keys)] = token_counts
        exact_counts = exact_counts[self._places[0]]

        ngram_counts, *higher_order_counts = count_store.dequantize_counts(levels)[
            self._places
        ]
        # Every text has one start and one end, so the end token's count is also the start context's count.
        start_count = ngram_counts[-1]
        probability = np.minimum(
            (ngram_counts + smoothing.additive) / smoothed_total, 1
        )
        for counts in higher_order_counts:
            context_counts = np.roll(ngram_counts, 1)
            context_counts[tokens.offsets[:-1]] = start_count
            # An n-gram cannot be more frequent than its prefix or suffix. Capping it removes most false positives.
            ngram_counts = np.minimum(counts, np.minimum(context_counts, ngram_counts))
            prior = smoothing.prior * np.maximum(context_counts, 1) ** smoothing.growth
            probability = (ngram_counts + prior * probability) / (
                context_counts + prior
            )
        return {
            "n_tokens": tokens.lengths,
            "n_known": tokens.sums(exact_counts > 0),
            "base_score": tokens.sums(
                np.log10((exact_counts + smoothing.additive) / smoothed_total)
            ),
            "score": tokens.sums(np.log10(probability)),
        }


class _KeyCounter:
    """Accumulates counts by key, periodically merging its buffers into sorted distinct keys and their sums."""

    def __init__(self) -> None:
        self._keys, self._counts, self.size = [], [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._keys.append(keys)
        self._counts.append(counts)
        self.size += len(keys)
        if self.size > len(self._keys[0]) + _BUFFERED_KEYS // 2:
            self.sums()

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(self._keys)
        counts = np.concatenate(self._counts)
        self._keys = self._counts = None
        sort_indices = np.argsort(keys, kind="stable")
        keys = keys[sort_indices]
        counts = counts[sort_indices]
        starts = run_starts(keys)
        self._keys, self._counts, self.size = (
            [keys[starts]],
            [np.add.reduceat(counts, starts)],
            len(starts),
        )
        return self._keys[0], self._counts[0]


def _count_ngrams(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def pack_by_shard(keys: np.ndarray, counts: np.ndarray) -> Columns:
        shard_ids, groups = group_by_shard(keys, shards)
        return {
            "shard": shard_ids,
            "keys": pack_keys(groups),
            "counts": pack_counts(Lists(counts, groups.lengths)),
        }

    counter = _KeyCounter()
    for batch in slice_batches(batches):
        counter.add(
            *np.unique(_ngram_keys(batch["text"], order)[1], return_counts=True)
        )
        if counter.size > _BUFFERED_KEYS:
            yield pack_by_shard(*counter.sums())
            counter = _KeyCounter()
    if counter.size:
        yield pack_by_shard(*counter.sums())


def _build_shards(
    bits_per_entry: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard_id, chunks in _iter_key_groups(slice_batches(batches, "keys"), "shard"):
        counter = _KeyCounter()
        for chunk in chunks:
            counter.add(
                unpack_keys(chunk["keys"]).values, unpack_counts(chunk["counts"]).values
            )
        shard_row = {
            "shard": shard_id,
            **count_store.build_shard(*counter.sums(), bits_per_entry),
        }
        yield {name: [value] for name, value in shard_row.items()}


def _lookup_counts(
    store: CountStore, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return store.levels(keys), store.exact_counts(keys[is_unigram(keys)])


def _score_with_shuffle(
    texts_df: DataFrame, model: LanguageModel, smoothing: Smoothing
) -> DataFrame:
    """Score texts by shuffling each slice's keys to their shards and regrouping the lookup results by slice."""
    corpus = model.corpus

    def pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield {
                name: pa.ListArray.from_arrays([0, len(batch)], batch[name])
                for name in ("doc_id", "text")
            }

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in iter_rows(batches):
            shard_ids, keys = group_by_shard(
                _NGrams(pa.array(row["text"]), corpus.order).keys, corpus.shards
            )
            yield {
                "shard": shard_ids,
                "slice": np.full(len(shard_ids), row["slice"]),
                "keys": pack_keys(keys),
            }

    def lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, chunks in _iter_key_groups(slice_batches(batches, "keys"), "shard"):
            first = next(chunks)
            store = CountStore(
                b"".join(
                    serialize_shards(
                        first.filter(first["slice"].is_null()).to_pylist(),
                        corpus.shards,
                    )
                )
            )
            for chunk in chain([first], chunks):
                requests = chunk.filter(chunk["slice"].is_valid())
                keys = unpack_keys(requests["keys"])
                levels, token_counts = _lookup_counts(store, keys.values)
                yield {
                    "slice": requests["slice"],
                    "shard": requests["shard"],
                    "levels": Lists(levels, keys.lengths).to_binary(),
                    "counts": pack_counts(
                        Lists(token_counts, keys.sums(is_unigram(keys.values)))
                    ),
                }

    def score_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, chunks in _iter_key_groups(batches, "slice"):
            batch = pa.concat_batches(list(chunks))
            levels = Lists.from_binary(batch["levels"], np.uint8).values
            token_counts = unpack_counts(batch["counts"]).values
            ngrams = _NGrams(batch["text"][0].values, corpus.order)
            yield {
                "doc_id": batch["doc_id"][0].values,
                **ngrams.scores(levels, token_counts, corpus, smoothing),
            }

    slices_df = map_batches(
        texts_df, pack_slices, "doc_id array<long>, text array<string>"
    )
    slices_df = checkpoint(
        slices_df.withColumn("slice", F.monotonically_increasing_id())
    )
    requests_df = map_batches(
        slices_df, build_requests, "shard int, slice long, keys binary"
    )
    # Nulls sort first, so each shard row precedes its lookup requests and each slice row precedes its results.
    by_shard_df = _repartition_and_sort(
        model.table.unionByName(requests_df, allowMissingColumns=True), "shard", "slice"
    )
    results_df = map_batches(
        by_shard_df, lookup_keys, "slice long, shard int, levels binary, counts binary"
    )
    by_slice_df = _repartition_and_sort(
        slices_df.unionByName(results_df, allowMissingColumns=True), "slice", "shard"
    )
    return map_batches(by_slice_df, score_slices, _SCORES_SCHEMA)


def _repartition_and_sort(df: DataFrame, key_col: str, *order: str) -> DataFrame:
    """Repartition and sort so that each key's rows are contiguous and can be streamed without buffering them."""
    return df.repartition(key_col).sortWithinPartitions(key_col, *order)


def _iter_key_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches sorted by ``key_col`` into ``(key, chunks)`` pairs.

    Rows are tiny when there are many shards, so they are kept in chunks to avoid per-row overhead.
    """

    def iter_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            for start, end in pairwise(
                [*run_starts(batch[key_col].to_numpy()), len(batch)]
            ):
                yield batch[key_col][start].as_py(), batch[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_chunks(), itemgetter(0))
    )
