"""Build training batches using length bucketing to minimise padding.

Documents are split into sequences of bounded length. Bucket boundaries are chosen by dynamic
programming over the length histogram, and each bucket's sequences are assigned, in seeded random
order, to batches that fill a token budget.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.functions.columns import alias_columns
from txlake.llm.arrays import Lists, ranges
from txlake.llm.batches import Columns, map_batches, slice_batches, text_or_empty
from txlake.llm.tokenization import TextEncoder
from txlake.operators.ordering import with_running_totals
from txlake.sources.scratch import materialize

# Row numbers within a bucket are computed in blocks: the approximate maximum block size and the minimum block count.
_BLOCK_ROWS, _MIN_BLOCKS = 100_000, 256
_RANDOM_BITS = 63


def split_into_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 4096,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into sequences of at most ``max_length`` tokens.

    Returns ``doc_id``, ``part`` (zero-based), ``n_tokens`` and, if ``with_ids`` is set, ``ids``. A null or
    empty text yields one sequence containing only ``end_id``. Null and duplicate document ids are passed through.
    """
    encoder = TextEncoder.broadcast(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            ids = encoder.value.encode(batch["text"]).append(end_id)
            counts = -(-ids.lengths // max_length)
            parts = Lists(ranges(np.zeros_like(counts), counts), counts)
            lengths = np.minimum(
                ids.lengths[parts.owners] - parts.values * max_length, max_length
            )
            yield {
                "doc_id": batch["doc_id"].take(parts.owners),
                "part": parts.values,
                "n_tokens": lengths,
                "ids": Lists(ids.values, lengths).to_arrow(),
            }

    schema = "doc_id long, part long, n_tokens long" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_or_empty()),
        tokenize_and_split,
        schema,
    )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return upper bounds for at most ``buckets`` buckets that minimise padding, given an ascending histogram."""
    n_lengths = len(lengths)
    buckets = min(buckets, len(lengths))
    prefix_sums = np.concatenate([[0], np.cumsum(counts)])
    # min_cost[k, j] is the minimum padded token count for the j shortest lengths in k buckets.
    min_cost = np.full((buckets + 1, n_lengths + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for end in range(1, n_lengths + 1):
        costs = min_cost[:-1, :end] + lengths[end - 1] * (
            prefix_sums[end] - prefix_sums[:end]
        )
        backpointers[1:, end], min_cost[1:, end] = costs.argmin(axis=1), costs.min(
            axis=1
        )
    boundaries = np.zeros(buckets, np.int64)
    end = n_lengths
    for bucket in reversed(range(buckets)):
        boundaries[bucket], end = lengths[end - 1], backpointers[bucket + 1, end]
    return boundaries


def assign_batches(
    sequences: DataFrame, buckets: int = 16, token_budget: int = 65_536, seed: int = 0
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` to each row from ``split_into_sequences``.

    A batch holds as many padded sequences from one bucket as fit the token budget; only a bucket's
    last batch may hold fewer. Batch ids are contiguous from 0, and ``slot`` is the position within the
    batch. Duplicate rows each get their own slot, and empty input returns no rows.

    Raises:
        ValueError: If a sequence is longer than the token budget.
    """
    input_cols = [
        "doc_id",
        "part",
        "n_tokens",
        *(["ids"] if "ids" in sequences.columns else []),
    ]
    sequences = materialize(sequences.select(*input_cols))
    histogram = sequences.groupBy(
        F.least("n_tokens", F.lit(token_budget + 1)).alias("length")
    ).count()
    lengths, counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("length").columns
    )
    if lengths.max(initial=0) > token_budget:
        raise ValueError(
            f"a sequence is longer than the budget of {token_budget} tokens"
        )

    boundaries = optimal_boundaries(lengths, counts, buckets)
    bucket_sizes = np.bincount(np.searchsorted(boundaries, lengths), counts).astype(
        np.int64
    )
    capacities = token_budget // boundaries
    n_batches = -(-bucket_sizes // capacities)

    bucketed = sequences.withColumns(
        {
            "bucket": sum(
                ((F.col("n_tokens") > int(bound)).cast("int") for bound in boundaries),
                F.lit(0),
            ),
            "draw": F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "doc_id", "part", "n_tokens"), 64 - _RANDOM_BITS
            ),
            "row": F.lit(1),
        }
    )
    n_blocks = max(_MIN_BLOCKS, math.ceil(bucket_sizes.max(initial=0) / _BLOCK_ROWS))
    numbered = with_running_totals(
        bucketed, ["bucket"], "draw", ["row"], 2**_RANDOM_BITS // n_blocks
    )
    return numbered.withColumn("capacity", _lookup_by_bucket(capacities)).select(
        *input_cols,
        "bucket",
        *alias_columns(
            padded_length=_lookup_by_bucket(boundaries),
            batch_id=_lookup_by_bucket(np.cumsum(n_batches) - n_batches)
            + F.expr("(running_row - 1) div capacity"),
            slot=F.expr("(running_row - 1) % capacity"),
        ),
    )


def collate(assigned: DataFrame, pad_id: int) -> DataFrame:
    """Collate assigned sequences with ids into one row per batch: ``doc_ids``, ``lengths``, padded ``input_ids``."""
    padded_ids = F.concat(
        "ids", F.array_repeat(F.lit(pad_id), F.expr("int(padded_length - n_tokens)"))
    )
    members = F.array_sort(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids")))
    )
    batches = assigned.groupBy("batch_id").agg(members.alias("members"))
    return batches.select(
        "batch_id",
        *alias_columns(
            doc_ids="members.doc_id",
            lengths="members.n_tokens",
            input_ids="members.ids",
        ),
    )


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return F.get(
        F.array(*(F.lit(int(value)) for value in values)).cast("array<long>"), "bucket"
    )
