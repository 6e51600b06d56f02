"""SentencePiece encoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

Both are map-only transformations. Only the model is broadcast.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm.arrays import Lists
from txlake.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_batches,
    build_output_schema,
    slice_batches,
    text_or_empty,
)
from txlake.llm.pieces import PieceModel

# Encoding stores several values per character and is faster when they fit in the CPU cache.
_SLICE_BYTES = SLICE_BYTES // 4


def encode(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each full text and return the ``carry`` columns, the token ``ids`` and ``n_tokens``.

    A candidate merge is skipped if a hash of the seed, document id, position and merged piece falls
    below ``dropout``. The output is therefore deterministic on any cluster, while a different seed
    or document id gives a different segmentation. With a dropout of 0, the output matches
    SentencePiece. Null or empty texts produce no tokens, and null document ids share one dropout key.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    model = _broadcast(docs.sparkSession, model_path)
    input_df = docs.select(
        *carry, text_or_empty(), F.xxhash64(F.lit(seed), "doc_id").alias("dropout_key")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, limit=_SLICE_BYTES):
            keys = batch["dropout_key"].to_numpy().view(np.uint64)
            ids = model.value.encode(batch["text"].to_pylist(), keys, dropout)
            yield {
                **{name: batch[name] for name in carry},
                "ids": ids.to_arrow(),
                "n_tokens": ids.lengths,
            }

    return map_batches(
        input_df,
        encode_batches,
        build_output_schema(input_df, carry, "ids array<int>, n_tokens long"),
    )


def decode(
    encoded: DataFrame, model_path: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's token ``ids`` and return the ``carry`` columns and the ``text``.

    Encoding and decoding round-trip exactly. Null or empty arrays decode to an empty string, control ids
    and null elements are skipped, and unknown ids and invalid byte sequences become the replacement character.
    """
    model = _broadcast(encoded.sparkSession, model_path)
    input_df = encoded.select(*dict.fromkeys([*carry, "ids"]))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "ids", _SLICE_BYTES):
            yield {
                **{name: batch[name] for name in carry},
                "text": model.value.decode(Lists.from_arrow(batch["ids"])),
            }

    return map_batches(
        input_df, decode_batches, build_output_schema(input_df, carry, "text string")
    )


def _broadcast(spark: SparkSession, model_path: str) -> "Broadcast[PieceModel]":
    return spark.sparkContext.broadcast(PieceModel(Path(model_path).read_bytes()))
