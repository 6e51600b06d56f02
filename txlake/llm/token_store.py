"""On-disk token id store: each document is one zstandard frame, compressed with a shared dictionary.

A store is a directory::

    dictionary.bin    trained on the serialised token ids of a sample of short documents
    shards/           the documents in ascending id order, one file per shard
    catalogue/        a Parquet table with each shard's file, document id range and starting token offset
    manifest.json     the token id dtype and the dictionary and tokenizer hashes; written last

A shard file starts with a skippable frame that holds the dictionary's SHA-256 and the offset index
of its documents, so fetching a document takes three small reads, and ``zstd -d -D`` decompresses the
whole file. Spark's writer commits the files, so task retries leave no partial or duplicate output.
"""

import hashlib
import json
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm.arrays import Lists, run_starts
from txlake.llm.batches import (
    SLICE_BYTES,
    Columns,
    iter_rows,
    map_batches,
    map_texts,
    slice_batches,
    text_or_empty,
)
from txlake.llm.tokenization import TextEncoder
from txlake.operators.joins import broadcast_if_small
from txlake.operators.ordering import with_running_totals
from txlake.sources.files import StoragePath
from txlake.sources.scratch import checkpoint

# Shard header: the zstandard skippable frame magic number, the frame size, and the dictionary hash.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_HEADER = struct.Struct("<II32s")
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("n_tokens", "<u4"),
        ("offset", "<u4"),
        ("length", "<u4"),
    ]
)
# Spark's text writer appends a line separator to every value, so use an empty skippable frame as the separator.
_TRAILER = struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, 0).decode("ascii")

_CATALOGUE_SCHEMA = (
    "shard long, file string, first_id long, last_id long, n_docs long, n_tokens long"
)
_SHARDS_PER_TASK = 2**33


@dataclass(frozen=True)
class StoreLayout:
    """Write options. The dictionary is trained on at most ``sample_docs`` texts of up to ``sample_doc_bytes`` each."""

    shard_bytes: int = 16 * 2**20
    level: int = 3
    dictionary_bytes: int = 112 * 2**10
    sample_docs: int = 2000
    sample_doc_bytes: int = 8 * 2**10


class TokenStore:
    """A handle to an existing token store.

    Raises:
        ValueError: If the dictionary does not match the hash in the manifest or in a shard being read.
    """

    def __init__(self, spark: SparkSession, path: str):
        manifest = json.loads(StoragePath(spark, f"{path}/manifest.json").read_text())
        self._spark, self._path = spark, path
        self._codec = _Codec(
            StoragePath(spark, f"{path}/dictionary.bin").read_bytes(),
            manifest["id_type"],
        )
        self._codec.check(bytes.fromhex(manifest["dictionary_sha256"]))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        layout: StoreLayout = StoreLayout(),
    ) -> "TokenStore":
        """Tokenize each text without truncation, append ``end_id``, and write to ``path``, which must not exist.

        A null or empty text is stored as just ``end_id``. Rows are not deduplicated: null document ids
        sort first, and duplicate ids are ordered by text hash. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        if StoragePath(spark, path).exists():
            raise FileExistsError(path)
        encoder = TextEncoder.broadcast(spark, tokenizer_path)
        id_type = (
            "<u2" if max(encoder.value.vocabulary_size - 1, end_id) < 2**16 else "<u4"
        )
        serialize = partial(_serialize, encoder, end_id, id_type)
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
        codec = _Codec(_train_dictionary(texts, serialize, layout), id_type)
        StoragePath(spark, f"{path}/dictionary.bin").write_bytes(codec.dictionary)

        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards = map_batches(
            sorted_texts,
            partial(_pack_shards, serialize, codec, layout),
            "content binary",
        )
        shards_with_id = shards.select(
            F.monotonically_increasing_id().alias("shard"),
            F.col("content").cast("string"),
        )
        shards_with_id.write.partitionBy("shard").text(
            f"{path}/shards", compression="none", lineSep=_TRAILER
        )

        summaries = map_batches(
            _read_shard_files(spark, path),
            partial(_summarize_shards, codec),
            _CATALOGUE_SCHEMA,
        )
        catalogue = with_running_totals(
            checkpoint(summaries), [], "shard", ["n_tokens"], _SHARDS_PER_TASK
        )
        catalogue = catalogue.selectExpr(
            *summaries.columns, "running_n_tokens - n_tokens AS start"
        )
        catalogue.write.parquet(f"{path}/catalogue")
        manifest = {
            "id_type": id_type,
            "end_id": end_id,
            "dictionary_sha256": codec.sha256.hex(),
            "tokenizer_sha256": encoder.value.sha256,
        }
        StoragePath(spark, f"{path}/manifest.json").write_text(json.dumps(manifest))
        return cls(spark, path)

    def read(self, packed: bool = False) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

        ``ids`` is an array, or a binary column of little-endian 32-bit integers if ``packed`` is set.
        """
        shard_offsets = broadcast_if_small(self._catalogue().select("shard", "start"))
        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        files = _read_shard_files(self._spark, self._path).join(shard_offsets, "shard")
        return map_batches(files, partial(_unpack_shards, self._codec, packed), schema)

    def fetch(self, doc_id: int) -> list[int]:
        """Return the token ids of the first document with ``doc_id``, without reading other documents.

        Raises:
            KeyError: If ``doc_id`` is not in the store.
        """
        matching_shards = self._catalogue().filter(
            F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))
        )
        for shard in matching_shards.orderBy("shard").take(1):
            file = StoragePath(self._spark, f"{self._path}/shards/{shard.file}")
            index_end = _index_end(file.read_bytes(0, _HEADER.size))
            index = self._codec.index(file.read_bytes(0, index_end))
            for entry in index[index["has_id"] & (index["doc_id"] == doc_id)]:
                frame = file.read_bytes(
                    index_end + int(entry["offset"]), int(entry["length"])
                )
                return self._codec.decompress([frame]).tolist()
        raise KeyError(doc_id)

    def _catalogue(self) -> DataFrame:
        return self._spark.read.schema(f"{_CATALOGUE_SCHEMA}, start long").parquet(
            f"{self._path}/catalogue"
        )


@dataclass(frozen=True)
class _Codec:
    dictionary: bytes
    id_type: str

    @property
    def sha256(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    def check(self, dictionary_sha256: bytes) -> None:
        if dictionary_sha256 != self.sha256:
            raise ValueError("the documents were compressed with another dictionary")

    def index(self, shard: bytes) -> np.ndarray:
        self.check(_HEADER.unpack_from(shard)[2])
        return np.frombuffer(
            shard[_HEADER.size : _index_end(shard)], _INDEX_ENTRY_DTYPE
        )

    def assemble(self, entries: list[tuple], frames: bytearray) -> bytes:
        index = np.array(entries, _INDEX_ENTRY_DTYPE).tobytes()
        sha256 = self.sha256
        return b"".join(
            [
                _HEADER.pack(_SKIPPABLE_FRAME_MAGIC, len(sha256) + len(index), sha256),
                index,
                frames,
            ]
        )

    def decompress(self, frames: list[bytes]) -> np.ndarray:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        return np.frombuffer(
            b"".join(map(decompressor.decompress, frames)), self.id_type
        )


def _index_end(shard: bytes) -> int:
    return len(_TRAILER) + _HEADER.unpack_from(shard)[1]


def _serialize(
    encoder: Broadcast, end_id: int, id_type: str, texts: pa.Array
) -> list[bytes]:
    return [
        ids.astype(id_type).tobytes()
        for ids in encoder.value.encode(texts).append(end_id).split()
    ]


def _train_dictionary(
    texts: DataFrame, serialize: partial, layout: StoreLayout
) -> bytes:
    """Train the compression dictionary on a sample of short documents, since long ones gain little from it."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(texts.count(), 1)))
    sampled_texts = texts.filter(
        (bucket < layout.sample_docs)
        & (F.octet_length("text") <= layout.sample_doc_bytes)
    )
    encoded = map_texts(
        sampled_texts, lambda batch: {"ids": serialize(batch)}, "ids binary"
    )
    samples = (
        encoded.orderBy("doc_id", "ids")
        .limit(layout.sample_docs)
        .toArrow()["ids"]
        .to_pylist()
    )
    content = b"".join(samples)
    if len(content) <= layout.dictionary_bytes:
        return content
    try:
        return zstandard.train_dictionary(
            layout.dictionary_bytes, samples, k=256, d=6, level=layout.level
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on, so fall back to a raw content dictionary.
        return content[-layout.dictionary_bytes :]


def _pack_shards(
    serialize: partial,
    codec: _Codec,
    layout: StoreLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    dictionary = zstandard.ZstdCompressionDict(codec.dictionary)
    compressor = zstandard.ZstdCompressor(
        layout.level, dictionary, write_checksum=True, write_dict_id=False
    )
    entries, frames = [], bytearray()
    for batch in slice_batches(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), serialize(batch["text"]), strict=True
        ):
            frame = compressor.compress(ids)
            n_tokens = len(ids) // np.dtype(codec.id_type).itemsize
            entries.append(
                (doc_id or 0, doc_id is not None, n_tokens, len(frames), len(frame))
            )
            frames += frame
            if len(frames) >= layout.shard_bytes:
                yield {"content": [codec.assemble(entries, frames)]}
                entries, frames = [], bytearray()
    if entries:
        yield {"content": [codec.assemble(entries, frames)]}


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{path}/shards")
    )
    shard_files = files.select(
        F.substring_index("path", "/", -2).alias("file"), "content"
    )
    return shard_files.withColumn(
        "shard", F.regexp_extract("file", r"^shard=(\d+)/", 1).cast("long")
    )


def _summarize_shards(
    codec: _Codec, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row in iter_rows(batches):
        index = codec.index(row["content"])
        doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
        totals = {"n_docs": len(index), "n_tokens": int(index["n_tokens"].sum())}
        summary = {
            "shard": row["shard"],
            "file": row["file"],
            "first_id": doc_ids[0],
            "last_id": doc_ids[-1],
            **totals,
        }
        yield {name: [value] for name, value in summary.items()}


def _unpack_shards(
    codec: _Codec, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row in iter_rows(batches):
        index, frames = (
            codec.index(row["content"]),
            memoryview(row["content"])[_index_end(row["content"]) :],
        )
        lengths = index["n_tokens"].astype(np.int64)
        token_offsets = row["start"] + np.cumsum(lengths) - lengths
        for row_indices in np.split(
            np.arange(len(index)), run_starts(token_offsets // SLICE_BYTES)[1:]
        ):
            byte_ranges = index[["offset", "length"]][row_indices].tolist()
            values = codec.decompress(
                [frames[offset : offset + length] for offset, length in byte_ranges]
            )
            ids = Lists(values.astype("<i4"), lengths[row_indices])
            yield {
                "doc_id": pa.array(
                    index["doc_id"][row_indices], mask=~index["has_id"][row_indices]
                ),
                "start": token_offsets[row_indices],
                "n_tokens": ids.lengths,
                "ids": ids.to_binary() if packed else ids.to_arrow(),
            }
