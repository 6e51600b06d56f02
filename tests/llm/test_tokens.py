"""Tests for encoding, packing and the token store, using the tokenizers library as the reference."""

import io
import random
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.rows import values
from txlake.llm import queries, tokenization
from txlake.llm.packing import (
    assign_batches,
    collate,
    split_into_sequences,
    optimal_boundaries,
)
from txlake.llm.token_store import StoreLayout, TokenStore
from txlake.llm.tokenization import TextEncoder, tokenizer_file

_rng = random.Random(4)
TEXTS = [
    _rng.choice([prose, prose, junk])(_rng, _rng.randint(1, 90)) for _ in range(300)
]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return tokenizer_file(queries.WORD_TOKENIZER)


def reference_token_ids(
    texts: list[str | None], name: str = queries.WORD_TOKENIZER
) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, queries.END_ID] for encoding in encodings]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_fast_paths_match_reference_on_cache_overflow(name, monkeypatch):
    monkeypatch.setattr(tokenization._WordCache, "_SLOTS", 64)
    monkeypatch.setattr(tokenization._WordCache, "_POOL_IDS", 9000)
    random_texts = [
        "".join(_rng.choices("aAsT'.,!$ \n1é́\x1c\x85", k=40)) for _ in range(300)
    ]
    encoder = TextEncoder(Path(tokenizer_file(name)).read_text())
    texts = [*TEXTS, *random_texts, *EDGE_CASE_TEXTS[1:-1], *TEXTS]
    batches = (
        pa.array(texts[start : start + 20]) for start in range(0, len(texts), 20)
    )
    encoded = [
        ids.tolist()
        for batch in batches
        for ids in encoder.encode(batch).append(queries.END_ID).split()
    ]
    assert encoded == reference_token_ids(texts, name)


@pytest.mark.parametrize("buckets", [1, 2, 4, 20])
def test_optimal_boundaries_minimize_padding(buckets):
    rng = np.random.default_rng(buckets)
    lengths = np.sort(rng.choice(200, 12, replace=False)) + 1
    counts = rng.integers(1, 50, 12)

    def compute_padded_size(boundaries) -> int:
        return (
            np.asarray(boundaries)[np.searchsorted(boundaries, lengths)] * counts
        ).sum()

    min_size = min(
        compute_padded_size([*inner, lengths[-1]])
        for inner in combinations(lengths[:-1], min(buckets, 12) - 1)
    )
    assert compute_padded_size(optimal_boundaries(lengths, counts, buckets)) == min_size


def test_batches_contain_each_token_once_and_fill_token_budget(spark, tokenizer_path):
    texts = [*TEXTS, *["a tie"] * 150, *EDGE_CASE_TEXTS[:-1]]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    assigned_df = assign_batches(
        split_into_sequences(
            docs_df, tokenizer_path, queries.END_ID, 128, with_ids=True
        ),
        5,
        512,
    )
    plan = assigned_df.toPandas().sort_values(["doc_id", "part"])
    assert [
        np.concatenate(list(parts)).tolist() for _, parts in plan.groupby("doc_id").ids
    ] == reference_token_ids(texts)
    assert (
        plan.n_tokens <= plan.padded_length
    ).all() and plan.padded_length.nunique() == 5

    by_batch = plan.groupby("batch_id")
    batches = by_batch.agg(
        rows=("slot", "size"), bucket=("bucket", "max"), width=("padded_length", "max")
    )
    assert list(batches.index) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by_batch.slot)
    assert (batches.rows * batches.width <= 512).all()
    assert (batches.rows == 512 // batches.width)[
        batches.bucket.duplicated(keep="last")
    ].all()

    first_batch = collate(assigned_df, pad_id=-1).orderBy("batch_id").first()
    expected = plan[plan.batch_id == 0].sort_values("slot")
    assert [
        [token_id for token_id in row if token_id != -1]
        for row in first_batch.input_ids
    ] == list(map(list, expected.ids))
    assert {len(row) for row in first_batch.input_ids} == {batches.width[0]}


def test_batch_plan_is_independent_of_partitioning_and_handles_edge_cases(spark):
    docs_df = make_documents_df(
        spark, ["a", "a", "b c", None, EDGE_CASE_TEXTS[-1]], [1, 1, None, None, 2]
    )
    plan = values(queries.plan_batches(docs_df))
    assert values(queries.plan_batches(docs_df.repartition(5))) == plan
    assert len({row[-2:] for row in plan}) == len(plan) > 100
    assert queries.plan_batches(docs_df.limit(0)).isEmpty()


def test_rejects_sequence_exceeding_token_budget(spark):
    with pytest.raises(ValueError, match="longer than the budget"):
        assign_batches(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, part long, n_tokens long"),
            token_budget=8,
        )


def test_token_store_round_trips_documents_in_id_order(spark, tmp_path, tokenizer_path):
    texts = [*TEXTS, *EDGE_CASE_TEXTS]
    doc_ids = [2**55 * (i - 150) + i for i in range(len(texts))]
    expected = reference_token_ids(texts)
    docs_df = with_conflicting_columns(make_documents_df(spark, texts, doc_ids))
    layout = StoreLayout(8000, dictionary_bytes=4096)
    TokenStore.write(
        docs_df, str(tmp_path / "a store"), tokenizer_path, queries.END_ID, layout
    )

    store = TokenStore(spark, str(tmp_path / "a store"))
    offsets = np.cumsum([0, *map(len, expected)])[:-1]
    assert values(store.read(), "doc_id", "start", "ids") == list(
        zip(doc_ids, offsets, expected, strict=True)
    )
    assert [store.fetch(doc_ids[i]) for i in (0, 177, 300)] == [
        expected[i] for i in (0, 177, 300)
    ]
    with pytest.raises(KeyError):
        store.fetch(1)

    shards = sorted(
        tmp_path.glob("*/shards/*/part-*"),
        key=lambda file: int(file.parent.name.partition("=")[2]),
    )
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "a store/dictionary.bin").read_bytes()
    )
    stream = io.BytesIO(b"".join(file.read_bytes() for file in shards))
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert len(shards) > 5
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token_id for ids in expected for token_id in ids
    ]

    short_docs = [
        np.array(ids, "<u2").tobytes()
        for ids in reference_token_ids([prose(_rng, 30) for _ in range(50)])
    ]
    without_dict, with_dict = (
        zstandard.ZstdCompressor(dict_data=data) for data in (None, dictionary)
    )
    assert sum(len(with_dict.compress(ids)) for ids in short_docs) < 0.8 * sum(
        len(without_dict.compress(ids)) for ids in short_docs
    )


def test_token_store_handles_edge_case_ids_and_rejects_overwrite_or_corruption(
    spark, tmp_path, tokenizer_path
):
    docs_df = make_documents_df(spark, ["a", "a", "b"], [5, 5, None])
    path = tmp_path / "store"
    store = TokenStore.write(docs_df, str(path), tokenizer_path, end_id=70_000)
    assert values(store.read(), "start", "doc_id") == [(0, None), (2, 5), (4, 5)]
    assert store.fetch(5)[-1] == 70_000
    assert (
        TokenStore.write(docs_df.limit(0), str(tmp_path / "empty"), tokenizer_path, 2)
        .read()
        .isEmpty()
    )

    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, str(path), tokenizer_path, 2)
    (path / "dictionary.bin").write_bytes(b"deliberately corrupted")
    (path / ".dictionary.bin.crc").unlink()
    with pytest.raises(ValueError, match="another dictionary"):
        TokenStore(spark, str(path))


def test_stored_token_ids_checksums_match_reference(spark, small_snapshot):
    texts = (
        pq.read_table(f"{small_snapshot}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected, offset = [], 0
    for doc_id, ids in enumerate(reference_token_ids(texts)):
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        offset += len(ids)
    assert values(queries.stored_token_ids(spark, small_snapshot)) == expected
