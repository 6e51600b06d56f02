"""Tests that byte-plane packing is lossless and improves compression."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from txlake.llm.arrays import Lists
from txlake.llm.byte_planes import pack_counts, pack_keys, unpack_counts, unpack_keys


def as_lists(lists: list[list[int]], dtype: type) -> Lists:
    return Lists(
        np.array(sum(lists, []), dtype), np.array(list(map(len, lists)), np.int64)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1)).map(sorted)))
def test_unpack_handles_reordered_sliced_and_null_rows(keys):
    counts = [[key // 2 for key in row] for row in keys]
    for lists, dtype, pack, unpack in (
        (keys, np.uint64, pack_keys, unpack_keys),
        (counts, np.int64, pack_counts, unpack_counts),
    ):
        packed = pack(as_lists(lists, dtype))
        reversed_with_null = pa.concat_arrays([packed[::-1], pa.nulls(1, pa.binary())])
        assert [row.tolist() for row in unpack(reversed_with_null).split()] == [
            *lists[::-1],
            [],
        ]
        assert [row.tolist() for row in unpack(packed[1:]).split()] == lists[1:]


def test_packing_improves_lz4_compression():
    rng = np.random.default_rng(0)
    lengths = np.full(100, 5000)
    keys = Lists(np.sort(rng.integers(0, 2**64, lengths.sum(), np.uint64)), lengths)
    counts = Lists(rng.zipf(2.5, lengths.sum()), lengths)

    def compressed_size(*columns: pa.Array) -> int:
        return sum(len(pa.compress(column.buffers()[2], "lz4")) for column in columns)

    assert compressed_size(
        pack_keys(keys), pack_counts(counts)
    ) < 0.8 * compressed_size(keys.to_binary(), counts.to_binary())
