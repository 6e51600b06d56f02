"""Lossless byte-plane encoding that makes lists of 64-bit integers compress well in a Spark shuffle.

Each list is stored as the least significant byte of every value, then the second byte, and so on,
so the high bytes of small values form long runs of zeros. Sorted hashes are delta-encoded first
to make their values small too.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from txlake.llm.arrays import Lists

_WIDTH = 8


def pack_counts(counts: Lists) -> pa.BinaryArray:
    """Encode each list of mostly small integers as one binary value in byte-plane order."""
    value_bytes = counts.values.astype("<i8").view(np.uint8).reshape(-1, _WIDTH)
    planes = np.empty(value_bytes.size, np.uint8)
    for plane, positions in enumerate(_places(counts)):
        planes[positions] = value_bytes[:, plane]
    return Lists(planes, counts.lengths * _WIDTH).to_binary()


def unpack_counts(packed: pa.Array) -> Lists:
    """Decode the output of ``pack_counts``, treating nulls as empty lists."""
    encoded = Lists.from_binary(packed, np.int64)
    planes = encoded.values.view(np.uint8)
    value_bytes = np.empty((len(encoded.values), _WIDTH), np.uint8)
    for plane, positions in enumerate(_places(encoded)):
        value_bytes[:, plane] = planes[positions]
    return Lists(value_bytes.view("<i8").ravel(), encoded.lengths)


def pack_keys(keys: Lists) -> pa.BinaryArray:
    """Delta-encode each list of sorted unsigned hashes and pack it into one binary value."""
    deltas = np.diff(keys.values, prepend=np.uint64(0))
    starts = keys.offsets[:-1][keys.lengths > 0]
    deltas[starts] = keys.values[starts]
    return pack_counts(Lists(deltas.view(np.int64), keys.lengths))


def unpack_keys(packed: pa.Array) -> Lists:
    """Decode the output of ``pack_keys``, treating nulls as empty lists."""
    deltas = unpack_counts(packed)
    # The cumulative sum can overflow across lists, but subtracting the preceding lists' total wraps the same way.
    prefix_sums = np.cumsum(
        np.concatenate([np.zeros(1, np.uint64), deltas.values.view(np.uint64)])
    )
    return Lists(
        prefix_sums[1:] - np.repeat(prefix_sums[deltas.offsets[:-1]], deltas.lengths),
        deltas.lengths,
    )


def _places(lists: Lists) -> Iterator[np.ndarray]:
    """Yield the buffer position of every value's byte for each plane, least significant first."""
    strides = np.repeat(lists.lengths, lists.lengths)
    positions = np.repeat(lists.offsets[:-1] * (_WIDTH - 1), lists.lengths) + np.arange(
        len(strides)
    )
    for _ in range(_WIDTH):
        yield positions
        positions += strides
