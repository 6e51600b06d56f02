"""NumPy helpers for hashing and ragged arrays."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each sequence prefix with the hash of its next item."""
    return mix64(prefix_hashes * GOLDEN_GAMMA + item_hashes)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


@dataclass(frozen=True)
class Lists:
    """A ragged array of numbers, stored as flattened ``values`` and per-list ``lengths``."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Lists":
        """Convert an Arrow list array, treating null lists as empty and dropping null values."""
        values = lists.flatten()
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
        result = cls(values.fill_null(0).to_numpy(), lengths)
        return (
            result.filter(values.is_valid().to_numpy(zero_copy_only=False))
            if values.null_count
            else result
        )

    @classmethod
    def from_binary(cls, packed: pa.Array, dtype: type) -> "Lists":
        """Deserialize a column written by ``to_binary``, treating nulls as empty lists."""
        packed = packed.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = packed.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
        values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
        return cls(values, np.diff(offsets) // values.itemsize)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each list, followed by the end offset of the last list."""
        return np.concatenate([[0], np.cumsum(self.lengths, dtype=np.int64)])

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the parent list of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` within each list, given one weight per value."""
        totals = np.zeros(
            len(self.lengths), np.float64 if weights.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> "Lists":
        """Return the lists at the given indices."""
        lengths = self.lengths[indices]
        return Lists(self.values[ranges(self.offsets[indices], lengths)], lengths)

    def filter(self, mask: np.ndarray) -> "Lists":
        """Return the lists with only the values where ``mask`` is true."""
        return Lists(self.values[mask], self.sums(mask))

    def append(self, value: int) -> "Lists":
        """Return a copy with ``value`` appended to each list."""
        return Lists(np.insert(self.values, self.offsets[1:], value), self.lengths + 1)

    def split(self) -> list[np.ndarray]:
        """Return one array per list."""
        return np.split(self.values, self.offsets[1:])[:-1]

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each list to an Arrow binary value, which Spark transfers without per-element processing."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self.lengths), [None, offsets, pa.py_buffer(self.values)]
        )
