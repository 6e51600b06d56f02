"""A sharded log-frequency Bloom filter for corpus counts (Talbot and Osborne, 2007).

Each count is quantized to a level, and one entry is inserted for every level up to that one.
A lookup probes successive levels until the first miss, so it can overestimate the level but never
underestimate it. Keys are sharded by their high bits, and each shard is sized for its entries.

Keys are 64-bit hashes. Unigram keys are odd, and their exact counts are also stored.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np

from txlake.llm.arrays import GOLDEN_GAMMA, Lists, run_starts, mix64

# Each entry sets four bits in each of two words. At 12 bits per entry, the false positive rate is about 1 in 170.
_WORDS_PER_ENTRY = 2
_BIT_PAIRS = np.array(
    [1 << first | 1 << second for first in range(64) for second in range(64)], np.uint64
)


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard ID. The mapping is monotonic, so sorted keys are grouped by shard."""
    return _hash_to_range(keys, np.uint64(num_shards))


def group_by_shard(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, Lists]:
    """Group sorted keys by shard, returning the distinct shard IDs and the keys in each shard."""
    shard_ids = get_shard_ids(keys, num_shards)
    starts = run_starts(shard_ids)
    return shard_ids[starts], Lists(keys, np.diff(starts, append=len(keys)))


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unigram keys."""
    return (keys & np.uint64(1)).astype(bool)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Map counts to log2 levels: 1 to level 1, 2-3 to level 2, 4-7 to level 3, and so on."""
    return np.frexp(counts)[1]


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate each count as the geometric mean of its level's bounds, or 0 for level 0."""
    upper_bounds = 2.0 ** np.arange(levels.max(initial=0) + 1)
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> dict[str, bytes | int]:
    """Build the record for one shard from its sorted distinct keys and their counts."""
    levels = quantize_counts(counts)
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max() + 1):
        for word_indices, masks in _entry_bits(
            keys[levels >= level], level, np.uint64(len(words))
        ):
            np.bitwise_or.at(words, word_indices, masks)
    unigram_mask = is_unigram(keys)
    return {
        "words": words.tobytes(),
        "top_level": int(levels.max()),
        "token_keys": keys[unigram_mask].tobytes(),
        "token_counts": counts[unigram_mask].astype(np.int64).tobytes(),
        "distinct_tokens": int(unigram_mask.sum()),
        "tokens": int(counts[unigram_mask].sum()),
    }


def serialize_shards(rows: Iterable[Mapping], num_shards: int) -> Iterator[bytes]:
    """Serialize shard records as chunks of one buffer. ``num_shards`` is the shard count of the whole filter.

    Bit arrays are streamed to avoid a second copy in memory. Unigram counts and a shard directory follow them.
    """
    # A sentinel entry with an out-of-range shard ID keeps every binary search in bounds.
    directory = [(num_shards, 0, 0, 0)]
    unigrams = []
    offset = 0
    for row in rows:
        directory.append(
            (row["shard"], offset, len(row["words"]) // 8, row["top_level"])
        )
        unigrams.append((row["shard"], row["token_keys"], row["token_counts"]))
        offset += len(row["words"]) // 8
        yield row["words"]
    unigrams.sort()
    yield from (keys for _, keys, _ in unigrams)
    yield from (counts for _, _, counts in unigrams)
    yield np.append(np.array(sorted(directory), np.int64).T, len(directory)).tobytes()


class CountStore:
    """A view over a buffer written by ``serialize_shards``. Keys in any other shard are treated as unknown."""

    def __init__(self, buffer: bytes | memoryview):
        data = np.frombuffer(buffer, np.int64)
        payload, directory = np.split(data[:-1], [-4 * data[-1]])
        self._numbers, self._starts, self._sizes, self._top_levels = directory.reshape(
            4, -1
        )
        self._shards = self._numbers[-1]
        self._words, unigrams = np.split(payload.view(np.uint64), [self._sizes.sum()])
        self._token_keys, self._token_counts = np.split(unigrams, 2)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive levels that match each key, including false positives."""
        shard_ids = get_shard_ids(keys, self._shards)
        slots = np.searchsorted(self._numbers, shard_ids)
        levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(self._numbers[slots] == shard_ids)
        for level in range(1, self._top_levels.max() + 1):
            active_slots = slots[active]
            is_present = self._top_levels[active_slots] >= level
            for word_indices, masks in _entry_bits(
                keys[active], level, self._sizes[active_slots].astype(np.uint64)
            ):
                is_present &= (
                    self._words[self._starts[active_slots] + word_indices] & masks
                    == masks
                )
            active = active[is_present]
            levels[active] = level
            if not len(active):
                break
        return levels

    def exact_counts(self, token_keys: np.ndarray) -> np.ndarray:
        """Return the exact count of each unigram key, or 0 if it is unknown."""
        if not len(self._token_keys):
            return np.zeros(len(token_keys), np.int64)
        indices = np.minimum(
            np.searchsorted(self._token_keys, token_keys), len(self._token_keys) - 1
        )
        return np.where(
            self._token_keys[indices] == token_keys, self._token_counts[indices], 0
        ).astype(np.int64)


def _entry_bits(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the shard-relative word indices and bit masks for the keys' entries at ``level``."""
    state = keys ^ np.uint64(level << 1)
    for _ in range(_WORDS_PER_ENTRY):
        state = mix64(state + GOLDEN_GAMMA)
        hash_bits = state.view(np.int64)
        yield _hash_to_range(state, shard_sizes), _BIT_PAIRS[
            hash_bits & 4095
        ] | _BIT_PAIRS[hash_bits >> 12 & 4095]


def _hash_to_range(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Scale the high 32 bits of each hash to an index in ``[0, size)``."""
    return ((hashes >> np.uint64(32)) * sizes >> np.uint64(32)).view(np.int64)
