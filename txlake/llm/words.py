"""Word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txlake.llm.arrays import Lists, combine_hashes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """Dictionary-encoded words: the batch's distinct words, and each text as indices into that ``vocabulary``."""

    vocabulary: pa.Array
    codes: Lists

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        encoded = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def hashes(self) -> Lists:
        """Return the word hashes of each text."""
        return Lists(self.vocabulary_hashes()[self.codes.values], self.codes.lengths)


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary, Lists(encoded.indices.to_numpy().astype(np.int64), lengths)
    )


def hash_lowercase_words(texts: pa.Array) -> Lists:
    """Return the word hashes of each text after ASCII lowercasing."""
    return split_words(pc.ascii_lower(texts)).hashes()


def window_hashes(hashes: Lists, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the sliding window starting at each position, and a mask of the full-size windows.

    Windows are truncated at the end of their list.
    """
    remaining = hashes.offsets[1:][hashes.owners] - np.arange(len(hashes.values))
    windows = hashes.values
    for offset in range(1, window_size):
        windows = combine_hashes(
            windows, np.roll(hashes.values, -offset) * (remaining > offset)
        )
    return windows, remaining >= window_size
