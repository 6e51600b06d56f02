"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import hashlib
import os
import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from txlake.llm.arrays import Lists, ranges
from txlake.llm.words import split_words

_PLAIN_WORD = re.compile(r"([A-Za-z]+)([!#$%&*,.:;?]*)")

# A fast path is only enabled if its output matches the tokenizer's on these inputs.
_SPACING_PROBE = " It's  a\tsmall\n\nTest,\r\n12 ,\x0bnaïve\x0c! "
_PLAIN_PROBES = (
    "a",
    "The",
    "UNHEARD",
    "mixedCase.",
    "words,",
    "so?!",
    "x#$%&*",
    "etc...",
    "end:;",
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Tokenizes texts without truncation or special tokens, using two fast paths where they apply.

    If the tokenizer discards whitespace, texts are encoded word by word and each word's token ids
    are cached. If it also lowercases and splits off punctuation, the letters of a plain ASCII word
    are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def __reduce__(self) -> tuple:
        return TextEncoder, (self._definition,)

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str) -> "Broadcast[TextEncoder]":
        """Broadcast an encoder for the vocabulary file, so executors do not need access to ``path``."""
        return spark.sparkContext.broadcast(cls(Path(path).read_text(encoding="utf-8")))

    @property
    def sha256(self) -> str:
        """The SHA-256 hex digest of the vocabulary file."""
        return hashlib.sha256(self._definition.encode()).hexdigest()

    @property
    def vocabulary_size(self) -> int:
        """The largest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text as 32-bit integers."""
        if self._words is None:
            return _as_lists(self._encode_each(texts.to_pylist()))
        vocabulary, codes = split_words(texts)
        ids_per_word = self._words.encode(vocabulary).take(codes.values)
        return Lists(ids_per_word.values, codes.sums(ids_per_word.lengths))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> "_WordCache | None":
        full_text_ids, *ids_per_word = self._encode_each(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        if full_text_ids != list(chain.from_iterable(ids_per_word)):
            return None
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_added_token_conflict = any(
            _PLAIN_WORD.fullmatch(f"a{token.content}") for token in added_tokens
        )
        probes_match = self._encode_plain(list(_PLAIN_PROBES)) == self._encode_each(
            list(_PLAIN_PROBES)
        )
        return _WordCache(
            self._encode_plain
            if probes_match and not has_added_token_conflict
            else self._encode_each
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_plain(self, words: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        encode_cached = lru_cache(lambda text: self._encode_each([text])[0])

        def encode_word(word: str) -> list[int]:
            if match := _PLAIN_WORD.fullmatch(word):
                return [
                    token.id for token in tokenize(match[1].lower())
                ] + encode_cached(match[2])
            return encode_cached(word)

        return [encode_word(word) for word in words]


class _WordCache:
    """Direct-mapped word-to-token-ids cache of at most 100 MB. A word's hash is split into a slot index and a tag."""

    _SLOTS, _POOL_IDS = 2**22, 2**23

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]]):
        self._encode_words = encode_words
        self._slots = np.zeros(
            self._SLOTS, [("name", np.int64), ("start", np.int32), ("length", np.int32)]
        )
        self._pool = np.empty(self._POOL_IDS, np.int32)
        self._used = 0

    def encode(self, words: pa.Array) -> Lists:
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                words.cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
        )
        slots, tags = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        slots = slots % self._SLOTS
        entries = self._slots.take(slots)
        hits = np.flatnonzero(entries["name"] == tags)
        misses = np.flatnonzero(entries["name"] != tags)
        hit_lengths = entries["length"][hits].astype(np.int64)
        hit_ids = self._pool[ranges(entries["start"][hits], hit_lengths)]
        miss_ids = _as_lists(
            self._encode_words(
                words.take(misses).to_numpy(zero_copy_only=False).tolist()
            )
        )
        self._remember(slots[misses], tags[misses], miss_ids)
        all_ids = Lists(
            np.concatenate([hit_ids, miss_ids.values]),
            np.concatenate([hit_lengths, miss_ids.lengths]),
        )
        return all_ids.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))

    def _remember(self, slots: np.ndarray, tags: np.ndarray, ids: Lists) -> None:
        end = self._used + len(ids.values)
        if end > self._POOL_IDS:
            self._slots[:], self._used = 0, 0
            return
        self._slots[slots] = np.rec.fromarrays(
            [tags, self._used + ids.offsets[:-1], ids.lengths], self._slots.dtype
        )
        self._pool[self._used : end], self._used = ids.values, end


def _as_lists(ids: list[list[int]]) -> Lists:
    return Lists(
        np.fromiter(chain.from_iterable(ids), np.int32),
        np.fromiter(map(len, ids), np.int64, len(ids)),
    )
