"""The SentencePiece BPE merge algorithm, vectorised over all words in a batch of texts."""

import heapq
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from txlake.llm.arrays import Lists, combine_hashes, mix64

# SentencePiece's whitespace marker.
_SPACE = "▁"
_NORMALIZATION_PROBE = " A  ﬁ\t"

_ID_BITS = 21
_SLOT_MULTIPLIER = 0x2545F4914F6CDD1D
# Segments longer than this use a heap, because rescanning them for every merge would take quadratic time.
_LONGEST_SCANNED = 128


class PieceModel:
    """A lossless BPE model with byte fallback and no normalisation.

    Raises:
        ValueError: If the model cannot round-trip every text.
    """

    def __init__(self, serialized: bytes):
        processor = SentencePieceProcessor(model_proto=serialized)
        vocab = processor.id_to_piece(list(range(len(processor))))
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        expected = f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE)
        if (
            processor.unk_id() in self._byte_ids
            or processor.normalize(_NORMALIZATION_PROBE) != expected
        ):
            raise ValueError(
                "the model needs byte fallback, a leading space and no normalisation"
            )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = {
            p.replace(_SPACE, " "): i
            for i, p in enumerate(vocab)
            if not any(check(i) for check in special_checks)
        }
        self.no_piece = len(vocab)
        self._char_ids = np.full(0x110000, self.no_piece, np.int32)
        self._char_ids[[ord(piece) for piece in ids if len(piece) == 1]] = [
            ids[p] for p in ids if len(p) == 1
        ]
        splits = (
            (piece[:pos], piece[pos:], i)
            for piece, i in ids.items()
            for pos in range(1, len(piece))
        )
        self.merges = _PairTable(
            {(ids[a], ids[b]): i for a, b, i in splits if a in ids and b in ids},
            self.no_piece,
        )
        bigrams = {
            (ids[a], ids[b]): 1
            for piece in ids
            for a, b in pairwise(piece)
            if a in ids and b in ids
        }
        self.adjacent_in_a_piece = _PairTable(bigrams, 0)
        scores = np.append(processor.get_score(list(range(len(vocab)))), -np.inf)
        self.ranks = np.unique(-scores, return_inverse=True)[1]
        self.piece_keys = (
            mix64(np.arange(1, len(scores) + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

        surfaces = [
            b"" if processor.is_control(i) else "�".encode() for i in range(len(vocab))
        ]
        for piece, piece_id in ids.items():
            surfaces[piece_id] = piece.encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._unknown = processor.unk_id()
        self._surfaces = Lists(
            np.frombuffer(b"".join(surfaces), np.uint8),
            np.array([len(s) for s in surfaces]),
        )

    def encode(self, texts: list[str], keys: np.ndarray, dropout: float) -> Lists:
        """Encode each text as token ids, using its 64-bit key to seed merge dropout."""
        # Prepend the model's leading space and delimit each text with sentinels that map to no piece.
        framed = [f"\0 {text}\0" if text else "\0\0" for text in texts]
        chars = Lists(
            np.frombuffer("".join(framed).encode("utf-32-le"), "<u4"),
            np.array([len(t) for t in framed]),
        )
        is_text = np.ones(len(chars.values), bool)
        is_text[chars.offsets[:-1]] = is_text[chars.offsets[1:] - 1] = False
        symbols = np.where(is_text, self._char_ids[chars.values], self.no_piece).astype(
            np.int64
        )
        positions = np.arange(len(symbols)) - np.repeat(
            chars.offsets[:-1], chars.lengths
        )
        position_keys = combine_hashes(
            np.repeat(keys, chars.lengths), positions.view(np.uint64)
        ).astype(np.uint32)
        _MergeQueue(self, symbols, position_keys, round(dropout * 2**32)).run()

        token_counts = (is_text & (symbols >= 0)).astype(np.int64)
        unknown = np.flatnonzero(is_text & (symbols == self.no_piece))
        token_counts[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], chars.values[unknown], side="right"
        )
        ids = np.repeat(symbols.astype(np.int32), token_counts)
        fallback_bytes = chars.values[unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self.no_piece] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return Lists(ids, chars.sums(token_counts))

    def decode(self, ids: Lists) -> list[str]:
        """Decode each list of token ids to text."""
        is_known = (ids.values >= 0) & (ids.values < self.no_piece)
        surfaces = self._surfaces.take(np.where(is_known, ids.values, self._unknown))
        texts = Lists(surfaces.values, ids.sums(surfaces.lengths)).split()
        return [
            text.tobytes().removeprefix(b" ").decode(errors="replace") for text in texts
        ]


class _MergeQueue:
    """Merges symbols in place, highest score first and leftmost on ties; -1 marks a position removed by a merge.

    A merge cannot span two characters that are never adjacent in any piece, so the segments between
    such pairs are independent, and each step applies the next merge to all of them at once.
    """

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        position_keys: np.ndarray,
        drop_threshold: int,
    ):
        self._model = model
        self._symbols = symbols
        self._place_keys = position_keys
        self._skip_below = drop_threshold
        positions = np.arange(len(symbols))
        self._previous = positions - 1
        self._next = positions + 1
        self._nothing = int(model.ranks[model.no_piece]) << 32
        # For the pair starting at each position: the merged piece, and its rank and position packed into one integer.
        self._pieces = np.full(len(symbols), model.no_piece)
        self._entries = np.full(len(symbols), self._nothing)

    def run(self) -> None:
        is_mergeable = self._model.adjacent_in_a_piece.find(
            self._symbols[:-1], self._symbols[1:]
        )
        self._propose(np.flatnonzero(is_mergeable))
        segments = np.flatnonzero(np.diff(is_mergeable, prepend=0, append=0)).reshape(
            -1, 2
        )
        is_long = segments[:, 1] - segments[:, 0] > _LONGEST_SCANNED
        for start, end in segments[is_long]:
            self._run_heap(sorted(self._entries[start:end].tolist()))
        segments = segments[~is_long]
        while len(segments):
            best = np.minimum.reduceat(self._entries, segments.ravel())[::2]
            active = np.flatnonzero(best < self._nothing)
            segments = segments[active]
            lefts = best[active] & 2**32 - 1
            self._merge(lefts)
            self._propose(lefts)
            self._propose(self._previous[lefts[lefts > segments[:, 0]]])

    def _run_heap(self, heap: list[int]) -> None:
        while heap and heap[0] < self._nothing:
            entry = heapq.heappop(heap)
            if self._entries[left := entry & 2**32 - 1] == entry:
                self._merge(left)
                changed = np.array([self._previous[left], left])
                self._propose(changed)
                for candidate in self._entries[changed].tolist():
                    heapq.heappush(heap, candidate)

    def _propose(self, lefts: np.ndarray) -> None:
        """Enqueue the candidate merges starting at these positions, except those skipped by dropout."""
        model = self._model
        pieces = model.merges.find(
            self._symbols[lefts], self._symbols[self._next[lefts]]
        )
        pieces[
            self._place_keys[lefts] * model.piece_keys[pieces] < self._skip_below
        ] = model.no_piece
        self._pieces[lefts], self._entries[lefts] = (
            pieces,
            model.ranks[pieces] << 32 | lefts,
        )

    def _merge(self, lefts: np.ndarray | int) -> None:
        rights = self._next[lefts]
        successors = self._next[rights]
        self._symbols[lefts], self._symbols[rights], self._entries[rights] = (
            self._pieces[lefts],
            -1,
            self._nothing,
        )
        self._next[lefts], self._previous[successors] = successors, lefts


class _PairTable:
    """A linear-probing hash table that maps pairs of ids to an id and supports vectorised lookups."""

    def __init__(self, pairs: dict[tuple[int, int], int], default: int):
        self._slot_bits = (8 * len(pairs)).bit_length()
        self._entries = np.full(
            2**self._slot_bits + len(pairs) + 1, -1 << _ID_BITS | default
        )
        keys = np.array([left << _ID_BITS | right for left, right in pairs], np.int64)
        for slot, key, value in zip(
            self._slots(keys).tolist(), keys.tolist(), pairs.values(), strict=True
        ):
            while self._entries[slot] >= 0:
                slot += 1
            self._entries[slot] = key << _ID_BITS | value

    def find(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        keys = lefts << _ID_BITS | rights
        slots = self._slots(keys)
        entries = self._entries[slots]
        collisions = np.flatnonzero((entries >= 0) & (entries >> _ID_BITS != keys))
        while len(collisions):
            slots[collisions] += 1
            entries[collisions] = probed = self._entries[slots[collisions]]
            collisions = collisions[
                (probed >= 0) & (probed >> _ID_BITS != keys[collisions])
            ]
        return entries & 2**_ID_BITS - 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys * _SLOT_MULTIPLIER >> 63 - self._slot_bits & 2**self._slot_bits - 1
