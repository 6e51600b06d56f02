"""Build shingle sets from texts and link the near-duplicates within one small tile."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txlake.llm.arrays import Lists, run_starts
from txlake.llm.setsketch import Banding, JointEstimate
from txlake.llm.words import hash_lowercase_words, window_hashes


@dataclass(frozen=True)
class Similarity:
    """Two texts are linked if the Jaccard similarity of their ``words``-word shingles is at least ``percent``.

    LSH banding and the joint estimate each miss a pair exactly at that threshold with probability at
    most ``miss_chance``, and more similar pairs far less often. There are no false positives.
    """

    words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6

    @property
    def banding(self) -> Banding:
        """The LSH band layout of the sketch."""
        return Banding.for_threshold(self.percent / 100, self.miss_chance)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Lists:
    """Return each text's distinct shingles as sorted hashes.

    A text shorter than ``shingle_words`` yields one shingle; a text with no words yields none.
    """
    hashes = hash_lowercase_words(texts)
    windows, is_shingle = window_hashes(hashes, shingle_words)
    is_shingle[run_starts(hashes.owners)] = True
    shingles = Lists(windows, hashes.lengths).filter(is_shingle)
    for text_shingles in shingles.split():
        text_shingles.sort()
    is_first = np.zeros(len(shingles.values), bool)
    is_first[run_starts(shingles.values)] = is_first[run_starts(shingles.owners)] = True
    return shingles.filter(is_first)


def link_tile(
    sets: Lists, registers: np.ndarray, sides: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return, for each set in a tile, the smallest index in its connected component.

    Two sets are a candidate pair if they are on different ``sides``, not yet connected, and match in a band.
    Candidates that the joint estimate does not rule out are verified by exact Jaccard similarity.
    """
    num_sets = len(sides)
    banding = similarity.banding
    sizes = sets.lengths
    bands = np.unique(registers.view(f"V{banding.rows}"), return_inverse=True)[
        1
    ].astype(np.int32)
    vocabulary, codes = np.unique(sets.values, return_inverse=True)
    encoded_sets = Lists(codes, sizes)
    roots = np.arange(num_sets)
    is_member = np.zeros(len(vocabulary), bool)
    for i, current_set in enumerate(encoded_sets.split()[:-1]):
        candidates = np.flatnonzero((roots != roots[i]) & (sides != sides[i]))
        candidates = candidates[candidates > i]
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        estimate = JointEstimate(
            registers[i], sizes[i], registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            estimate.may_reach(similarity.percent / 100, similarity.miss_chance)
        ]
        candidate_sets = encoded_sets.take(candidates)
        is_member[current_set] = True
        overlap = candidate_sets.sums(is_member[candidate_sets.values])
        is_member[current_set] = False
        matches = candidates[
            100 * overlap
            >= similarity.percent * (sizes[i] + sizes[candidates] - overlap)
        ]
        roots_to_merge = roots[np.append(matches, i)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots
