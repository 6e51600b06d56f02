"""SetSketch (Ertl, 2021): a compact set sketch that is both mergeable and locality-sensitive.

Every element generates an exponentially distributed value for each register. A register keeps the
minimum, quantized to one of 256 exponentially spaced levels. The probability that two sets match in a
register is at least their Jaccard similarity, and the sketch of their union is the element-wise maximum.
"""

import math
from typing import NamedTuple

import numpy as np

from txlake.llm.arrays import GOLDEN_GAMMA, Lists, mix64

# With this base and rate, one-byte registers cover cardinalities from one to a billion.
BASE, RATE = 1.12, 20.0

_GRID = np.linspace(0, 1, 51)
_MIN_BAND_CHANCE, _MAX_BAND_ROWS = 0.25, 16


class Banding(NamedTuple):
    """An LSH layout that splits a sketch into ``bands`` of ``rows`` registers each."""

    rows: int
    bands: int

    @classmethod
    def for_threshold(cls, threshold: float, false_negative_rate: float) -> "Banding":
        """Enough bands that sets right on the threshold differ in all of them only with ``miss_chance``."""
        rows = max(
            (
                n
                for n in range(1, _MAX_BAND_ROWS + 1)
                if threshold**n >= _MIN_BAND_CHANCE
            ),
            default=1,
        )
        return cls(
            rows,
            (
                1
                if threshold == 1
                else math.ceil(
                    math.log(false_negative_rate) / math.log1p(-(threshold**rows))
                )
            ),
        )

    @property
    def registers(self) -> int:
        """The number of registers in the sketch."""
        return self.rows * self.bands


def sketch(sets: Lists, registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set gets all zeros.

    Each element generates its values in ascending order, as points of a Poisson process that are each
    assigned to a random register, and stops once it cannot lower any minimum. A large set therefore
    costs about one draw per element, regardless of the number of registers.
    """
    minima = np.full((len(sets.lengths), registers), np.inf)
    elements = sets.values
    set_ids = sets.owners
    last_points = np.zeros(len(sets.values))
    num_draws = 0
    while len(elements):
        draws = np.arange(num_draws, num_draws + 1 + num_draws // 4, dtype=np.uint64)[
            :, None
        ]
        bits = mix64(elements + draws * GOLDEN_GAMMA).view(np.int64)
        points = np.log(((bits & 2**40 - 1) + 0.5) / 2**40) / (-RATE * registers)
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        flat_indices = set_ids * registers + (
            (bits >> 40 & 2**24 - 1) * registers >> 24
        )
        np.minimum.at(minima.ravel(), flat_indices.ravel(), points.ravel())
        active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_draws = num_draws + len(draws)
    return np.clip(np.floor(1 - np.log(minima) / math.log(BASE)), 0, 255).astype(
        np.uint8
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(left, right)


class JointEstimate:
    """Maximum-likelihood estimator of the Jaccard similarity between one set and each of several others.

    It uses the set sizes and the counts of larger, smaller and equal registers, which carry more
    information than the fraction of equal registers alone.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._larger = (registers > other_registers).sum(axis=1, keepdims=True)
        self._smaller = (registers < other_registers).sum(axis=1, keepdims=True)
        self._equal = len(registers) - self._larger - self._smaller
        self._share = (size / (size + other_sizes))[:, None]
        self._limit = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
            :, None
        ]

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, to within 0.01."""
        return (
            self._limit[:, 0]
            * _GRID[self._log_likelihood(self._limit * _GRID).argmax(axis=1)]
        )

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return False only where a likelihood-ratio test at level ``false_negative_rate`` rules out the threshold."""
        estimate = self.similarity()[:, None]
        log_ratio = self._log_likelihood(estimate) - self._log_likelihood(
            np.minimum(self._limit, threshold)
        )
        return (
            (self._limit >= threshold)
            & ((estimate >= threshold) | (log_ratio <= -math.log(false_negative_rate)))
        )[:, 0]

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def prob_larger_register(size_fraction: np.ndarray) -> np.ndarray:
            """Return the probability that the set with this fraction of the summed sizes has the larger register."""
            exclusive_fraction = size_fraction - (1 - size_fraction) * similarity
            return np.maximum(
                -np.log1p(exclusive_fraction * (1 / BASE - 1)) / math.log(BASE), 1e-300
            )

        p_larger = prob_larger_register(self._share)
        p_smaller = prob_larger_register(1 - self._share)
        unequal_term = self._larger * np.log(p_larger) + self._smaller * np.log(
            p_smaller
        )
        return unequal_term + self._equal * np.log1p(-p_larger - p_smaller)
