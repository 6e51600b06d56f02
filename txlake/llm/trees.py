"""Gradient-boosted classification trees with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. Each tree samples ``feature_share`` of the features, so no prediction relies on just one."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 3
    feature_share: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Node arrays for a tree ensemble. Leaves point to themselves, so every traversal can take ``depth`` steps."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row, vectorised over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.bias + self.value[nodes].sum(axis=1)


_NODE_DTYPE = np.dtype(
    [
        ("feature", int),
        ("threshold", float),
        ("left", int),
        ("right", int),
        ("value", float),
    ]
)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit gradient-boosted trees to 0/1 labels by minimising the logistic loss.

    ``constraints`` sets how the margin varies with each feature: 1 for non-decreasing, -1 for non-increasing
    and 0 for unconstrained. If either class is missing, no trees are fitted and every margin is 0.
    """
    nodes, roots, bias = [], [], 0.0
    if 0 < labels.sum() < len(labels):
        bias = float(np.log(labels.mean() / (1 - labels.mean())))
        grower = _TreeGrower(features, np.asarray(constraints), params, bias)
        roots = [grower.add_tree(labels) for _ in range(params.trees)]
        nodes = grower.nodes
    node_array = np.array(nodes, _NODE_DTYPE)
    return Forest(
        bias,
        params.depth,
        np.array(roots, int),
        *(node_array[name].copy() for name in _NODE_DTYPE.names)
    )


class _TreeGrower:
    """Grows trees on binned features using Newton steps, and tracks each training row's margin."""

    def __init__(
        self,
        features: np.ndarray,
        constraints: np.ndarray,
        params: BoostingParams,
        bias: float,
    ):
        self.nodes: list[tuple] = []
        self._boosting = params
        self._directions = constraints[:, None]
        self._cuts = [_cuts(column, params.bins) for column in features.T]
        self._bins = np.array(
            [
                np.searchsorted(*pair)
                for pair in zip(self._cuts, features.T, strict=True)
            ]
        )
        self._margins = np.full(len(features), bias)
        self._random, self._is_seen = np.random.default_rng(params.seed), np.ones_like(
            self._directions, bool
        )

    def add_tree(self, labels: np.ndarray) -> int:
        n_features = len(self._is_seen)
        self._is_seen = (
            self._random.permutation(n_features)[:, None]
            < self._boosting.feature_share * n_features
        )
        probabilities = sigmoid(self._margins)
        stats = np.array(
            [
                labels - probabilities,
                probabilities * (1 - probabilities),
                np.ones(len(labels)),
            ]
        )
        return self._grow(
            np.arange(len(labels)), stats, self._boosting.depth, (-np.inf, np.inf)
        )

    def _grow(
        self,
        rows: np.ndarray,
        stats: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
    ) -> int:
        """Add a subtree with leaf steps within ``bounds``. ``stats`` holds negative gradients, Hessians and counts."""
        node = len(self.nodes)
        value = (
            self._boosting.learning_rate * self._best_step(stats.sum(axis=1), bounds)[0]
        )
        self.nodes.append((0, 0.0, node, node, value))
        split = self._best_split(rows, stats, bounds) if depth else None
        if split is None:
            self._margins[rows] += value
            return node
        feature, split_bin, midpoint = split
        # Bounding one child's leaves below the midpoint and the other's above it keeps the whole tree monotonic.
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {1: (lower, upper), 0: (bounds, bounds), -1: (upper, lower)}[
            self._directions[feature, 0]
        ]
        goes_left = self._bins[feature, rows] <= split_bin
        left = self._grow(
            rows[goes_left], stats[:, goes_left], depth - 1, child_bounds[0]
        )
        right = self._grow(
            rows[~goes_left], stats[:, ~goes_left], depth - 1, child_bounds[1]
        )
        self.nodes[node] = (feature, self._cuts[feature][split_bin], left, right, 0.0)
        return node

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, bounds: tuple[float, float]
    ) -> tuple | None:
        bins = self._bins[:, rows]
        left = np.cumsum(
            [
                [np.bincount(row, stat, self._boosting.bins) for row in bins]
                for stat in stats
            ],
            2,
        )
        parent = left[:, :, -1:]
        right = parent - left
        (left_step, left_gain), (right_step, right_gain) = self._best_step(
            left, bounds
        ), self._best_step(right, bounds)
        is_valid = np.minimum(left[2], right[2]) >= self._boosting.min_leaf_rows
        is_valid &= self._is_seen & (self._directions * (right_step - left_step) >= 0)
        gains = np.where(
            is_valid, left_gain + right_gain - self._best_step(parent, bounds)[1], 0
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_step[best] + right_step[best]) / 2)
            if gains[best] > 1e-6
            else None
        )

    def _best_step(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value clipped to ``bounds``, and the resulting loss reduction."""
        hessian = sums[1] + self._boosting.l2
        step = np.clip(sums[0] / hessian, *bounds)
        return step, step * (sums[0] - hessian * step / 2)


def _cuts(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return thresholds midway between adjacent values, at quantiles and the widest gaps (likely class boundaries)."""
    distinct, n_gaps = np.unique(column), n_bins // 8
    quantiles = np.quantile(
        column, np.linspace(0, 1, n_bins - n_gaps - 1, endpoint=False), method="lower"
    )
    indices = np.union1d(
        np.searchsorted(distinct, quantiles),
        np.argsort(-np.diff(distinct), kind="stable")[:n_gaps],
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2
