"""A quality classifier trained on preference pairs using the Bradley-Terry model.

A text's strength is linear in its features, and text A is preferred to text B with probability
``sigmoid(strength_a - strength_b)``. Pairwise preferences do not define a decision threshold,
so the corpus is then ranked and thresholded at a quantile of its strengths.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.llm.batches import filter_texts, map_texts
from txlake.llm.text_statistics import (
    count_statistics,
    feature_matrix,
    collect_features,
)
from txlake.llm.trees import sigmoid
from txlake.sources.scratch import materialize

# The score of a document exactly at the cutoff.
PASS_SCORE = 0.7

# Strengths are binned into levels of width 1/256 between -64 and 64, which limits the histogram to 32,768 rows.
_LEVELS_PER_UNIT, _MAX_STRENGTH = 256, 64
_LEVELS = 2 * _LEVELS_PER_UNIT * _MAX_STRENGTH
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """Models a text's strength as a sum of piecewise linear functions, one per feature."""

    knots: list[np.ndarray]
    weights: np.ndarray

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Compute the strength of each full text from its content alone."""
        return (
            _ramp_basis(feature_matrix(count_statistics(texts)), self.knots)
            * self.weights
        ).sum(axis=1)


@dataclass(frozen=True)
class Ranking:
    """A ranked corpus and the cutoff ``quantile`` below which documents are rejected.

    ``scores`` has one row per input row: ``doc_id``, ``strength``, a ``score`` from 0 to 1 that increases
    with strength and equals ``PASS_SCORE`` at the cutoff, and ``predicted`` (1 at or above the cutoff, else 0).
    """

    ranker: Ranker
    quantile: float
    min_strength: float
    scores: DataFrame

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows at or above the cutoff, preserving all columns. Rescoring avoids shuffling the texts."""
        ranker = self.ranker
        min_strength = self.min_strength
        return filter_texts(
            docs, lambda texts: _clip_strengths(ranker.strengths(texts)) >= min_strength
        )


def pairs_from_labels(
    labels: DataFrame, max_per_class: int = 10_000, pairs_per_id: int = 4, seed: int = 0
) -> DataFrame:
    """Build preference pairs (``winner``, ``loser``) from ``doc_id`` and a ``quality`` label of 0 or 1.

    At most ``max_per_class`` ids per class are sampled by hash, and each is paired with at least
    ``pairs_per_id`` random ids from the other class. Labels containing nulls are ignored.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()

    def sample_ids(condition: str) -> np.ndarray:
        ids = (
            valid_labels.filter(condition)
            .select(F.col("doc_id").cast("long"))
            .distinct()
        )
        return (
            ids.orderBy(F.xxhash64("doc_id"))
            .limit(max_per_class)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    ids_by_class = {
        "winner": sample_ids("quality > 0"),
        "loser": sample_ids("quality <= 0"),
    }
    class_sizes = [len(ids) for ids in ids_by_class.values()]
    n_pairs = pairs_per_id * max(class_sizes) if all(class_sizes) else 0
    rng = np.random.default_rng(seed)
    pairs = pa.table(
        {
            name: rng.permutation(np.resize(ids, n_pairs))
            for name, ids in ids_by_class.items()
        }
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    docs: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 40_000,
    pieces: int = 4,
    l2: float = 1e-4,
) -> Ranker:
    """Fit a ranker by minimising the logistic loss on the feature differences of ``winner`` and ``loser``.

    At most ``max_pairs`` distinct pairs are sampled by hash. Pairs with a null id or an id that matches
    no document are ignored. If no pairs remain, all texts have strength 0.
    """
    valid_pairs = pairs.select("winner", "loser").dropna().distinct()
    sample = (
        valid_pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs).toArrow()
    )
    features, found = collect_features(
        docs, np.concatenate([column.to_numpy() for column in sample.columns])
    )
    features = features[np.tile(found.reshape(2, -1).all(axis=0), 2)]
    knots = [_compute_knots(column, pieces) for column in features.T]
    winners, losers = np.split(features, 2)
    return Ranker(
        knots,
        _fit_weights(_ramp_basis(winners, knots) - _ramp_basis(losers, knots), l2),
    )


def rank_documents(
    docs: DataFrame, ranker: Ranker, cutoff: float | DataFrame
) -> Ranking:
    """Score every text and threshold the corpus at a quantile of the scores.

    ``cutoff`` is either that quantile, or labels (``doc_id``, ``quality``) used to select the quantile
    with the fewest misclassifications. If the labels do not support rejecting anything, the quantile is 0.

    Ties are never split, so at most the given fraction is rejected. Null texts are scored as empty
    strings, and ids may be null or duplicated.
    """
    strengths = map_texts(
        docs,
        lambda texts: {"strength": _clip_strengths(ranker.strengths(texts))},
        "strength double",
    )
    strengths = materialize(strengths)
    levels = strengths.select(
        "doc_id",
        F.expr(f"floor(strength * {_LEVELS_PER_UNIT}) + {_LEVELS // 2} AS level"),
    )
    cum_counts = _cumulative_by_level(levels.groupBy("level").count(), "count")
    if isinstance(cutoff, DataFrame):
        level = _find_best_cutoff_level(
            levels.join(
                cutoff.select("doc_id", "quality").dropna().distinct(), "doc_id"
            )
        )
    else:
        level = np.searchsorted(
            cum_counts, cum_counts[cum_counts <= cutoff * cum_counts[-1]].max()
        )
    min_strength = float(level / _LEVELS_PER_UNIT - _MAX_STRENGTH)

    meets_cutoff = F.col("strength") >= min_strength
    odds_against = (1 / PASS_SCORE - 1) * F.exp(min_strength - F.col("strength"))
    score = 1 / (1 + odds_against)
    # Clamp the score so that floating-point rounding cannot push it across PASS_SCORE.
    score = F.when(meets_cutoff, F.greatest(score, F.lit(PASS_SCORE))).otherwise(
        F.least(score, F.lit(math.nextafter(PASS_SCORE, 0)))
    )
    scores = strengths.withColumns(
        {"score": score, "predicted": meets_cutoff.cast("int")}
    )
    return Ranking(
        ranker, float(cum_counts[level] / max(cum_counts[-1], 1)), min_strength, scores
    )


def _clip_strengths(strengths: np.ndarray) -> np.ndarray:
    return np.clip(strengths, -_MAX_STRENGTH, _MAX_STRENGTH - 1 / _LEVELS_PER_UNIT)


def _compute_knots(column: np.ndarray, pieces: int) -> np.ndarray:
    """Return evenly spaced knots over the feature's range, excluding outliers."""
    return (
        np.unique(np.linspace(*np.quantile(column, [0.001, 0.999]), pieces + 1))
        if len(column)
        else column
    )


def _ramp_basis(features: np.ndarray, knots: list[np.ndarray]) -> np.ndarray:
    """Expand each feature into ramp basis functions that rise from 0 to 1 between adjacent knots."""
    ramps = (
        (column[:, None] - edges[:-1]) / np.diff(edges)
        for column, edges in zip(features.T, knots, strict=True)
    )
    return np.hstack([np.clip(ramp, 0, 1) for ramp in ramps])


def _fit_weights(differences: np.ndarray, l2: float) -> np.ndarray:
    """Minimise ``mean(log(1 + exp(-differences @ w))) + l2 * |w|^2 / 2`` with Newton's method."""
    n_pairs = max(len(differences), 1)
    n_features = differences.shape[1]
    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS):
        error_prob = sigmoid(-differences @ weights)
        gradient = l2 * weights - error_prob @ differences / n_pairs
        hessian = (
            l2 * np.eye(n_features)
            + (differences.T * (error_prob * (1 - error_prob))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.linalg.norm(step) < 1e-8:
            break
    return weights


def _cumulative_by_level(histogram: DataFrame, value_col: str) -> np.ndarray:
    """Return the exclusive prefix sums of ``value_col`` by level, followed by the total."""
    rows = histogram.select("level", value_col).toArrow()
    level_totals = np.bincount(
        rows["level"].to_numpy(), rows[value_col].to_numpy(), _LEVELS
    )
    return np.concatenate([[0], np.cumsum(level_totals)])


def _find_best_cutoff_level(labelled: DataFrame) -> int:
    """Return the cutoff level with the fewest misclassified labels. On ties, prefer 0, then the middle level."""
    balance = labelled.groupBy("level").agg(
        F.expr("sum(if(quality > 0, 1, -1)) AS balance")
    )
    extra_errors = _cumulative_by_level(balance, "balance")
    best_levels = np.flatnonzero(extra_errors == extra_errors.min())
    return 0 if best_levels[0] == 0 else int(best_levels[len(best_levels) // 2])
