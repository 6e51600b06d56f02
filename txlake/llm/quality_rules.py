"""Quality rules: two fixed checks, then gradient-boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents. Inference is a map-only
transformation and needs no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.llm.batches import Columns, filter_texts, map_texts
from txlake.llm.text_statistics import (
    FEATURES,
    count_statistics,
    feature_matrix,
    collect_features,
)
from txlake.llm.trees import BoostingParams, Forest, fit_forest, sigmoid

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Regardless of the labels, the score is non-increasing in features marked -1 and non-decreasing in those marked 1.
MONOTONE_CONSTRAINTS = {
    "log_words": 1,
    "lettered_share": 1,
    "symbol_share": -1,
    "capital_share": -1,
    "exclamation_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "stutter_share": -1,
    "top_word_share": -1,
}

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, score double"
)


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit the trees to ``labels`` (``doc_id`` and a ``quality`` of 0 or 1).

    At most ``max_examples`` labels are sampled by the hash of their id. Labels are deduplicated, and
    those with nulls or no matching document are ignored. Unless both classes are present, the
    trees reject nothing.
    """
    valid_labels = labels.select("doc_id", "quality").dropna().distinct()
    sample = (
        valid_labels.orderBy(F.xxhash64("doc_id"), "quality")
        .limit(max_examples)
        .toArrow()
    )
    features, found = collect_features(docs, sample["doc_id"].to_numpy())
    targets = (sample["quality"].to_numpy() > 0).astype(np.float64)
    return fit_forest(
        features[found],
        targets[found],
        [MONOTONE_CONSTRAINTS.get(name, 0) for name in FEATURES],
        boosting,
    )


def apply_rules(docs: DataFrame, forest: Forest) -> DataFrame:
    """Compute statistics and quality check results for each full text, returning one row per input row.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: the number of words in repeated 5-grams.
    - ``base_failed``: fewer than 10 words, or over 20% of them in repeated 5-grams. Null and empty texts fail.
    - ``score``: the predicted probability that the text is high quality.
    - ``kept``: the base checks passed and the score is at least 0.5.

    The id is only passed through, so it may be null or duplicated.
    """
    return map_texts(docs, partial(_evaluate_rules, forest), _RESULT_SCHEMA)


def filter_by_rules(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return the rows that ``apply_rules`` marks as ``kept``, preserving all columns."""
    return filter_texts(docs, lambda texts: _evaluate_rules(forest, texts)["kept"])


def _evaluate_rules(forest: Forest, texts: pa.Array) -> Columns:
    counts = count_statistics(texts)
    n_words = counts["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    margin = forest.margin(feature_matrix(counts))
    return {
        **counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (margin >= 0),
        "score": sigmoid(margin),
    }
