"""Tests for the quality rules and the pairwise classifier."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    junk,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tests.rows import get_query_plan, values
from txlake.llm import queries
from txlake.llm.quality_ranker import (
    PASS_SCORE,
    fit_ranker,
    pairs_from_labels,
    rank_documents,
)
from txlake.llm.quality_rules import apply_rules, fit_rules, filter_by_rules
from txlake.llm.tables import read_table
from txlake.llm.trees import BoostingParams, fit_forest

_rng = random.Random(1)
IS_GOOD = [doc_id % 4 > 0 for doc_id in range(400)]
TEXTS = [
    (prose if is_good else junk)(_rng, _rng.randint(60, 200)) for is_good in IS_GOOD
]


@pytest.fixture(scope="module")
def labels(spark):
    """Return labels for the first half of the corpus, plus duplicate, null and unmatched label rows."""
    valid_rows = [
        (doc_id, int(is_good)) for doc_id, is_good in enumerate(IS_GOOD[:200])
    ]
    return spark.createDataFrame(
        [*valid_rows, *valid_rows[:9], (None, 0), (300, None), (999, 0)],
        "doc_id long, quality int",
    )


@pytest.fixture(scope="module")
def forest(spark, labels):
    return fit_rules(make_documents_df(spark, TEXTS), labels)


@pytest.fixture(scope="module")
def ranker(spark, labels):
    return fit_ranker(make_documents_df(spark, TEXTS), pairs_from_labels(labels))


def test_trees_enforce_monotonic_constraints_on_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = np.sin(9 * features).sum(axis=1) + features[:, 0] - features[:, 1]
    forest = fit_forest(
        features, (signal > 0).astype(float), [1, -1, 0], BoostingParams(trees=25)
    )

    def get_margin_deltas(feature_index: int) -> np.ndarray:
        grid = np.repeat(features[:50], 100, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 100), 50)
        return np.diff(forest.margin(grid).reshape(50, 100))

    assert get_margin_deltas(0).min() >= -1e-12 < 0.1 < get_margin_deltas(0).max()
    assert get_margin_deltas(1).max() <= 1e-12 and get_margin_deltas(1).min() < -0.1
    assert get_margin_deltas(2).min() < 0 < get_margin_deltas(2).max()


def test_vectorized_scoring_matches_recursive_tree_traversal():
    features = np.random.default_rng(1).random((500, 4))
    forest = fit_forest(
        features,
        (features[:, 0] * features[:, 1] > 0.2).astype(float),
        [0] * 4,
        BoostingParams(trees=8),
    )

    def get_leaf_value(node: int, row: np.ndarray) -> float:
        if forest.left[node] == node:
            return forest.value[node]
        return get_leaf_value(
            (
                forest.left
                if row[forest.feature[node]] <= forest.threshold[node]
                else forest.right
            )[node],
            row,
        )

    expected = [
        forest.bias + sum(get_leaf_value(root, row) for root in forest.roots)
        for row in features
    ]
    assert forest.margin(features) == pytest.approx(expected)


def test_statistics_match_sql(spark, small_snapshot, forest):
    table = make_documents_table(
        EDGE_CASE_TEXTS
        + pq.read_table(f"{small_snapshot}/documents.parquet")["text"].to_pylist()
    )
    expected = run_sql(queries.BASE_STATISTICS_SQL, table)
    assert_same_table(
        apply_rules(spark.createDataFrame(table), forest).select(
            *expected.column_names
        ),
        expected,
    )


def test_rules_reject_unlabelled_low_quality_docs_without_shuffle(spark, forest):
    docs = with_conflicting_columns(spark.createDataFrame(make_documents_table(TEXTS)))
    assert values(apply_rules(docs, forest), "doc_id", "kept") == list(
        enumerate(IS_GOOD)
    )
    filtered_docs = filter_by_rules(docs, forest)
    assert (filtered_docs.columns, filtered_docs.count()) == (
        docs.columns,
        sum(IS_GOOD),
    )
    assert "Exchange" not in get_query_plan(filtered_docs)


def test_rules_classify_every_edge_case_row(spark, forest):
    docs = make_documents_df(
        spark, [TEXTS[1], TEXTS[1], TEXTS[1], None, ""], [1, 1, None, 2, 3]
    )
    expected = [(1, True), (1, True), (2, False), (3, False), (None, True)]
    assert values(apply_rules(docs, forest), "doc_id", "kept") == expected
    assert apply_rules(docs.limit(0), forest).isEmpty()


@pytest.mark.parametrize("known", ["false", "quality = 1"])
def test_only_base_checks_apply_with_empty_or_single_class_labels(spark, labels, known):
    docs = make_documents_df(spark, [*TEXTS[:8], "too short"])
    labels = labels.filter(known)
    assert filter_by_rules(docs, fit_rules(docs, labels)).count() == 8
    ranking = rank_documents(docs, fit_ranker(docs, pairs_from_labels(labels)), labels)
    assert (ranking.quantile, ranking.keep(docs).count()) == (0, 9)


def test_quantile_selected_from_labels_separates_classes(spark, labels, ranker):
    docs = with_conflicting_columns(make_documents_df(spark, TEXTS))
    ranking = rank_documents(docs, ranker, labels)
    assert ranking.quantile == 0.25
    assert values(ranking.scores, "doc_id", "predicted") == list(enumerate(IS_GOOD))
    assert values(ranking.keep(docs), "doc_id") == np.flatnonzero(IS_GOOD).tolist()


@pytest.mark.parametrize("quantile", [0, 0.1, 0.6])
def test_rejects_lowest_scoring_docs_up_to_given_quantile(spark, ranker, quantile):
    ranking = rank_documents(make_documents_df(spark, TEXTS), ranker, quantile)
    predicted = [label for _, label in values(ranking.scores, "strength", "predicted")]
    assert predicted == sorted(predicted)
    assert (
        quantile - 0.02
        <= predicted.count(0) / len(TEXTS)
        == ranking.quantile
        <= quantile
    )


def test_ranker_preserves_ties_and_scores_edge_case_rows(spark, ranker):
    assert (
        values(
            rank_documents(
                make_documents_df(spark, [TEXTS[1]] * 4), ranker, 0.5
            ).scores,
            "predicted",
        )
        == [1] * 4
    )
    docs = make_documents_df(
        spark, EDGE_CASE_TEXTS, [None, None, *[7] * (len(EDGE_CASE_TEXTS) - 2)]
    )
    scores = values(
        rank_documents(docs, ranker, 0.5).scores, "doc_id", "score", "predicted"
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and scores[-1] == scores[-2]
    assert all(
        0 <= score <= 1 and (score >= PASS_SCORE) == predicted
        for _, score, predicted in scores
    )
    assert rank_documents(docs.limit(0), ranker, 0.5).scores.isEmpty()


def test_ranker_learns_ordering_from_pairwise_preferences(spark):
    rng = random.Random(2)
    texts = [prose(rng, num_words) for num_words in range(20, 420, 4)]
    pairs = [sorted(rng.sample(range(0, 100, 2), 2), reverse=True) for _ in range(400)]
    ranker = fit_ranker(
        make_documents_df(spark, texts),
        spark.createDataFrame(pairs, "winner long, loser long"),
    )
    held_out_strengths = ranker.strengths(
        make_documents_table(texts[1::2])["text"].chunk(0)
    )
    assert (
        np.corrcoef(held_out_strengths.argsort().argsort(), np.arange(50))[0, 1] > 0.95
    )


def test_predicts_held_out_labels_without_leakage(spark, small_snapshot, tmp_path):
    labels = read_table(spark, small_snapshot, "labels")
    scores = queries.quality_ranking(spark, small_snapshot)
    rule_results = queries.quality_verdicts(spark, small_snapshot).select(
        "doc_id", "kept", "base_failed"
    )
    held_out = (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .join(rule_results, "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.97
    assert (held_out.kept == held_out.quality)[~held_out.base_failed].mean() >= 0.97

    flipped_quality = F.when(
        queries.assign_fold(4) == 2, 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, small_snapshot, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_table(queries.quality_ranking(spark, str(tmp_path)), scores.toArrow())
