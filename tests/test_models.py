"""Test models against holdout data or a reference implementation, and check for data leakage."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.metrics import task_totals
from tests.rows import (
    DAY,
    NO_BROADCAST_CONF,
    make_amount_rows,
    day,
    make_transactions_df,
    values,
    write_snapshot,
)
from txlake.config import CATEGORIES
from txlake.models import forecast, fraud, imputation, mixture, segments
from txlake.operators.cases import build_fraud_labels
from txlake.operators.joins import BROADCAST_BYTES
from txlake.queries import learned
from txlake.session import settings
from txlake.sources.snapshot import read_table, read_transactions


def pairwise_auc(result: pd.DataFrame, score_col: str) -> float:
    """Return ROC AUC: the probability that a fraud row outscores a non-fraud row, with ties counted as half."""
    labelled = result[result.is_fraud.notna()]
    is_fraud = labelled.is_fraud.astype(bool)
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    return (labelled[score_col].rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_fraud_classifier_meets_auc_threshold_on_holdout(spark, small_snapshot):
    result = learned.fraud_classifier(spark, small_snapshot).toPandas()
    holdout_df = read_transactions(spark, small_snapshot).filter(
        F.col("tx_date") >= learned.FRAUD_CUTOFF
    )
    assert sorted(result.tx_id) == values(holdout_df, "tx_id")
    assert result.fraud_score.between(0, 1).all()
    assert pairwise_auc(result, "fraud_score") >= 0.75


def test_holdout_labels_do_not_leak_into_fraud_scores(spark, small_snapshot):
    transactions_df = read_transactions(spark, small_snapshot)
    all_labels_df = build_fraud_labels(read_table(spark, small_snapshot, "tx_reviews"))
    train_labels_df = all_labels_df.join(
        transactions_df.filter(F.col("tx_date") < learned.FRAUD_CUTOFF),
        "tx_id",
        "left_semi",
    )
    scores_with_all_labels, scores_with_train_labels = (
        dict(
            values(
                fraud.score_with_labels(
                    transactions_df, labels_df, learned.FRAUD_CUTOFF
                ),
                "tx_id",
                "fraud_score",
            )
        )
        for labels_df in (all_labels_df, train_labels_df)
    )
    assert scores_with_all_labels == pytest.approx(scores_with_train_labels, abs=1e-9)


def test_single_class_training_set_predicts_that_class(spark):
    transactions_df = make_transactions_df(
        spark, [{}, {"tx_date": day(1), "merchant": None, "category": None}]
    )
    labels_df = spark.sql("SELECT 't1' AS tx_id, true AS is_fraud")
    assert values(fraud.score_with_labels(transactions_df, labels_df, day(1))) == [
        ("t2", day(1), None, 1.0)
    ]


def test_unsupervised_scores_meet_auc_threshold(spark, small_snapshot):
    result = learned.multivariate_anomaly_scores(spark, small_snapshot).toPandas()
    assert sorted(result.tx_id) == values(
        read_transactions(spark, small_snapshot), "tx_id"
    )
    assert np.isfinite(result.anomaly_score).all()
    assert pairwise_auc(result, "anomaly_score") >= 0.70


def test_identical_rows_score_equally_and_anomalous_rows_score_higher(spark):
    anomalous_rows = [
        {"amount": 5000},
        {"currency": "EUR"},
        {"merchant": None, "category": None},
    ]
    scores = dict(
        values(
            fraud.score_without_labels(
                make_transactions_df(spark, [*anomalous_rows, *[{}] * 30])
            )
        )
    )
    normal_scores = {scores[f"t{i}"] for i in range(4, 34)}
    assert len(normal_scores) == 1
    assert min(scores["t1"], scores["t2"], scores["t3"]) > max(normal_scores)


def test_scoring_above_broadcast_limit_preserves_scores_with_bounded_shuffle(
    spark, tmp_path
):
    frequent_key_rows = [
        {"user_id": n % 20, "merchant": f"shop {n % 7}", "amount": 1 + n % 90}
        for n in range(18_000)
    ]
    rare_user_rows = [
        {"user_id": 100 + n, "merchant": None, "category": None} for n in range(200)
    ]
    rare_merchant_rows = [
        {"user_id": None, "merchant": f"stall {n}"} for n in range(200)
    ]
    reviews = [{"tx_id": f"t{n}", "is_fraud": n % 3 == 0} for n in range(1, 18_400, 92)]
    snapshot = write_snapshot(
        tmp_path,
        raw_transactions=frequent_key_rows + rare_user_rows + rare_merchant_rows,
        tx_reviews=reviews,
    )
    expected = values(learned.multivariate_anomaly_scores(spark, snapshot))
    with settings(spark, NO_BROADCAST_CONF | {BROADCAST_BYTES: "4000"}), task_totals(
        spark
    ) as metrics:
        actual = values(learned.multivariate_anomaly_scores(spark, snapshot))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-12
    )
    assert metrics["shuffleWriteRecords"] < len(frequent_key_rows) / 3


def test_category_imputation_meets_accuracy_threshold_on_holdout(spark, small_snapshot):
    result = learned.category_imputation(spark, small_snapshot).toPandas()
    transactions = read_transactions(spark, small_snapshot).toPandas()
    to_predict = transactions[
        ~transactions.category.isin(CATEGORIES)
        | (transactions.tx_date >= learned.HOLDOUT_WEEK)
    ]
    assert sorted(result.tx_id) == sorted(to_predict.tx_id)
    assert result.predicted_category.isin(CATEGORIES).all()
    assert result.confidence.between(0, 1).all()
    eval_set = result[
        result.is_holdout
        & result.tx_id.isin(
            to_predict.tx_id[to_predict.merchant.fillna("").str.strip() != ""]
        )
    ]
    assert (eval_set.predicted_category == eval_set.category).mean() >= 0.90


def test_category_imputation_falls_back_from_merchant_to_tokens_to_user(spark):
    train_rows = [
        {"merchant": "Żubr Fuel", "category": "transport"},
        {"merchant": "North Clinic", "category": "healthcare"},
        {"merchant": None, "user_id": 2, "category": "utilities"},
    ]
    to_predict = [
        {"merchant": name, "user_id": 2}
        for name in ("POS*ŻUBR FUEL ", "South Clinic", " ")
    ]
    to_predict += [{"merchant": "", "user_id": 3}]
    df = make_transactions_df(
        spark,
        train_rows
        + [{"category": "shopping", "tx_date": day(1), **row} for row in to_predict],
    )
    predictions_df = imputation.predict_categories(df, F.col("tx_date") == DAY)
    assert values(predictions_df, "tx_id", "predicted_category") == [
        ("t4", "transport"),
        ("t5", "healthcare"),
        ("t6", "utilities"),
        ("t7", "food"),
    ]


def test_user_segments_halve_inertia_and_report_centroid_distances(
    spark, small_snapshot
):
    result = (
        learned.user_segments(spark, small_snapshot)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    transactions = (
        read_transactions(spark, small_snapshot)
        .filter(F.col("category").isin(*CATEGORIES))
        .toPandas()
    )
    profiles = pd.crosstab(
        transactions.user_id, transactions.category, normalize="index"
    )
    distances = np.linalg.norm(
        profiles - profiles.groupby(result.segment).transform("mean"), axis=1
    )

    assert list(result.tx_count) == list(transactions.groupby("user_id").size())
    assert set(result.segment) == set(range(5))
    assert list(result.distance) == pytest.approx(list(distances))
    assert (distances**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("profile_count", [2, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, profile_count):
    majority_rows = [{"user_id": 100 + i} for i in range(200)]
    paired_rows = [
        {"user_id": user, "category": CATEGORIES[user // 2]}
        for user in range(2 * profile_count)
    ]
    segment_by_user = dict(
        values(
            segments.segment_users(
                make_transactions_df(spark, majority_rows + paired_rows)
            ),
            "user_id",
            "segment",
        )
    )
    assert set(segment_by_user.values()) == set(range(min(profile_count, 5)))
    assert all(
        segment_by_user[user] == segment_by_user[user + 1]
        for user in range(0, 2 * profile_count, 2)
    )


def test_forecast_outperforms_mean_baseline(spark, large_snapshot):
    result = learned.category_forecast(spark, large_snapshot).toPandas()
    history_df = read_transactions(spark, large_snapshot).filter(
        F.col("tx_date") < learned.HOLDOUT_WEEK
    )
    history_days = (
        learned.HOLDOUT_WEEK - history_df.agg(F.min("tx_date")).first()[0]
    ).days
    assert len(result) == 42
    for measure, agg_expr, max_error_ratio in (
        ("count", F.count("*"), 0.75),
        ("amount", F.sum("amount"), 0.9),
    ):
        baseline = result.category.map(
            dict(values(history_df.groupBy("category").agg(agg_expr / history_days)))
        ).astype(float)
        actual = result[f"actual_{measure}"].astype(float)
        assert (
            result[f"forecast_{measure}"] - actual
        ).abs().sum() <= max_error_ratio * (baseline - actual).abs().sum()


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    weekly_counts = [1, 0, 2, 2, 5, 3, 1]
    history_rows = [
        {"tx_date": day(offset)}
        for offset in range(-21, 0)
        for _ in range(weekly_counts[offset % 7])
    ]
    result = forecast.forecast_categories(
        make_transactions_df(spark, history_rows + make_amount_rows(*[999] * 50)), DAY
    )
    by_category = defaultdict(list)
    for _, category, *measures in values(result.drop("actual_amount")):
        by_category[category].append(measures)
    expected = [
        [50 * (offset == 0), count, 10 * count]
        for offset, count in enumerate(weekly_counts)
    ]
    assert by_category["food"] == [pytest.approx(measures) for measures in expected]
    assert by_category["transport"] == [[0, 0, 0]] * 7


def test_forecast_without_history_is_zero(spark):
    result = forecast.forecast_categories(
        make_transactions_df(spark, [{}]), DAY - timedelta(days=3)
    )
    assert values(result, "forecast_count", "forecast_amount") == [(0, 0)] * 42


def fit_reference_model(amounts: list[float]) -> list[float]:
    x = np.log(amounts)
    weights = np.array([0.98, 0.02])
    stddevs = np.full(2, x.std(ddof=1))
    means = x.mean() + np.array([0, 3]) * stddevs
    for _ in range(20):
        densities = (
            weights / stddevs * np.exp(-(((x[:, None] - means) / stddevs) ** 2) / 2)
        )
        responsibilities = densities / densities.sum(axis=1, keepdims=True)
        weights = responsibilities.mean(axis=0)
        means = x @ responsibilities / responsibilities.sum(axis=0)
        variances = (responsibilities * (x[:, None] - means) ** 2).sum(
            axis=0
        ) / responsibilities.sum(axis=0)
        stddevs = np.maximum(np.sqrt(variances), 0.05)
    return [len(x), weights[1], means[0], stddevs[0], means[1], stddevs[1]]


def test_mixture_matches_reference_implementation(spark):
    rng = random.Random(8)
    eligible = {
        "food": [
            round(math.exp(rng.gauss(6 if i % 25 == 0 else 3, 0.5))) for i in range(600)
        ],
        "two prices": [5] * 97 + [500] * 3,
        "a cent apart": [1_000_000] * 99 + [1_000_000.01],
    }
    ineligible = {
        "one price": [5] * 120,
        "too few": [*range(1, 100), 0, -4],
        None: list(range(1, 120)),
    }
    rows = [
        row
        for category, amounts in (eligible | ineligible).items()
        for row in make_amount_rows(*amounts, category=category)
    ]
    result = {
        category: params
        for category, *params in values(
            mixture.fit_amount_mixture(make_transactions_df(spark, rows))
        )
    }
    assert result == {
        category: pytest.approx(fit_reference_model(amounts), rel=1e-5)
        for category, amounts in eligible.items()
    }
