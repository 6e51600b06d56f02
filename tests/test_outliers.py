"""Test outlier detection boundary conditions against hand-computed or brute-force results."""

import random
import statistics
from decimal import Decimal

import pytest

from tests.awkward import AMOUNTS_AT_THRESHOLD
from tests.rows import (
    DAY,
    make_amount_rows,
    day,
    make_df,
    utc_timestamp,
    to_decimal,
    make_transactions_df,
    values,
)
from txlake.config import Policy
from txlake.operators import cases, outliers, robust, users

ONE_OUTLIER = (*[10] * 8, 100)

GROUPS = [
    *make_amount_rows(*ONE_OUTLIER, category="flagged"),
    *make_amount_rows(*ONE_OUTLIER, category=None),
    *make_amount_rows(*[10] * 7, 100, category="too few to flag"),
    *make_amount_rows(*[100] * 8, 10, category="low outlier"),
    *make_amount_rows(50, 50, 50, category="no spread"),
    *make_amount_rows(40, category="single"),
    *make_amount_rows(*AMOUNTS_AT_THRESHOLD, category="on the threshold"),
]


def test_daily_outliers_use_strict_upper_threshold_and_skip_null_categories(spark):
    outliers_df = outliers.format_outliers(
        outliers.find_daily_outliers(make_transactions_df(spark, GROUPS))
    )
    assert values(outliers_df, "category", "amount", "category_avg", "z_score") == [
        ("flagged", 100, 20, 2.67)
    ]


def test_full_history_outliers_treat_null_as_a_category(spark):
    df = make_transactions_df(spark, GROUPS)
    assert values(
        outliers.find_outliers(df, outliers.compute_baselines(df, ["category"])),
        "category",
    ) == ["flagged", None]


def test_daily_alert_triggers_only_above_threshold(spark):
    rows = [{"category": None}]
    for offset, group_count in ((1, 10), (2, 11)):
        for group in range(group_count):
            rows += make_amount_rows(
                *ONE_OUTLIER, category=f"c{group}", tx_date=day(offset)
            )
    df = make_transactions_df(spark, rows)
    expected = [(DAY, 0, 10, "OK"), (day(1), 10, 10, "OK"), (day(2), 11, 10, "ALERT")]
    assert values(outliers.compute_alert_status(df)) == expected
    assert (
        values(outliers.compute_alert_status(df, Policy(alert_threshold=11)), "status")
        == ["OK"] * 3
    )


def test_robust_detector_finds_masked_outliers(spark):
    df = make_transactions_df(spark, make_amount_rows(*range(8, 15), 900, 950, 1000))
    assert outliers.find_daily_outliers(df).isEmpty()
    assert values(
        robust.find_robust_outliers(df), "amount", "median_amount", "mad"
    ) == [(amount, 12.5, 3.0) for amount in (900, 950, 1000)]


@pytest.mark.parametrize("stretch_size", [robust.CLIPPING_CHUNK_SIZE, 15])
def test_sigma_clipping_matches_reference_implementation(spark, stretch_size):
    rng = random.Random(9)
    by_category = {
        "skewed": [to_decimal(f"{rng.lognormvariate(3, 1.2):.2f}") for _ in range(300)],
        "doubling": [to_decimal(1)] * 20
        + [to_decimal(2**power) for power in range(1, 33)],
        "on the threshold": [to_decimal(amount) for amount in AMOUNTS_AT_THRESHOLD],
    }

    def sigma_clip(amounts: list[Decimal], round_count: int = 0) -> tuple:
        threshold = statistics.mean(amounts) + Decimal("2.5") * statistics.stdev(
            amounts
        )
        if max(amounts) <= threshold:
            return round_count, len(amounts), max(amounts)
        return sigma_clip(
            [amount for amount in amounts if amount <= threshold], round_count + 1
        )

    df = make_transactions_df(
        spark,
        [
            row
            for name, amounts in by_category.items()
            for row in make_amount_rows(*amounts, category=name)
        ],
    )
    baselines_df = robust.compute_sigma_clipped_baselines(df, stretch_size=stretch_size)
    expected = [
        (name, *sigma_clip(amounts)) for name, amounts in sorted(by_category.items())
    ]
    assert (
        values(baselines_df, "category", "round_count", "kept_count", "kept_max")
        == expected
    )


def test_user_baseline_requires_nine_payments_with_nonzero_variance_in_prior_28_days(
    spark,
):
    def make_user_rows(user_id, past_amounts, days_before):
        return make_amount_rows(
            *past_amounts, user_id=user_id, tx_date=day(-days_before)
        ) + make_amount_rows(500, user_id=user_id)

    amounts = range(1, 10)
    rows = (
        make_user_rows(1, amounts, 28)
        + make_user_rows(2, amounts, 29)
        + make_user_rows(3, amounts, 0)
        + make_user_rows(4, amounts[1:], 1)
        + make_user_rows(5, [5] * 9, 1)
    )
    assert values(
        users.find_user_outliers(make_transactions_df(spark, rows)),
        "user_id",
        "baseline_avg",
    ) == [(1, 5.0)]


def test_recent_anomalies_use_inclusive_seven_day_lookback_without_upper_bound(spark):
    timestamps = [
        utc_timestamp(days=-7),
        utc_timestamp(days=-7, seconds=-1),
        utc_timestamp(hours=1),
    ]
    anomalies_df = make_df(
        spark, "anomalies", [{"detected_at": detected_at} for detected_at in timestamps]
    )
    assert values(
        cases.get_top_recent_anomalies(anomalies_df, utc_timestamp()), "row_no", "tx_id"
    ) == [(1, "t1"), (2, "t3")]
