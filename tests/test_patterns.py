"""Test payment pattern detection against hand-computed results, and check query sort order."""

from tests.rows import day, feed, make_df, utc_timestamp, make_transactions_df, values
from txlake.operators import audits, graphs, merchants
from txlake.queries import anomalies, quality, revenue


def test_recurring_payments_allow_skipped_periods_but_not_drift(spark):
    offsets = {
        "skips": (0, 7, 7, 21),
        "drifts": (0, 7, 15),
        "too frequent": (0, 6, 12),
        "too short": (0, 7),
    }
    rows = [
        {"merchant": name, "tx_date": day(offset)}
        for name, days in offsets.items()
        for offset in days
    ]
    recurring_df = merchants.find_recurring_payments(make_transactions_df(spark, rows))
    assert values(
        recurring_df, "merchant", "period_days", "date_count", "next_due"
    ) == [("skips", 7, 3, day(28))]


def test_volume_spike_must_exceed_threshold_or_zero_variance_baseline(spark):
    # These 14 counts have a mean of 3 and a standard deviation of 2, so 8 payments are exactly at the threshold.
    baseline = [6, 0, 6, 0, 1, 5, 1, 5, 3, 3, 3, 3, 3, 3]
    counts = {
        "on it": [*baseline, 8],
        "above it": [*baseline, 9],
        "new": [0] * 14 + [5],
        "small": [0] * 14 + [4],
    }
    rows = [
        {"merchant": name, "tx_date": day(offset)}
        for name, daily_counts in counts.items()
        for offset, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    spikes_df = merchants.find_volume_spikes(make_transactions_df(spark, rows))
    assert values(spikes_df, "merchant", "z_score") == [
        ("above it", 3.0),
        ("new", None),
    ]


def test_duplicate_charges_reference_earliest_ingested_transaction(spark):
    rows = [
        {"tx_id": "a", "ingested_at": utc_timestamp(hour=7)},
        {"tx_id": "c"},
        {"tx_id": "b", "category": None},
    ]
    rows += [{"currency": "EUR"}, {"merchant": ""}, {"merchant": ""}]
    duplicates_df = merchants.find_duplicate_charges(make_transactions_df(spark, rows))
    assert values(duplicates_df, "tx_id", "original_tx_id", "charge_count") == [
        ("a", "b", 3),
        ("c", "b", 3),
    ]


def test_anomaly_rings_link_transitively_on_same_date_and_non_blank_merchant(spark):
    visits = [
        (5, "A", 0),
        (3, "A", 0),
        (3, "B", 1),
        (9, "B", 1),
        (7, "A", 1),
        (7, " ", 0),
        (9, " ", 0),
    ]
    rows = [
        {"user_id": user, "merchant": merchant, "tx_date": day(offset)}
        for user, merchant, offset in visits
    ]
    rings_df = graphs.find_anomaly_rings(
        make_df(spark, "anomalies", [{}] * len(rows)), make_transactions_df(spark, rows)
    )
    assert values(rings_df, "user_id", "ring_id", "ring_amount") == [
        (3, 3, 50),
        (5, 3, 50),
        (7, 7, 20),
        (9, 3, 50),
    ]


def test_each_rejected_id_has_one_outcome(spark):
    feed_rows = [{"tx_id": "sent well before"}]
    feed_rows += [
        {"tx_id": tx_id, "amount": 0.0}
        for tx_id in ("sent well before", "stored", "fixed", "lost", "")
    ]
    feed_rows += [{"tx_id": "fixed", "run_date": day(3)}]
    outcomes_df = audits.track_reject_outcomes(
        feed(spark, feed_rows), make_transactions_df(spark, [{"tx_id": "stored"}])
    )
    assert values(outcomes_df, "tx_id", "outcome", "days_to_correct") == [
        ("fixed", "corrected", 3),
        ("lost", "open", None),
        ("sent well before", "redundant", None),
        ("stored", "already_stored", None),
    ]


def test_analyst_queries_return_sorted_results(spark, small_snapshot):
    for query in (
        revenue.daily_revenue_share,
        anomalies.recent_anomalies,
        quality.dq_trend,
    ):
        row_numbers = [row.row_no for row in query(spark, small_snapshot).collect()]
        assert row_numbers == list(range(1, len(row_numbers) + 1))
    summary = revenue.summary_ordered(spark, small_snapshot).collect()
    sort_keys = [(row.summary_date, row.total_amount) for row in summary]
    assert sort_keys == sorted(sort_keys, reverse=True)
