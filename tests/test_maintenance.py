"""Tests for the output of ingestion, repair and export jobs. All messages, including malformed ones, are synthetic."""

import json

import pytest

from tests.rows import (
    DAY,
    make_amount_rows,
    day,
    feed,
    make_df,
    utc_timestamp,
    make_transactions_df,
    values,
)
from txlake.operators import validation
from txlake.plans import maintenance
from txlake.warehouse import specs

SAMPLE_RECORD = {
    "tx_id": "a",
    "user_id": 1,
    "amount": 5.5,
    "category": "food",
    "tx_date": str(DAY),
}


def message(*records) -> str:
    return json.dumps({"date": str(DAY), "transactions": list(records)})


def test_log_outliers_is_idempotent_and_preserves_transactions(spark, warehouse):
    rows = make_amount_rows(*[10] * 8, 100) + make_amount_rows(
        *[10] * 8, 100, tx_date=day(1)
    )
    warehouse.table(specs.TRANSACTIONS).append(make_transactions_df(spark, rows))
    warehouse.table(specs.ANOMALIES).append(
        make_df(spark, "anomalies", [{"tx_id": "t9", "reason": "manual"}])
    )

    assert maintenance.log_outliers(warehouse)[:2] == (2, 1)
    assert maintenance.log_outliers(warehouse)[:2] == (2, 0)
    assert (
        dict(values(warehouse.table(specs.ANOMALIES).read(), "tx_id", "reason"))["t9"]
        == "manual"
    )
    assert warehouse.table(specs.TRANSACTIONS).read().count() == 18


def test_restatement_updates_only_keys_with_late_arriving_rows(spark, warehouse):
    transactions = warehouse.table(specs.TRANSACTIONS)
    summary = warehouse.table(specs.DAILY_SUMMARY)
    transactions.append(make_transactions_df(spark, [{}, {"category": "transport"}]))
    summary.append(
        make_df(
            spark,
            "daily_summary",
            [{"total_amount": 1}, {"category": "transport", "total_amount": 1}],
        )
    )
    transactions.insert_absent(
        validation.filter_storable_rows(
            feed(spark, make_amount_rows(7.0, run_date=day(2), tx_date=str(DAY)))
        )
    )

    assert maintenance.restate_late_days(warehouse, since=day(3)).isEmpty()
    assert values(
        maintenance.restate_late_days(warehouse), "category", "late_amount"
    ) == [("food", 7)]
    assert values(summary.read(), "category", "total_amount", "processed_at") == [
        ("food", 17, utc_timestamp(day(2))),
        ("transport", 1, utc_timestamp()),
    ]


def test_quarantine_replay_is_idempotent(spark, warehouse):
    quarantine = warehouse.table(specs.QUARANTINE)
    feed_df = feed(
        spark,
        [
            {"category": "FOOD"},
            {"category": "gifts"},
            {"category": "FOOD", "amount": 0.0},
        ],
    )
    quarantine.replace(
        validation.filter_rejected_rows(feed_df, validation.build_business_rules())
    )

    assert values(
        maintenance.recover_miscategorised(warehouse, quarantine.read()), "tx_id"
    ) == ["f1"]
    assert maintenance.recover_miscategorised(warehouse, quarantine.read()).isEmpty()
    assert values(warehouse.table(specs.TRANSACTIONS).read(), "tx_id", "category") == [
        ("f1", "food")
    ]


def test_anomaly_log_deduplication_is_idempotent(spark, warehouse):
    entries = [
        {"tx_id": "a", "detected_at": utc_timestamp(day(1))},
        {"tx_id": "a"},
        {"tx_id": "a"},
        {"tx_id": "b"},
    ]
    warehouse.table(specs.ANOMALIES).append(make_df(spark, "anomalies", entries))

    assert values(
        maintenance.deduplicate_anomaly_log(warehouse), "id", "dropped_count"
    ) == [(2, 2), (4, 0)]
    assert values(warehouse.table(specs.ANOMALIES).read(), "id") == [2, 4]
    assert values(maintenance.deduplicate_anomaly_log(warehouse), "dropped_count") == [
        0,
        0,
    ]
