"""Tests for queries on small inputs, with hand-computed expected results."""

import json
import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.metrics import task_totals
from tests.rows import (
    DAY,
    make_amount_rows,
    make_arrow_table,
    day,
    make_df,
    utc_timestamp,
    to_decimal,
    get_query_plan,
    make_transactions_df,
    values,
    write_snapshot,
)
from txlake.operators import graphs, statements
from txlake.queries import get_query_catalogue
from txlake.session import settings
from txlake.sources.feed import read_deliveries
from txlake.warehouse import specs


@pytest.fixture
def ask(spark, tmp_path):
    return lambda name, **tables: get_query_catalogue()[name](
        spark, write_snapshot(tmp_path / name, **tables)
    )


def test_amount_drift(ask):
    # The ten stored amounts fill the ten bins evenly; all ten batch amounts fall in the last bin.
    result_df = ask(
        "amount_drift",
        raw_transactions=make_amount_rows(*range(1, 11)),
        tx_feed=make_amount_rows(*[9.01] * 10),
    )
    expected_psi = 9 * (0.05 - 0.1) * math.log(0.05 / 0.1) + (0.55 - 0.1) * math.log(
        0.55 / 0.1
    )
    assert values(result_df) == [(DAY, "food", 10, pytest.approx(expected_psi))]


def test_spend_concentration(ask):
    rows = [
        {"user_id": user_id, "amount": amount}
        for user_id, amount in [(1, 30), (1, 20), (2, 20), (3, 20), (4, 10)]
    ]
    assert values(ask("spend_concentration", raw_transactions=rows)) == [
        (1, 1, 50, 50, to_decimal("0.5")),
        (26, 1, 20, 20, to_decimal("0.7")),
        (51, 1, 20, 20, to_decimal("0.9")),
        (76, 1, 10, 10, 1),
    ]


def test_category_trend(ask):
    rows = [
        {"tx_date": date(2024, 1, 25), "amount": 70},
        {"tx_date": date(2024, 2, 1), "amount": 10},
    ]
    result = values(ask("category_trend", raw_transactions=rows).drop("category"))
    assert len(result) == 8
    assert result[0] == (date(2024, 1, 25), 70, None, None, 70)
    assert result[6:] == [
        (date(2024, 1, 31), 0, 10, None, 70),
        (date(2024, 2, 1), 10, to_decimal("1.43"), to_decimal("-0.8571"), 10),
    ]


def test_period_rollup(ask):
    rows = [
        {"amount": "0.01"},
        {"amount": "0.02", "tx_date": day(6)},
        {"category": None, "tx_date": day(7)},
    ]
    result_df = ask("period_rollup", raw_transactions=rows)
    monthly_df = result_df.filter("grain = 'month'")
    assert values(
        monthly_df,
        "is_subtotal",
        "category",
        "total_amount",
        "avg_amount",
        "user_count",
    ) == [
        (False, "food", to_decimal("0.03"), to_decimal("0.02"), 1),
        (False, None, 10, 10, 1),
        (True, None, to_decimal("10.03"), to_decimal("3.34"), 1),
    ]
    assert values(
        result_df.filter("is_subtotal"), "grain", "period_start", "tx_count"
    ) == [
        ("all", None, 3),
        ("month", date(2024, 1, 1), 3),
        ("week", DAY, 2),
        ("week", day(7), 1),
    ]


def test_cohort_retention(ask):
    payments = [(1, 0), (2, 6), (3, 3), (1, 14), (1, 15), (4, 7)]
    result_df = ask(
        "cohort_retention",
        raw_transactions=[
            {"user_id": user_id, "tx_date": day(n)} for user_id, n in payments
        ],
    )
    assert values(result_df) == [
        (DAY, 0, 3, 3, 30, 1),
        (DAY, 2, 3, 1, 20, to_decimal("0.3333")),
        (day(7), 0, 1, 1, 10, 1),
    ]


def test_backtest_thresholds(ask):
    # The ninth payment is 8/3 standard deviations above the mean and is one of two labelled as fraud.
    reviews = [
        {"tx_id": "t9", "is_fraud": False},
        {"tx_id": "t9", "is_fraud": True},
        {"tx_id": "t1", "is_fraud": True},
    ]
    result = values(
        ask(
            "threshold_sweep",
            raw_transactions=make_amount_rows(*[10] * 8, 100),
            tx_reviews=reviews,
        )
    )
    assert [row[1:] for row in result] == [(1, 0, 1, 1, 1, to_decimal("0.5"))] * 3 + [
        (0, 0, 0, 0, None, 0)
    ] * 3


def test_load_sla_report(ask):
    deadline = utc_timestamp(hour=8)
    late_ts = utc_timestamp(hour=8, microseconds=1)
    latest_ts = utc_timestamp(day(3))
    rows = [{"ingested_at": ts} for ts in [*[deadline] * 98, late_ts, latest_ts]]
    assert values(ask("load_sla_report", raw_transactions=rows)) == [
        (DAY, 100, 3, 98, 20, deadline, latest_ts, late_ts, True)
    ]


def test_feed_reconciliation(ask):
    incoming = [("t1", 1.0), ("a", 0.0), ("a", 2.0), ("a", 4.0), ("a", 8.0)]
    result_df = ask(
        "feed_reconciliation",
        raw_transactions=[{}],
        tx_feed=[{"tx_id": tx_id, "amount": amount} for tx_id, amount in incoming],
    )
    assert values(result_df, "fate", "row_count", "total_amount") == [
        ("already_stored", 1, 1),
        ("new", 1, 2),
        ("resent", 2, 12),
        ("unusable", 1, None),
    ]


def test_anomalies_stats_join_does_not_round_mean(ask):
    result_df = ask(
        "anomalies_stats_join", raw_transactions=make_amount_rows(*[10] * 8, 101)
    )
    assert values(result_df, "tx_id", "cat_avg", "z_score") == [
        ("t9", pytest.approx(181 / 9, rel=1e-12), 2.67)
    ]


def test_anomaly_review_backlog(ask):
    anomalies = [("a", 0, 5), ("a", 1, 99), ("b", 1, 7), ("c", 2, 11), ("d", 6, 13)]
    reviews = [
        ("a", 3, False),
        ("a", 9, True),
        ("b", 5, False),
        ("c", -4, True),
        ("d", 7, None),
    ]
    result_df = ask(
        "anomaly_review_backlog",
        anomalies=[
            {"tx_id": tx_id, "detected_at": utc_timestamp(day(n)), "amount": amount}
            for tx_id, n, amount in anomalies
        ],
        tx_reviews=[
            {"tx_id": tx_id, "reviewed_at": utc_timestamp(day(n)), "is_fraud": is_fraud}
            for tx_id, n, is_fraud in reviews
        ],
    )
    assert values(result_df) == [
        (day(0), 1, 0, 0, 1, 5, 0),
        (day(1), 1, 0, 0, 2, 12, 1),
        (day(2), 1, 1, 1, 2, 12, 2),
        (day(3), 0, 1, 1, 1, 7, 2),
        (day(5), 0, 1, 0, 0, 0, None),
        (day(6), 1, 0, 0, 1, 13, 0),
    ]


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_risk_propagation_does_not_shuffle_edges(spark, monkeypatch):
    plans, original_checkpoint = [], graphs.checkpoint
    monkeypatch.setattr(
        graphs,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    transactions_df = make_transactions_df(
        spark,
        [
            {"user_id": user_id, "merchant": name}
            for user_id, name in [(1, "A"), (2, "A"), (2, "B")]
        ],
    )
    risk_df = graphs.propagate_merchant_risk(
        make_df(spark, "anomalies", [{"tx_id": "t1"}]), transactions_df, iterations=2
    )

    # Initial merchant risk scores of 1/2 and 0 give user risk scores of 0.575 and 0.2125.
    assert values(risk_df) == [
        ("A", 2, 2, pytest.approx(0.39375)),
        ("B", 1, 1, pytest.approx(0.2125)),
    ]
    plan_lines = "\n".join(plans).splitlines()
    assert all(
        "Bucketed: true" in line
        for line in plan_lines
        if "FileScan" in line and "_shard#" in line
    )
    exchange_inputs = [
        next_line
        for line, next_line in zip(plan_lines, plan_lines[1:], strict=False)
        if "Exchange" in line
    ]
    assert exchange_inputs and all(
        "partial_" in line or ("risk#" in line and "payments" not in line)
        for line in exchange_inputs
    )


def test_single_user_statement_prunes_other_dates_and_users(spark, warehouse):
    table = warehouse.table(specs.TRANSACTIONS)
    with settings(spark, {"parquet.block.size": "1024"}):
        table.append(
            make_transactions_df(
                spark, [{"user_id": n // 6, "tx_date": day(n % 3)} for n in range(6000)]
            )
        )
    with task_totals(spark) as task_metrics:
        payments_df = statements.filter_payments(table.read(), DAY, day(1), user_id=500)
        assert values(payments_df, "tx_id") == ["t3001", "t3002", "t3004", "t3005"]
    assert 0 < task_metrics["inputRecords"] <= 600

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lines = values(
            statements.build_statement_lines(payments_df),
            "line_no",
            "tx_id",
            "running_total",
        )
    assert lines == [
        (1, "t3001", 10),
        (2, "t3004", 20),
        (3, "t3002", 30),
        (4, "t3005", 40),
    ]


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_default_currency_applies_only_to_files_missing_the_column(
    spark, tmp_path, names
):
    arrow_table = make_arrow_table(
        "tx_feed", [{"currency": "EUR"}, {"currency": None}, {}]
    )
    for name, table_slice in zip(
        names, (arrow_table[:2], arrow_table[2:].drop_columns("currency")), strict=True
    ):
        pq.write_table(table_slice, tmp_path / f"{name}.parquet")
    feed_df = read_deliveries(spark, str(tmp_path))
    assert values(feed_df, "arrival_seq", "currency") == [
        (1, "EUR"),
        (2, None),
        (3, "PLN"),
    ]
    assert values(feed_df.filter("currency IS NOT NULL"), "arrival_seq") == [1, 3]
