"""Test that conflicting redeliveries are detected without shuffling rows whose ID occurs only once."""

import hashlib

import pytest

from tests.metrics import task_totals
from tests.rows import feed, make_transactions_df, values
from txlake.operators.audits import find_conflicting_redeliveries
from txlake.operators.joins import BROADCAST_BYTES, KeySet
from txlake.session import settings


@pytest.mark.parametrize("limit", [1000, 10_000])
def test_compares_only_duplicate_ids_when_feed_exceeds_filter_capacity(spark, limit):
    ids = [hashlib.sha256(str(i).encode()).hexdigest()[:36] for i in range(30_000)]
    transactions_df = make_transactions_df(
        spark, [{"tx_id": tx_id} for tx_id in ids[:15_000]]
    )
    conflicting_rows = [
        {"tx_id": ids[0], "amount": 12.5},
        {"tx_id": ids[-1], "merchant": None},
    ]
    feed_df = feed(
        spark, [*({"tx_id": tx_id} for tx_id in ids[14_900:]), *conflicting_rows]
    )
    with settings(spark, {BROADCAST_BYTES: str(limit)}), task_totals(spark) as metrics:
        actual = values(find_conflicting_redeliveries(feed_df, transactions_df))
    assert actual == sorted(
        [(ids[0], 2, 1, True, "amount", 2.5), (ids[-1], 2, 2, False, "merchant", 0)]
    )
    assert metrics["shuffleWriteBytes"] < 25 * len(ids)


def test_over_capacity_bloom_filter_still_prunes_most_unmatched_rows(spark):
    df = spark.range(40_000).selectExpr("concat('id', id) AS tx_id", "id AS other")
    with settings(spark, {BROADCAST_BYTES: "12000"}):
        candidates = values(
            KeySet(df.filter("other % 10 = 0").select("tx_id")).screen(df), "other"
        )
    assert set(range(0, 40_000, 10)) <= set(candidates)
    assert len(candidates) < 5000
