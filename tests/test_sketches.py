"""Test approximate algorithms against exact results."""

import bisect
import hashlib
import re

import pytest
from tests.rows import get_query_plan, make_transactions_df, values
from txlake.operators.sketches import draw_stratified_sample
from txlake.plans.maintenance import refresh_id_filter


def test_stratified_sample_reaches_requested_size_when_all_hashes_are_high(spark):
    digests = {
        f"id{i}": hashlib.sha256(f"id{i}".encode()).hexdigest() for i in range(400)
    }
    high_hash_ids = sorted(
        (tx_id for tx_id in digests if digests[tx_id] > "c"), key=digests.get
    )
    sample_df = draw_stratified_sample(
        make_transactions_df(spark, [{"tx_id": tx_id} for tx_id in high_hash_ids]),
        size=2,
    )
    assert values(sample_df, "tx_id", "weight") == [
        (tx_id, len(high_hash_ids) / 2) for tx_id in sorted(high_hash_ids[:2])
    ]
    assert re.search(r"WindowGroupLimit .*Partial", get_query_plan(sample_df))
