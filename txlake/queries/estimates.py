"""Sketch-based approximate queries and sampling."""

from pyspark.sql import DataFrame, SparkSession

from txlake.operators import sketches
from txlake.plans.maintenance import (
    refresh_id_filter,
    refresh_user_sketches,
    screen_ids_with_bloom_filter,
)
from txlake.plans.provisioning import create_sandbox
from txlake.sources.snapshot import read_feed, read_transactions
from txlake.warehouse import specs


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store user sketches per day and category, and estimate daily and rolling active users from them."""
    warehouse = create_sandbox(spark, data_dir, specs.TRANSACTIONS)
    refresh_user_sketches(warehouse)
    return sketches.estimate_active_users(warehouse.table(specs.USER_SKETCHES).read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of amounts per day and category."""
    return sketches.estimate_amount_quantiles(read_transactions(spark, data_dir))


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that account for at least 1% of a week's payments."""
    return sketches.find_frequent_merchants(read_transactions(spark, data_dir))


def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of existing ids and screen incoming ids against it to reduce exact lookups."""
    warehouse = create_sandbox(spark, data_dir, specs.TRANSACTIONS)
    refresh_id_filter(warehouse)
    return screen_ids_with_bloom_filter(warehouse, read_feed(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted audit sample, stratified by day and category and reproducible from the ids alone."""
    return sketches.draw_stratified_sample(read_transactions(spark, data_dir))


AUDIT_SAMPLE_SQL = """
    SELECT tx_id, tx_date, category, user_id, amount, count(*) OVER stratum AS stratum_count,
           stratum_count / least(stratum_count, 25) AS weight
    FROM raw_transactions WINDOW stratum AS (PARTITION BY tx_date, category)
    QUALIFY row_number() OVER (stratum ORDER BY sha256(tx_id)) <= 25
"""
