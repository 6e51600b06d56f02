"""Data quality and reconciliation checks for the feed and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from txlake.operators import audits
from txlake.queries import sql
from txlake.sources.snapshot import read_feed, read_table, read_transactions

# Columns expected to uniquely identify a row in each table.
BUSINESS_KEYS = {
    "tx_feed": ["tx_id"],
    "raw_transactions": ["tx_id"],
    "anomalies": ["tx_id"],
    "daily_summary": ["summary_date", "category"],
    "dq_run_log": ["run_date"],
}


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the feed and in each stored table."""
    return audits.find_duplicate_keys(
        {
            name: (read_table(spark, data_dir, name), key)
            for name, key in BUSINESS_KEYS.items()
        }
    )


CHECK_UNIQUE_KEYS_SQL = """
    SELECT table_name, key_value, count(*) AS occurrences
    FROM (
        SELECT 'tx_feed' AS table_name, tx_id AS key_value FROM tx_feed
        UNION ALL SELECT 'raw_transactions', tx_id FROM raw_transactions
        UNION ALL SELECT 'anomalies', tx_id FROM anomalies
        UNION ALL SELECT 'daily_summary', summary_date || '|' || category FROM daily_summary
        UNION ALL SELECT 'dq_run_log', run_date::VARCHAR FROM dq_run_log)
    WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged anomalies with no matching stored transaction."""
    anomalies = read_table(spark, data_dir, "anomalies").drop("reason")
    return audits.find_orphaned_anomalies(anomalies, read_transactions(spark, data_dir))


CHECK_FOREIGN_KEY_SQL = """
    SELECT id, tx_id, user_id, amount, detected_at FROM anomalies ANTI JOIN raw_transactions USING (tx_id)
"""


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored summary against the stored transactions by date and category."""
    return audits.reconcile_summary(
        read_table(spark, data_dir, "daily_summary"), read_transactions(spark, data_dir)
    )


SUMMARY_RECONCILIATION_SQL = f"""
    SELECT summary_date, category, total_amount::DECIMAL(22, 2) AS stored_total, tx_count AS stored_count,
           actual_total, actual_count,
           (coalesce(actual_total, 0) - coalesce(total_amount, 0))::DECIMAL(22, 2) AS total_gap,
           CASE WHEN tx_count IS NULL THEN 'missing_summary' WHEN actual_count IS NULL THEN 'no_transactions'
                WHEN total_gap = 0 AND tx_count = actual_count THEN 'match' ELSE 'differs' END AS status
    FROM daily_summary
    FULL JOIN (SELECT tx_date AS summary_date, category, {sql.TOTAL} AS actual_total, count(*) AS actual_count
               FROM {sql.CATEGORISED} GROUP BY ALL) USING (summary_date, category)
"""


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals (row count and amount) for the whole feed by run date and load outcome."""
    return audits.reconcile_feed(
        read_feed(spark, data_dir), read_transactions(spark, data_dir)
    )


FEED_RECONCILIATION_SQL = f"""
    SELECT run_date, fate, count(*) AS row_count, (sum(amount) FILTER (is_storable))::DECIMAL(22, 2) AS total_amount
    FROM (SELECT *, CASE WHEN NOT is_storable THEN 'unusable'
                         WHEN tx_id IN (SELECT tx_id FROM raw_transactions) THEN 'already_stored'
                         WHEN row_number() OVER (PARTITION BY tx_id, is_storable ORDER BY arrival_seq) = 1 THEN 'new'
                         ELSE 'resent' END AS fate
          FROM {sql.FEED})
    GROUP BY run_date, fate
"""


def reject_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each rejected id and, if the sender corrected it, the days to correction."""
    return audits.track_reject_outcomes(
        read_feed(spark, data_dir), read_transactions(spark, data_dir)
    )


REJECT_FOLLOW_UP_SQL = f"""
    SELECT tx_id, first(run_date ORDER BY arrival_seq) FILTER (NOT is_storable) AS rejected_on,
           count(*) FILTER (NOT is_storable) AS reject_count,
           CASE WHEN bool_or(is_stored) THEN 'already_stored'
                WHEN first(is_storable ORDER BY arrival_seq) THEN 'redundant'
                WHEN bool_or(is_storable) THEN 'corrected' ELSE 'open' END AS outcome,
           CASE WHEN outcome = 'corrected'
                THEN (first(run_date ORDER BY arrival_seq) FILTER (is_storable) - rejected_on)::INTEGER
           END AS days_to_correct
    FROM {sql.FEED} LEFT JOIN (SELECT tx_id, true AS is_stored FROM raw_transactions) USING (tx_id)
    WHERE tx_id <> '' GROUP BY tx_id HAVING reject_count > 0
"""


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids redelivered with conflicting values, which the load would silently drop."""
    return audits.find_conflicting_redeliveries(
        read_feed(spark, data_dir), read_transactions(spark, data_dir)
    )


_CONTENT = "user_id, amount, currency, merchant, category, tx_date"
_VARYING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _CONTENT.split(", ")
)

CONFLICTING_REDELIVERIES_SQL = f"""
    SELECT tx_id, count(DISTINCT ({_CONTENT})) AS version_count, count(*) FILTER (NOT from_table) AS feed_count,
           bool_or(from_table) AS is_stored, concat_ws(',', {_VARYING}) AS differing_fields,
           (max(amount) - min(amount))::DECIMAL(12, 2) AS amount_spread
    FROM (SELECT tx_id, {_CONTENT}, true AS from_table FROM raw_transactions
          UNION ALL SELECT tx_id, {_CONTENT}, false FROM {sql.FEED} WHERE is_storable)
    GROUP BY tx_id HAVING version_count > 1
"""


def load_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows loaded within the two-hour SLA for each business date, and when it reached 99% completeness."""
    return audits.compute_load_timeliness(read_transactions(spark, data_dir))


LOAD_SLA_REPORT_SQL = f"""
    SELECT tx_date, count(*) AS tx_count, count(DISTINCT ingested_at) AS load_count,
           count(*) FILTER (on_time) AS on_time_count,
           coalesce(sum(amount) FILTER (NOT on_time), 0)::DECIMAL(22, 2) AS late_amount,
           min(ingested_at) AS first_load_at, max(ingested_at) AS last_load_at,
           list(ingested_at ORDER BY ingested_at)[(99 * count(*) + 99) // 100] AS complete_99_at,
           on_time_count > 0 AS sla_met
    FROM (SELECT *, ingested_at <= {sql.run_timestamp("tx_date", 8)} AS on_time FROM raw_transactions) GROUP BY tx_date
"""
