"""Queries that replay snapshot input through each streaming job in several batches, restarting after each one."""

from pyspark.sql import DataFrame, SparkSession

from txlake.plans.provisioning import create_sandbox
from txlake.queries import sql
from txlake.sources.snapshot import read_feed, read_table
from txlake.streaming import bursts, leaderboard, loading, monitors
from txlake.streaming.runner import StreamingJob, replay
from txlake.warehouse import Warehouse, specs
from txlake.warehouse.specs import TableSpec

_CLEAN_ARRIVALS = f"(SELECT DISTINCT * FROM {sql.FEED} WHERE is_clean)"


def _replay_feed(
    spark: SparkSession, data_dir: str, job: StreamingJob, *tables: TableSpec
) -> Warehouse:
    warehouse = create_sandbox(spark, data_dir, *tables)
    replay(read_feed(spark, data_dir), "arrival_seq", job, warehouse)
    return warehouse


def stream_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON messages into the Bronze layer and return a receipt for each."""
    warehouse = create_sandbox(spark, data_dir)
    replay(
        read_table(spark, data_dir, "batch_payloads"),
        "payload_id",
        loading.land_messages,
        warehouse,
    )
    return (
        warehouse.table(specs.PAYLOAD_RECEIPTS)
        .read()
        .drop("received_at", "received_month")
    )


STREAM_INGEST_BRONZE_SQL = f"SELECT payload_id, status, run_date, len(elements) AS landed_count FROM {sql.PAYLOADS}"


def stream_load_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load streaming transactions, deduplicated by ``tx_id``, and return the inserted rows."""
    warehouse = _replay_feed(
        spark, data_dir, loading.load_transactions, specs.TRANSACTIONS
    )
    inserted_df = warehouse.table(specs.TRANSACTIONS).read_written()
    return inserted_df.select(
        "tx_id",
        "arrival_seq",
        "user_id",
        "amount",
        "currency",
        "merchant",
        "category",
        "tx_date",
    )


STREAM_LOAD_IF_ABSENT_SQL = f"""
    SELECT tx_id, arrival_seq, user_id, amount, currency, merchant, category, tx_date FROM {sql.NEW_ROWS}
"""


def stream_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily summary from the stream, including late-arriving transactions, and return it."""
    warehouse = _replay_feed(
        spark, data_dir, loading.maintain_summary, specs.TRANSACTIONS
    )
    return (
        warehouse.table(specs.DAILY_SUMMARY)
        .read()
        .drop("processed_at", "summary_month")
    )


STREAM_SUMMARY_UPSERT_SQL = f"""
    SELECT tx_date AS summary_date, category, {sql.MEASURES}
    FROM (FROM {sql.CATEGORISED} UNION ALL BY NAME FROM {sql.NEW_ROWS}) GROUP BY ALL
"""


def stream_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return a leaderboard of the top spenders across the entire stream."""
    return (
        _replay_feed(spark, data_dir, leaderboard.maintain_leaderboard)
        .table(specs.LEADERBOARD)
        .read()
    )


STREAM_TOP_SPENDERS_SQL = f"""
    SELECT user_id, {sql.TOTAL} AS total_spent, count(*) AS tx_count,
           dense_rank() OVER (ORDER BY sum(amount) DESC)::INTEGER AS rank
    FROM {sql.FIRST_DELIVERIES} GROUP BY user_id QUALIFY rank <= 10
"""


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the stream's reject rate over one-hour sliding windows and return all published windows."""
    warehouse = _replay_feed(spark, data_dir, monitors.watch_quality)
    return warehouse.table(specs.QUALITY_WINDOWS).read().drop("window_month")


STREAM_DQ_MONITOR_SQL = f"""
    SELECT window_start, count(*) AS input_count, count(*) FILTER (NOT is_clean) AS reject_count,
           {sql.rounded_divide("reject_count", "input_count", 6, 4)} AS gate_reject_rate,
           10 * reject_count > input_count AS over_limit,
           count(*) FILTER (is_clean AND coalesce(merchant, '') = '') AS null_merchants
    FROM (SELECT *, to_timestamp(900 * (epoch_us(received_at) // 900000000 - unnest(range(4)))) AS window_start
          FROM {sql.FEED})
    GROUP BY window_start
"""


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming transaction against its category's historical baseline and return the logged outliers."""
    warehouse = _replay_feed(
        spark, data_dir, monitors.score_against_history, specs.TRANSACTIONS
    )
    return warehouse.table(specs.SCORED_OUTLIERS).read()


STREAM_ANOMALY_SCORING_SQL = f"""
    SELECT arrival_seq, run_date, tx_id, user_id, category, amount, category_avg,
           (amount - category_avg) / deviation AS z_score
    FROM {_CLEAN_ARRIVALS}
    JOIN (SELECT category, avg(amount) AS category_avg, nullif(stddev_samp(amount), 0) AS deviation
          FROM raw_transactions GROUP BY category) USING (category)
    WHERE {sql.exceeds_threshold("z_score")}
"""


def stream_running_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily z-score rule using running statistics for the day's batch and return the flagged outliers."""
    return (
        _replay_feed(spark, data_dir, monitors.score_against_batch)
        .table(specs.RUNNING_OUTLIERS)
        .read()
    )


STREAM_RUNNING_ZSCORE_SQL = f"""
    SELECT arrival_seq, run_date, category, tx_id, amount, count(*) OVER so_far AS seen_count,
           avg(amount) OVER so_far AS running_avg, {sql.z_score("so_far")} AS z_score
    FROM {_CLEAN_ARRIVALS} WINDOW so_far AS (PARTITION BY run_date, category ORDER BY arrival_seq)
    QUALIFY min(amount) OVER so_far < amount AND {sql.exceeds_threshold("z_score")}
"""


def stream_user_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and return bursts of transactions made by the same user within minutes of each other."""
    return bursts.read_bursts(_replay_feed(spark, data_dir, bursts.watch_bursts))


STREAM_USER_BURSTS_SQL = f"""
    WITH marked AS (
        SELECT *,
               epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at))
                   AS pause
        FROM {_CLEAN_ARRIVALS} WHERE user_id IS NOT NULL)
    SELECT user_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS tx_count,
           {sql.TOTAL} AS total_amount
    FROM (SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY user_id ORDER BY received_at) AS session
          FROM marked)
    GROUP BY user_id, session HAVING count(*) >= 5
"""
