"""Warehouse ingestion and loading queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.operators import summaries, validation
from txlake.plans.landing import land_payloads, promote_bronze
from txlake.plans.maintenance import recover_miscategorised
from txlake.plans.provisioning import import_snapshot, create_sandbox
from txlake.plans.retention import archive_transactions
from txlake.queries import sql
from txlake.queries.daily import BUSINESS_DATE
from txlake.sources import schemas
from txlake.sources.snapshot import read_feed, read_table, read_transactions
from txlake.warehouse import Warehouse, specs

ARCHIVE_CUTOFF = date(2024, 2, 1)

_CONTROL_TOTALS = """
    SELECT table_name, table_date, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(22, 2)) AS amount_sum
    FROM (
        SELECT 'raw_transactions' AS table_name, tx_date AS table_date, amount FROM raw_transactions
        UNION ALL SELECT 'anomalies', detected_date, amount FROM anomalies
        UNION ALL SELECT 'daily_summary', summary_date, total_amount FROM daily_summary
        UNION ALL SELECT 'dq_run_log', run_date, max_amount FROM dq_run_log)
    GROUP BY table_name, table_date
"""


def layered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the four layer tables, register them as SQL views, and return control totals per date."""
    warehouse = create_sandbox(spark, data_dir)
    import_snapshot(warehouse, data_dir)
    warehouse.register_views(specs.LAYER_TABLES)
    return spark.sql(_CONTROL_TOTALS)


LAYERED_TABLES_SQL = _CONTROL_TOTALS.replace(
    "detected_date", "timezone('UTC', detected_at)::DATE"
)


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON payloads as seven-field rows without applying business rules, and return the Bronze table."""
    warehouse = create_sandbox(spark, data_dir)
    land_payloads(warehouse, read_table(spark, data_dir, "batch_payloads"))
    return warehouse.table(specs.BRONZE).read()


INGEST_BRONZE_SQL = f"SELECT * FROM {sql.BRONZE}"


def json_to_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON payloads into an empty warehouse and return each category's share of daily revenue."""
    warehouse = create_sandbox(spark, data_dir)
    warehouse.create()
    land_payloads(warehouse, read_table(spark, data_dir, "batch_payloads"))
    promote_bronze(warehouse)
    share = summaries.share_of_total("summary_date").alias("share")
    summary = warehouse.table(specs.DAILY_SUMMARY).read()
    return summary.select("summary_date", "category", "total_amount", "tx_count", share)


JSON_TO_REVENUE_SHARE_SQL = f"""
    WITH stored AS (
        SELECT * FROM {sql.with_validation_flags(sql.BRONZE)} WHERE is_storable
        QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY payload_id, item_no) = 1)
    SELECT *, {sql.share_of_daily_total("summary_date")} AS share
    FROM (SELECT tx_date AS summary_date, category, {sql.TOTAL} AS total_amount, count(*) AS tx_count
          FROM stored GROUP BY ALL)
"""


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every incoming row to the transaction table's schema, without failing on invalid values."""
    return validation.conform_to_schema(read_feed(spark, data_dir)).select(
        "arrival_seq", *schemas.TRANSACTIONS.names
    )


CONFORM_TYPES_SQL = f"""
    SELECT arrival_seq, tx_id, user_id, amount, currency, merchant, category, tx_date,
           {sql.run_timestamp("run_date")} AS ingested_at
    FROM {sql.FEED}
"""


def load_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert storable rows whose id is not yet stored (first write wins), and return the transaction table."""
    transactions = create_sandbox(spark, data_dir, specs.TRANSACTIONS).table(
        specs.TRANSACTIONS
    )
    transactions.insert_absent(
        validation.filter_storable_rows(read_feed(spark, data_dir)), ["arrival_seq"]
    )
    return transactions.read().select(*schemas.TRANSACTIONS.names)


LOAD_IF_ABSENT_SQL = f"""
    SELECT * FROM raw_transactions
    UNION ALL
    SELECT tx_id, user_id, amount, currency, merchant, category, tx_date, {sql.run_timestamp("run_date")}
    FROM {sql.NEW_ROWS}
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return rejected rows whose category was invalid only because of case or surrounding whitespace."""
    recovered = recover_miscategorised(
        create_sandbox(spark, data_dir, specs.TRANSACTIONS), read_feed(spark, data_dir)
    )
    return recovered.select(
        "tx_id",
        "run_date",
        "user_id",
        "amount",
        "tx_date",
        "category",
        "original_category",
    )


QUARANTINE_REPLAY_SQL = f"""
    WITH repaired AS (
        SELECT * REPLACE (
                   translate(trim(category, ' ' || chr(9)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                   AS category),
               tx_feed.category AS original_category
        FROM tx_feed)
    SELECT tx_id, run_date, user_id, amount, tx_date, category, original_category
    FROM {sql.with_validation_flags("repaired")}
    ANTI JOIN raw_transactions USING (tx_id)
    ANTI JOIN {sql.FIRST_DELIVERIES} USING (tx_id)
    WHERE is_storable
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY arrival_seq) = 1
"""


def transaction_archive(
    spark: SparkSession, data_dir: str, before: date = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive old transactions with their anomalies, load the feed, and return both live and archived transactions."""
    live = create_sandbox(
        spark, data_dir, specs.TRANSACTIONS, specs.ANOMALIES, shared=False
    )
    archive = create_sandbox(spark, data_dir)
    archive_transactions(live, archive, before)
    live.table(specs.TRANSACTIONS).insert_absent(
        validation.filter_storable_rows(read_feed(spark, data_dir)), ["arrival_seq"]
    )

    def read_store(store_name: str, warehouse: Warehouse) -> DataFrame:
        anomaly_counts = (
            warehouse.table(specs.ANOMALIES).read().groupBy("tx_id").count()
        )
        transactions = (
            warehouse.table(specs.TRANSACTIONS)
            .read()
            .join(anomaly_counts, "tx_id", "left")
        )
        columns = ("user_id", "amount", "currency", "merchant", "category", "tx_date")
        return transactions.selectExpr(
            "tx_id",
            f"'{store_name}' AS store",
            *columns,
            "coalesce(count, 0) AS logged_count",
        )

    return read_store("live", live).union(read_store("archive", archive))


TRANSACTION_ARCHIVE_SQL = f"""
    SELECT tx_id, coalesce(store, 'live') AS store, user_id, amount, currency, merchant, category, tx_date,
           (SELECT count(*) FROM anomalies WHERE anomalies.tx_id = stored.tx_id) AS logged_count
    FROM (SELECT *, if(tx_date < '{ARCHIVE_CUTOFF}', 'archive', 'live') AS store FROM raw_transactions
          UNION ALL BY NAME FROM {sql.NEW_ROWS}) AS stored
"""


def run_date_scan(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DATE
) -> DataFrame:
    """Return the stored transactions for one business date. The filter is pushed down to the file scan."""
    return read_transactions(spark, data_dir).filter(F.col("tx_date") == day)


RUN_DATE_SCAN_SQL = f"SELECT * FROM raw_transactions WHERE tx_date = '{BUSINESS_DATE}'"
