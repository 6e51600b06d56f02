"""Readers for snapshots: directories that contain each input and stored table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from txlake.sources import schemas
from txlake.sources.feed import read_deliveries

SCHEMAS = {
    "tx_feed": schemas.FEED,
    "batch_payloads": schemas.PAYLOADS,
    "raw_transactions": schemas.TRANSACTIONS,
    "anomalies": schemas.ANOMALIES,
    "daily_summary": schemas.DAILY_SUMMARY,
    "dq_run_log": schemas.DQ_RUN_LOG,
    "tx_reviews": schemas.REVIEWS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unvalidated feed."""
    return read_deliveries(spark, table_path(data_dir, "tx_feed"))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored transactions."""
    return read_table(spark, data_dir, "raw_transactions")
