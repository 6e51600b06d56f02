"""Helpers for building small test inputs and collecting results. All test data is synthetic."""

import io
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from txlake.operators.joins import BROADCAST_BYTES, ROWS_PER_SHARD
from txlake.sources.snapshot import SCHEMAS, table_path

DAY = date(2024, 1, 15)

# Force the large-data code paths: disable broadcast joins and salt any hot key.
NO_BROADCAST_CONF = {
    BROADCAST_BYTES: "0",
    ROWS_PER_SHARD: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NON_UTC_CONF = {"spark.sql.session.timeZone": "Pacific/Marquesas"}


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def utc_timestamp(base_date: date = DAY, hour: int = 6, **offset: float) -> datetime:
    return datetime(
        base_date.year, base_date.month, base_date.day, hour, tzinfo=UTC
    ) + timedelta(**offset)


def to_decimal(value) -> Decimal:
    return Decimal(str(value))


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named snapshot schema, filling omitted columns with valid defaults."""
    schema = SCHEMAS[table_name]
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    filled_rows = [
        {**_default_row(table_name, row_number, row), **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    typed_rows = [
        row
        | {
            key: to_decimal(row[key])
            for key in decimal_cols
            if row.get(key) is not None
        }
        for row in filled_rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema.toNullable()))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_transactions_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, "raw_transactions", rows)


def feed(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, "tx_feed", rows)


def make_amount_rows(*amounts, **common_fields) -> list[dict]:
    """Build one row per amount, each including ``common_fields``."""
    return [{"amount": amount, **common_fields} for amount in amounts]


def write_snapshot(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(directory), name),
            row_group_size=200,
        )
    return str(directory)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or as scalars if exactly one is given."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    rows = sorted(rows, key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _default_row(table_name: str, row_number: int, row: Mapping) -> dict:
    payment = {
        "user_id": 1,
        "amount": 10,
        "currency": "PLN",
        "merchant": "Corner Shop",
        "category": "food",
    }
    run_date = row.get("run_date", DAY)
    return {
        "raw_transactions": {
            **payment,
            "tx_id": f"t{row_number}",
            "tx_date": DAY,
            "ingested_at": utc_timestamp(),
        },
        "tx_feed": {
            **payment,
            "tx_id": f"f{row_number}",
            "tx_date": str(run_date),
            "arrival_seq": row_number,
            "run_date": run_date,
            "received_at": utc_timestamp(run_date, 3),
        },
        "batch_payloads": {"payload_id": row_number, "received_at": utc_timestamp()},
        "anomalies": {
            "id": row_number,
            "tx_id": f"t{row_number}",
            "user_id": 1,
            "amount": 10,
            "detected_at": utc_timestamp(),
        },
        "daily_summary": {
            "summary_date": DAY,
            "category": "food",
            "total_amount": 10,
            "tx_count": 1,
            "processed_at": utc_timestamp(),
        },
        "dq_run_log": {
            "id": row_number,
            "run_date": DAY,
            "total_count": 1,
            "reject_count": 0,
            "logged_at": utc_timestamp(),
        },
        "tx_reviews": {
            "review_id": row_number,
            "tx_id": f"t{row_number}",
            "reviewed_at": utc_timestamp(),
        },
    }[table_name]
