"""Explicit input schemas. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from txlake.functions.money import AMOUNT_TYPE, SHARE_TYPE, TOTAL_TYPE

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
INSTANT = TimestampType()


def required(**columns: DataType) -> list[StructField]:
    """Build non-nullable fields from column names and types."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def optional(**columns: DataType) -> list[StructField]:
    """Build nullable fields from column names and types."""
    return [StructField(name, data_type) for name, data_type in columns.items()]


# The seven raw transaction fields, as sent by the source system.
SOURCE_FIELDS = optional(
    tx_id=TEXT,
    user_id=LONG,
    amount=DOUBLE,
    currency=TEXT,
    merchant=TEXT,
    category=TEXT,
    tx_date=TEXT,
)
SOURCE_COLUMNS = [field.name for field in SOURCE_FIELDS]

FEED = StructType(
    required(arrival_seq=LONG, run_date=DATE, received_at=INSTANT) + SOURCE_FIELDS
)

PAYLOADS = StructType(
    required(payload_id=LONG, received_at=INSTANT) + optional(body=TEXT)
)

TRANSACTIONS = StructType(
    required(tx_id=TEXT, user_id=LONG, amount=AMOUNT_TYPE, currency=TEXT)
    + optional(merchant=TEXT, category=TEXT)
    + required(tx_date=DATE, ingested_at=INSTANT)
)

ANOMALIES = StructType(
    required(id=LONG, tx_id=TEXT, user_id=LONG, amount=AMOUNT_TYPE)
    + optional(reason=TEXT)
    + required(detected_at=INSTANT)
)

DAILY_SUMMARY = StructType(
    required(summary_date=DATE, category=TEXT, total_amount=TOTAL_TYPE, tx_count=LONG)
    + optional(avg_amount=AMOUNT_TYPE, max_amount=AMOUNT_TYPE)
    + required(processed_at=INSTANT)
)

DQ_RUN_LOG = StructType(
    required(id=LONG, run_date=DATE, total_count=LONG, reject_count=LONG)
    + optional(reject_rate=SHARE_TYPE, max_amount=AMOUNT_TYPE, avg_amount=AMOUNT_TYPE)
    + required(logged_at=INSTANT)
)

REVIEWS = StructType(
    required(review_id=LONG, tx_id=TEXT)
    + optional(is_fraud=BooleanType())
    + required(reviewed_at=INSTANT)
)
