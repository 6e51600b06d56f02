"""Table specifications: schemas, constraints and storage layout."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    StructField,
    StructType,
)

from txlake.functions.dates import month_start, utc_date
from txlake.functions.money import AMOUNT_TYPE, RATE_TYPE, SHARE_TYPE, TOTAL_TYPE
from txlake.sources import schemas
from txlake.sources.schemas import (
    DATE,
    DOUBLE,
    INSTANT,
    LONG,
    SOURCE_FIELDS,
    TEXT,
    optional,
    required,
)


@dataclass(frozen=True)
class Partition:
    """A date partition column ``name``, computed by applying ``derive`` to the ``source`` column."""

    name: str
    source: str
    derive: Callable[[str], Column] = F.col

    @classmethod
    def by(cls, column: str) -> "Partition":
        """Partition directly by an existing date column."""
        return cls(column, column)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    Attributes:
        name: Name of the table's directory and SQL view.
        fields: Column definitions. Non-nullable columns are enforced on write.
        key: Unique key columns, if any.
        checks: Named SQL check constraints. A row violates one only if it evaluates to false.
        serial: Column filled with increasing, non-consecutive IDs unless the input already includes it.
        partition: Partitioning scheme, if any.
        sort_by: Sort order within files, which enables data skipping through Parquet statistics.
    """

    name: str
    fields: list[StructField]
    key: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    serial: str | None = None
    partition: Partition | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def folder_columns(self) -> list[str]:
        """The partition column name as a list, empty for an unpartitioned table."""
        return [self.partition.name] if self.partition else []

    @property
    def schema(self) -> StructType:
        """The declared columns, followed by the partition column if it is derived."""
        has_derived_partition = (
            self.partition and self.partition.name != self.partition.source
        )
        return StructType(
            self.fields
            + (optional(**{self.partition.name: DATE}) if has_derived_partition else [])
        )

    def violations(self) -> dict[str, Column]:
        """Map each row-level constraint name to a boolean column that is true for violating rows."""
        required_columns = [
            column.name for column in self.fields if not column.nullable
        ]
        return {f"{name}_not_null": F.isnull(name) for name in required_columns} | {
            name: F.expr(f"({condition}) IS FALSE")
            for name, condition in self.checks.items()
        }

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's columns."""
        return self.project(spark.range(1).select().limit(0))

    def project(self, df: DataFrame) -> DataFrame:
        """Select and cast columns by name to match the table schema, filling missing columns with nulls."""
        input_columns = set(df.columns)
        projected_df = df.selectExpr(
            *(
                f"CAST({column.name if column.name in input_columns else 'NULL'} AS {column.dataType.simpleString()})"
                f" AS {column.name}"
                for column in self.fields
            )
        )
        if self.partition is None:
            return projected_df
        return projected_df.withColumn(
            self.partition.name, self.partition.derive(self.partition.source)
        )


_ISSUES = required(issues=ArrayType(TEXT))

# Bronze: raw, unmodified records from the JSON channel.

BRONZE = TableSpec(
    "bronze_transactions",
    required(payload_id=LONG, item_no=IntegerType(), run_date=DATE) + SOURCE_FIELDS,
    key=("run_date", "payload_id", "item_no"),
    partition=Partition.by("run_date"),
)

_RECEIVED_MONTH = Partition(
    "received_month",
    "received_at",
    lambda timestamp_col: month_start(utc_date(timestamp_col)),
)

PAYLOAD_RECEIPTS = TableSpec(
    "payload_receipts",
    required(payload_id=LONG, status=TEXT)
    + optional(run_date=DATE)
    + required(landed_count=LONG, received_at=INSTANT),
    key=("payload_id",),
    partition=_RECEIVED_MONTH,
)

DEAD_LETTERS = TableSpec(
    "dead_letters",
    schemas.PAYLOADS.fields + required(status=TEXT),
    key=("payload_id",),
    partition=_RECEIVED_MONTH,
)

# Silver: validated transactions, quarantined rows and anomalies.

TRANSACTIONS = TableSpec(
    "raw_transactions",
    # Lineage columns identify each row's batch, its delivery and the daily run that wrote it, if any.
    schemas.TRANSACTIONS.fields
    + optional(run_date=DATE, arrival_seq=LONG, channel=TEXT, run_no=LONG),
    key=("tx_id",),
    checks={"amount_positive": "amount > 0"},
    partition=Partition.by("tx_date"),
    sort_by=("category", "user_id"),
)

QUARANTINE = TableSpec(
    "quarantine",
    required(run_date=DATE)
    + optional(arrival_seq=LONG, received_at=INSTANT)
    + SOURCE_FIELDS
    + _ISSUES,
    partition=Partition.by("run_date"),
)

BRONZE_QUARANTINE = TableSpec(
    "bronze_quarantine",
    BRONZE.fields + _ISSUES,
    key=BRONZE.key,
    partition=BRONZE.partition,
)

ANOMALIES = TableSpec(
    "anomalies",
    schemas.ANOMALIES.fields + optional(tx_date=DATE),
    key=("id",),
    serial="id",
    partition=Partition("detected_date", "detected_at", utc_date),
    sort_by=("detected_at",),
)

# Gold and audit tables. These grow by only a few rows a day, so they are partitioned by month.

DAILY_SUMMARY = TableSpec(
    "daily_summary",
    schemas.DAILY_SUMMARY.fields,
    key=("summary_date", "category"),
    partition=Partition("summary_month", "summary_date", month_start),
    sort_by=("summary_date", "category"),
)

DQ_RUN_LOG = TableSpec(
    "dq_run_log",
    required(id=LONG, run_date=DATE)
    + optional(input_count=LONG)
    + required(total_count=LONG, reject_count=LONG)
    + optional(
        reject_rate=RATE_TYPE,
        gate_reject_rate=SHARE_TYPE,
        null_merchants=LONG,
        avg_amount=AMOUNT_TYPE,
        max_amount=AMOUNT_TYPE,
    )
    + required(logged_at=INSTANT),
    key=("run_date",),
    serial="id",
    partition=Partition("run_month", "run_date", month_start),
    sort_by=("run_date",),
)

RUN_LOG = TableSpec(
    "run_log",
    required(
        run_date=DATE,
        status=TEXT,
        read_count=LONG,
        passed_count=LONG,
        rejected_count=LONG,
    )
    + required(inserted_count=LONG, flagged_count=LONG, upserted_count=LONG)
    + optional(alert_status=TEXT)
    # Each row records the latest completed run for a date and channel. Run numbers start at 1.
    + required(channel=TEXT, run_no=LONG),
    key=("run_date", "channel"),
    partition=Partition("run_month", "run_date", month_start),
    sort_by=("run_date",),
)

# Sketches, used to answer queries without rescanning the transactions.

USER_SKETCHES = TableSpec(
    "user_sketches",
    required(tx_date=DATE, category=TEXT, tx_count=LONG, users=BinaryType()),
    key=("tx_date", "category"),
    partition=Partition("tx_month", "tx_date", month_start),
)

KEY_FILTER = TableSpec(
    "key_filter", required(block=LONG, words=ArrayType(LONG)), sort_by=("block",)
)

# State and output tables for the streaming jobs.

COUNTED_PAYMENTS = TableSpec(
    "counted_payments",
    required(tx_id=TEXT, user_id=LONG, amount=AMOUNT_TYPE, received_at=INSTANT),
    key=("tx_id",),
    partition=_RECEIVED_MONTH,
)

LEADERBOARD_CANDIDATES = TableSpec(
    "leaderboard_contenders",
    required(user_id=LONG, total_spent=TOTAL_TYPE, tx_count=LONG, floor=TOTAL_TYPE),
)

LEADERBOARD = TableSpec(
    "spender_leaderboard",
    required(user_id=LONG, total_spent=TOTAL_TYPE, tx_count=LONG, rank=IntegerType()),
    sort_by=("rank", "user_id"),
)

QUALITY_WINDOWS = TableSpec(
    "quality_windows",
    required(
        window_start=INSTANT,
        input_count=LONG,
        reject_count=LONG,
        gate_reject_rate=SHARE_TYPE,
    )
    + required(over_limit=BooleanType(), null_merchants=LONG),
    key=("window_start",),
    partition=Partition(
        "window_month",
        "window_start",
        lambda timestamp_col: month_start(utc_date(timestamp_col)),
    ),
    sort_by=("window_start",),
)

SCORED_OUTLIERS = TableSpec(
    "scored_outliers",
    required(arrival_seq=LONG, run_date=DATE, tx_id=TEXT)
    + optional(user_id=LONG)
    + required(category=TEXT, amount=AMOUNT_TYPE, category_avg=DOUBLE, z_score=DOUBLE),
    key=("run_date", "arrival_seq"),
    partition=Partition.by("run_date"),
)

RUNNING_OUTLIERS = TableSpec(
    "running_outliers",
    required(
        arrival_seq=LONG, run_date=DATE, category=TEXT, tx_id=TEXT, amount=AMOUNT_TYPE
    )
    + required(seen_count=LONG, running_avg=DOUBLE, z_score=DOUBLE),
    key=("run_date", "arrival_seq"),
    partition=Partition.by("run_date"),
)

_INTERVAL_FIELDS = required(
    user_id=LONG,
    started_at=INSTANT,
    ended_at=INSTANT,
    tx_count=LONG,
    total_amount=TOTAL_TYPE,
    batch_id=LONG,
)

PAYMENT_SLOTS = TableSpec(
    "payment_slots",
    _INTERVAL_FIELDS,
    key=("started_at", "user_id", "batch_id"),
    partition=Partition("day", "started_at", utc_date),
    sort_by=("user_id",),
)

BURST_PARTS = TableSpec(
    "burst_parts",
    _INTERVAL_FIELDS,
    key=PAYMENT_SLOTS.key,
    partition=PAYMENT_SLOTS.partition,
)

LAYER_TABLES = (TRANSACTIONS, ANOMALIES, DAILY_SUMMARY, DQ_RUN_LOG)

ALL_TABLES = (
    *LAYER_TABLES,
    *(
        BRONZE,
        PAYLOAD_RECEIPTS,
        DEAD_LETTERS,
        QUARANTINE,
        BRONZE_QUARANTINE,
        RUN_LOG,
        USER_SKETCHES,
    ),
    *(
        COUNTED_PAYMENTS,
        LEADERBOARD_CANDIDATES,
        LEADERBOARD,
        QUALITY_WINDOWS,
        SCORED_OUTLIERS,
        RUNNING_OUTLIERS,
    ),
    *(PAYMENT_SLOTS, BURST_PARTS),
)
