"""Itemised statements."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlake.functions.columns import alias_columns, zero_if_null
from txlake.functions.money import TOTAL_TYPE
from txlake.operators.joins import broadcast_if_small
from txlake.sources.scratch import materialize

_LINE_ORDER = ("tx_date", "ingested_at", "tx_id")
_DISPLAY_COLUMNS = ("tx_date", "merchant", "category", "currency", "amount")


def filter_payments(
    transactions: DataFrame,
    start_date: date,
    end_date: date,
    user_id: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Filter payments to an inclusive date range, and optionally by user or category.

    On the stored table, the date filter prunes partitions, and sorting within files lets the other filters skip row groups.
    """
    payments = transactions.filter(F.col("tx_date").between(start_date, end_date))
    for column, value in (("user_id", user_id), ("category", category)):
        if value is not None:
            payments = payments.filter(F.col(column) == value)
    return payments


def build_statement_lines(payments: DataFrame) -> DataFrame:
    """Number each user's payments by date, ingestion time and ID, and add a ``running_total`` that ignores currency.

    Payments are evenly range-partitioned in that order, so even the longest statement is spread over
    many tasks. Only users split across a partition boundary, at most one per partition, need a starting offset.
    """
    repartitioned = payments.select(
        "tx_id", "user_id", "ingested_at", *_DISPLAY_COLUMNS
    ).repartitionByRange("user_id", *_LINE_ORDER)
    keys = ["user_id", "range_no"]
    with_partition_id = materialize(
        repartitioned.withColumn("range_no", F.spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_partition_id.groupBy(*keys)
        .agg(*alias_columns(lines=F.count("*"), spent=F.sum("amount")))
        .select(
            *keys,
            *alias_columns(
                lines_before=F.sum("lines").over(preceding_window),
                spent_before=F.sum("spent").over(preceding_window),
            ),
        )
        .filter("lines_before > 0")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*_LINE_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_partition_id.join(broadcast_if_small(offsets), keys, "left").select(
        "tx_id",
        "user_id",
        (zero_if_null("lines_before") + F.row_number().over(running_window)).alias(
            "line_no"
        ),
        *_DISPLAY_COLUMNS,
        (zero_if_null("spent_before") + F.sum("amount").over(running_window))
        .cast(TOTAL_TYPE)
        .alias("running_total"),
    )
