"""Gap-based sessionization of payments.

An interval summarizes consecutive payments by one user: ``started_at``, ``ended_at``, ``tx_count`` and ``total_amount``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlake.functions.columns import alias_columns
from txlake.functions.money import TOTAL_TYPE


def to_intervals(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each payment to a zero-length interval at its ``received_at``."""
    interval_columns = alias_columns(
        started_at="received_at",
        ended_at="received_at",
        tx_count=F.lit(1),
        total_amount="amount",
    )
    return payments.select(*keys, *interval_columns)


def aggregate_time_slots(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate intervals into time slots of length ``gap``. Intervals in one slot always share a session.

    This leaves only one row per slot to sort, even for a hot key. ``extra_aggs`` are additional aggregates.
    """
    slot = F.floor(F.unix_micros("started_at") / (gap // timedelta.resolution))
    return (
        intervals.groupBy(*keys, slot.alias("slot"))
        .agg(*_interval_merge_aggs(), *extra_aggs)
        .drop("slot")
    )


def drop_contained_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate snapshots of growing sessions by dropping intervals contained in a later snapshot."""
    window = Window.partitionBy(*keys).orderBy("started_at", F.desc("tx_count"))
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("until", max_previous_end)
        .filter("until IS NULL OR until < ended_at")
        .drop("until")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart into sessions. Input intervals must not overlap."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    idle_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(window)
    )
    return (
        intervals.withColumn("opens_session", idle_micros > gap // timedelta.resolution)
        .withColumn("session", F.count_if("opens_session").over(window))
        .groupBy(*keys, "session")
        .agg(*_interval_merge_aggs(), *extra_aggs)
        .drop("session")
    )


def _interval_merge_aggs() -> list[Column]:
    return alias_columns(
        started_at=F.min("started_at"),
        ended_at=F.max("ended_at"),
        tx_count=F.sum("tx_count"),
        total_amount=F.sum("total_amount").cast(TOTAL_TYPE),
    )
