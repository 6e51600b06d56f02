"""Streaming detection of payment bursts: many payments by one user within minutes, as in card testing."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.config import DEFAULT_POLICY, Policy
from txlake.functions.dates import is_in_dates, add_duration, utc_date
from txlake.operators.joins import KeySet
from txlake.operators.sessions import (
    to_intervals,
    merge_intervals,
    drop_contained_intervals,
    aggregate_time_slots,
)
from txlake.operators.validation import filter_clean_rows
from txlake.sources.scratch import staged
from txlake.streaming.memory import begin_attempt
from txlake.streaming.runner import Flow
from txlake.warehouse import Warehouse, specs

BURST_GAP = timedelta(minutes=5)
BURST_SIZE = 5


def watch_bursts(
    feed: DataFrame,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    gap: timedelta = BURST_GAP,
    size: int = BURST_SIZE,
) -> list[Flow]:
    """Store each day's sessions that are, or may be part of, a burst. Query the bursts with ``read_bursts``.

    Without a watermark, ``session_window`` would keep every session in state indefinitely and emit
    them all on each trigger. Instead, each micro-batch stores its totals per user and time slot, and
    sessions are recomputed from the slots for only that batch's users and days, so a row that is weeks
    late can still merge two sessions. Updated sessions are appended and span their earlier versions.
    """
    flow_name = "watch_bursts"
    keys = ["day", "user_id"]
    payments = filter_clean_rows(feed, policy).filter(F.col("user_id").isNotNull())
    intervals = to_intervals(payments, ["arrival_seq", "user_id"]).dropDuplicates(
        ["arrival_seq"]
    )
    slots_table = warehouse.table(specs.PAYMENT_SLOTS)
    parts_table = warehouse.table(specs.BURST_PARTS)

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        is_retry = begin_attempt(warehouse, flow_name, batch_id)
        max_batch_id = F.max("batch_id").alias("batch_id")
        with staged(
            aggregate_time_slots(batch_df, ["user_id"], gap).withColumn(
                "batch_id", F.lit(batch_id)
            )
        ) as new_slots:
            days = slots_table.insert_new(new_slots, maybe_stored=is_retry).partitions
            user_slots = KeySet(new_slots.select("user_id")).select(
                slots_table.read().filter(is_in_dates("day", days))
            )
            sessions = merge_intervals(
                aggregate_time_slots(user_slots, keys, gap, max_batch_id),
                keys,
                gap,
                max_batch_id,
            )
            may_span_midnight = utc_date(add_duration("started_at", -gap)) != utc_date(
                add_duration("ended_at", gap)
            )
            should_store = (F.col("batch_id") == batch_id) & (
                (F.col("tx_count") >= size) | may_span_midnight
            )
            with staged(sessions.filter(should_store)) as updated_sessions:
                parts_table.insert_new(updated_sessions, maybe_stored=is_retry)

    return [Flow(flow_name, intervals, update_sessions)]


def read_bursts(
    warehouse: Warehouse, gap: timedelta = BURST_GAP, size: int = BURST_SIZE
) -> DataFrame:
    """Return sessions with at least ``size`` payments, merged across midnight and including open sessions."""
    session_parts = drop_contained_intervals(
        warehouse.table(specs.BURST_PARTS).read(), ["user_id"]
    )
    return merge_intervals(session_parts, ["user_id"], gap).filter(
        F.col("tx_count") >= size
    )
