"""Maintenance jobs that refresh or repair warehouse tables outside the daily run."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.config import DEFAULT_POLICY, Policy
from txlake.functions.columns import alias_columns
from txlake.functions.dates import at_time, is_in_dates
from txlake.functions.text import is_non_empty
from txlake.operators import cases, outliers, sketches, summaries, validation
from txlake.operators.joins import build_tx_id_key_set
from txlake.operators.ordering import get_first_per_key
from txlake.sources.scratch import checkpoint, materialize
from txlake.warehouse import Warehouse, specs
from txlake.warehouse.table import LoadCounts

log = logging.getLogger(__name__)


def refresh_summary(
    warehouse: Warehouse,
    processed_at: datetime | Column,
    dates: Sequence[date] | None = None,
) -> int:
    """Recompute and upsert the daily summary for ``dates`` (default: all). Return the upserted row count."""
    summary = checkpoint(
        summaries.daily_summary(_read_transactions_for_dates(warehouse, dates))
    )
    return warehouse.table(specs.DAILY_SUMMARY).upsert(
        summary.withColumn("processed_at", F.lit(processed_at))
    )


def refresh_user_sketches(
    warehouse: Warehouse, dates: Sequence[date] | None = None
) -> int:
    """Rebuild and upsert the active-user sketches for ``dates`` (default: all). Return the sketch count."""
    return warehouse.table(specs.USER_SKETCHES).upsert(
        checkpoint(
            sketches.build_user_sketches(_read_transactions_for_dates(warehouse, dates))
        )
    )


def refresh_id_filter(warehouse: Warehouse) -> None:
    """Rebuild the Bloom filter of all used transaction ids. Subsequent loads probe it and add their own ids."""
    transactions_table = warehouse.table(specs.TRANSACTIONS)
    transactions_table.key_filter.build(transactions_table.taken_keys())


def screen_ids_with_bloom_filter(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Flag each feed id with ``maybe_stored`` using only the Bloom filter, which has no false negatives."""
    id_counts = (
        feed.filter(is_non_empty("tx_id"))
        .groupBy("tx_id")
        .agg(F.count("*").alias("feed_count"))
    )
    return (
        warehouse.table(specs.TRANSACTIONS)
        .key_filter.probe(id_counts)
        .withColumnRenamed("maybe_present", "maybe_stored")
    )


def log_outliers(
    warehouse: Warehouse,
    dates: Sequence[date] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> LoadCounts:
    """Detect daily outliers for ``dates`` (default: all) and append those not already in the anomaly log."""
    outlier_rows = outliers.find_daily_outliers(
        _read_transactions_for_dates(warehouse, dates), policy.z_threshold
    )
    anomaly_records = materialize(outliers.to_anomaly_records(outlier_rows, policy))
    counts = warehouse.table(specs.ANOMALIES).insert_absent(
        anomaly_records, key=["tx_id"]
    )
    log.info(
        "flagged %d transactions, of which %d were appended to the log",
        counts.offered,
        counts.inserted,
    )
    return counts


def restate_late_days(
    warehouse: Warehouse, since: date | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Upsert the summary rows affected by late-arriving transactions and return them with late counts and amounts.

    A row is late if its ``tx_date`` precedes its ``run_date``. ``since`` is the earliest run date to include.
    """
    is_late = F.col("tx_date") < F.col("run_date")
    if since is not None:
        is_late &= F.col("run_date") >= since
    late_rows = warehouse.table(specs.TRANSACTIONS).read_written().filter(is_late)
    affected_dates, last_run_date = late_rows.agg(
        F.collect_set("tx_date"), F.max("run_date")
    ).first()
    late_aggs = alias_columns(
        late_count=F.count_if(is_late),
        late_amount=F.sum(F.when(is_late, F.col("amount"))),
    )
    restated = checkpoint(
        summaries.filter_categorised(
            _read_transactions_for_dates(warehouse, affected_dates)
        )
        .groupBy(F.col("tx_date").alias("summary_date"), "category")
        .agg(*late_aggs, *summaries.amount_aggs())
        .filter("late_count > 0")
        .select(
            "summary_date",
            "category",
            "late_count",
            "late_amount",
            *summaries.summary_measures()
        )
    )
    processed_at = at_time(F.lit(last_run_date).cast("date"), policy.run_time)
    warehouse.table(specs.DAILY_SUMMARY).upsert(
        restated.withColumn("processed_at", processed_at)
    )
    return restated


def recover_miscategorised(
    warehouse: Warehouse, raw_rows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Repair, load and return the rows that fail only on their category's case or surrounding whitespace.

    ``raw_rows`` is the quarantine or the feed itself. Ids that are already stored, or that also
    appear in a valid input row, are skipped: upstream corrections take precedence.
    """
    transactions_table = warehouse.table(specs.TRANSACTIONS)
    candidates = checkpoint(
        get_first_per_key(
            validation.repair_miscategorised_rows(raw_rows, policy),
            ["tx_id"],
            ["arrival_seq"],
        )
    )
    excluded_ids = transactions_table.taken_keys().union(
        validation.filter_storable_rows(raw_rows, policy).select("tx_id")
    )
    recovered = checkpoint(
        candidates.join(
            build_tx_id_key_set(candidates).screen(excluded_ids), "tx_id", "left_anti"
        )
    )
    transactions_table.insert_absent(recovered)
    return recovered


def deduplicate_anomaly_log(warehouse: Warehouse) -> DataFrame:
    """Rewrite the anomaly log with only each transaction's first detection, and return those rows."""
    anomalies_table = warehouse.table(specs.ANOMALIES)
    first_detections = materialize(
        cases.get_first_detections(
            anomalies_table.read(), warehouse.table(specs.TRANSACTIONS).read()
        )
    )
    anomalies_table.rewrite(first_detections)
    return first_detections


def _read_transactions_for_dates(
    warehouse: Warehouse, dates: Sequence[date] | None
) -> DataFrame:
    transactions = warehouse.table(specs.TRANSACTIONS).read()
    return (
        transactions
        if dates is None
        else transactions.filter(is_in_dates("tx_date", dates))
    )
