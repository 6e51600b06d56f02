"""Streaming flows that ingest messages and transactions and maintain the daily summary."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from txlake.config import DEFAULT_POLICY, Policy
from txlake.functions.columns import alias_columns
from txlake.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from txlake.operators import summaries, validation
from txlake.plans.landing import land_payloads
from txlake.session import run_in_parallel
from txlake.sources import schemas
from txlake.sources.schemas import DATE, INSTANT, LONG, TEXT, required
from txlake.sources.scratch import checkpoint, staged
from txlake.streaming.memory import (
    begin_attempt,
    deduplicate_stream,
    extract_new_rows,
    get_running_totals_dir,
)
from txlake.streaming.runner import Flow
from txlake.warehouse import Warehouse, specs
from txlake.warehouse.constraints import validate_and_collect_stats, observe
from txlake.warehouse.specs import TableSpec

_RUNNING_TOTALS = TableSpec(
    "running_totals",
    required(
        tx_date=DATE,
        category=TEXT,
        total_amount=TOTAL_TYPE,
        tx_count=LONG,
        max_amount=AMOUNT_TYPE,
        processed_at=INSTANT,
    ),
)

_DELIVERY_KEY = ("run_date", "arrival_seq")
_IS_REJECTED = "NOT is_stored AND NOT is_storable"


class _StagedBatch(NamedTuple):
    """A deduplicated micro-batch split into stored, storable and rejected rows, with observed metrics for the last two."""

    stored: DataFrame
    storable: DataFrame
    rejected: DataFrame
    of_storable: Observation
    of_rejected: Observation


def land_messages(
    payloads: DataFrame, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> list[Flow]:
    """Land JSON messages in Bronze, recording a receipt for each and dead-lettering malformed ones."""
    flow_name = "land_messages"
    incoming_df = payloads.select(
        "payload_id", F.struct(*schemas.PAYLOADS.names).alias("offered")
    )
    deduplicated_df = deduplicate_stream(
        incoming_df,
        warehouse.table(specs.PAYLOAD_RECEIPTS).follow_keys(),
        ["payload_id"],
    )

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        land_payloads(
            warehouse,
            batch_df,
            policy,
            are_new=not begin_attempt(warehouse, flow_name, batch_id),
        )

    return [
        Flow(
            flow_name,
            extract_new_rows(deduplicated_df),
            land_batch,
            "update",
            remembers=specs.PAYLOAD_RECEIPTS,
        )
    ]


def load_transactions(
    feed: DataFrame, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> list[Flow]:
    """Insert the first valid row for each transaction ID and quarantine rows that fail the storage rules.

    Duplicates are detected with no time limit, regardless of which job stored the original.
    """
    flow_name = "load_transactions"
    new_deliveries_df = _deduplicate_deliveries(feed, warehouse, policy).filter(
        "offered IS NOT NULL"
    )

    def load_batch(sightings: DataFrame, batch_id: int) -> None:
        with _stage_batch(sightings, policy) as batch:
            _write_batch(
                batch, warehouse, begin_attempt(warehouse, flow_name, batch_id)
            )

    return [
        Flow(
            flow_name,
            new_deliveries_df,
            load_batch,
            "update",
            remembers=specs.TRANSACTIONS,
        )
    ]


def maintain_summary(
    feed: DataFrame, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> list[Flow]:
    """Load the feed and incrementally update the daily summary, with no cutoff for late data.

    Each transaction is added to a running total when its ID first appears in the feed or the table, so
    historical rows and other jobs' rows are included. Upserting full totals makes retries idempotent.
    """
    flow_name = "maintain_summary"
    group_keys = ["tx_date", "category"]
    summary_input_columns = [*group_keys, "amount", "ingested_at"]

    def update_summary(batch: _StagedBatch, batch_id: int) -> None:
        new_rows_df = batch.storable.select(*summary_input_columns).unionByName(
            batch.stored
        )
        increments_df = summaries.filter_categorised(new_rows_df).groupBy(*group_keys)
        increments_df = increments_df.agg(
            *summaries.amount_aggs(),
            *alias_columns(processed_at=F.max("ingested_at"), is_new=F.lit(True)),
        )
        previous_dir, current_dir = (
            get_running_totals_dir(warehouse, flow_name, _RUNNING_TOTALS, version)
            for version in (batch_id - 1, batch_id)
        )
        totals_df = checkpoint(
            increments_df.unionByName(previous_dir.read(), allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(
                *summaries.amount_merge_aggs(),
                *alias_columns(
                    processed_at=F.max("processed_at"), changed=F.bool_or("is_new")
                ),
            )
        )
        updates_df = summaries.to_summary_rows(
            totals_df.filter("changed"), "processed_at"
        )
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.table(specs.DAILY_SUMMARY).upsert(updates_df),
            lambda: current_dir.save(
                _RUNNING_TOTALS.project(totals_df), overwrite=True
            ),
        )

    def load_and_summarise(sightings: DataFrame, batch_id: int) -> None:
        # The first micro-batch includes the whole table. Only the summary uses those rows, and it does not need their IDs.
        with _stage_batch(sightings, policy, *summary_input_columns) as batch:
            run_in_parallel(
                warehouse.spark,
                lambda: _write_batch(
                    batch, warehouse, begin_attempt(warehouse, flow_name, batch_id)
                ),
                lambda: update_summary(batch, batch_id),
            )

    deduplicated_df = _deduplicate_deliveries(
        feed, warehouse, policy, *summary_input_columns
    )
    return [
        Flow(
            flow_name,
            deduplicated_df,
            load_and_summarise,
            "update",
            remembers=specs.TRANSACTIONS,
        )
    ]


def _deduplicate_deliveries(
    feed: DataFrame, warehouse: Warehouse, policy: Policy, *stored_columns: str
) -> DataFrame:
    """Deduplicate storable rows by ``tx_id`` and rejected rows by ``arrival_seq``, keeping the earliest arrival."""
    is_storable = validation.passes_rules(validation.build_storage_rules(policy))
    incoming_df = validation.with_default_currency(feed, policy.currency).select(
        *alias_columns(
            tx_id=F.when(is_storable, F.col("tx_id")),
            rejected_seq=F.when(~is_storable, F.col("arrival_seq")),
            offered=F.struct(
                "arrival_seq", "run_date", "received_at", *schemas.SOURCE_COLUMNS
            ),
        )
    )
    existing_keys_df = warehouse.table(specs.TRANSACTIONS).follow_keys(*stored_columns)
    return deduplicate_stream(incoming_df, existing_keys_df, ["tx_id", "rejected_seq"])


@contextmanager
def _stage_batch(
    sightings: DataFrame, policy: Policy, *stored_columns: str
) -> Iterator[_StagedBatch]:
    """Stage a micro-batch and collect its metrics, partitioning by row status so each write reads only its own rows."""
    rules = validation.build_storage_rules(policy)
    flags = {
        "is_stored": F.isnull("offered"),
        "is_storable": validation.passes_rules(rules),
    }
    df = sightings.select("*", "offered.*").withColumns(
        {**flags, "issues": validation.failed_rule_messages(rules)}
    )
    # Conform to the schema only to collect metrics. The raw row in ``offered`` is what gets staged.
    df = validation.conform_to_schema(df, policy)
    df, storable_observation = observe(
        specs.TRANSACTIONS, df, specs.TRANSACTIONS.key, "is_storable"
    )
    df, rejected_observation = observe(
        specs.QUARANTINE, df, _DELIVERY_KEY, _IS_REJECTED
    )
    with staged(
        df.select("offered", *(f"stored.{name}" for name in stored_columns), *flags),
        *flags,
    ) as staged_df:
        yield _StagedBatch(
            staged_df.filter("is_stored").select(*stored_columns),
            validation.filter_storable_rows(
                extract_new_rows(staged_df.filter("is_storable")), policy
            ),
            validation.filter_rejected_rows(
                extract_new_rows(staged_df.filter(_IS_REJECTED)), rules
            ),
            storable_observation,
            rejected_observation,
        )


def _write_batch(batch: _StagedBatch, warehouse: Warehouse, is_retry: bool) -> None:
    def write_transactions() -> None:
        table = warehouse.table(specs.TRANSACTIONS)
        stats = validate_and_collect_stats(
            table.spec,
            batch.storable,
            table.spec.key,
            unique=False,
            observed=batch.of_storable,
        )
        table.insert_new(batch.storable, maybe_stored=is_retry, offer=stats)

    def write_quarantine() -> None:
        table = warehouse.table(specs.QUARANTINE)
        stats = validate_and_collect_stats(
            table.spec,
            batch.rejected,
            _DELIVERY_KEY,
            unique=False,
            observed=batch.of_rejected,
        )
        table.insert_absent(batch.rejected, key=_DELIVERY_KEY, offer=stats)

    run_in_parallel(warehouse.spark, write_transactions, write_quarantine)
