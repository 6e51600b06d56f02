"""Data quality audits: key uniqueness, referential integrity, reconciliation and load timeliness."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlake.config import DEFAULT_POLICY, LOAD_SLA, Policy
from txlake.functions.columns import alias_columns, zero_if_null
from txlake.functions.dates import at_time, add_duration
from txlake.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from txlake.functions.text import is_non_empty
from txlake.operators.joins import KeySet, Lookup, build_tx_id_key_set
from txlake.operators.ordering import with_running_totals
from txlake.operators.summaries import daily_summary
from txlake.operators.validation import (
    passes_rules,
    filter_storable_rows,
    build_storage_rules,
)
from txlake.sources.scratch import checkpoint, materialize

CONTENT_FIELDS = ("user_id", "amount", "currency", "merchant", "category", "tx_date")

_MICROSECONDS = 1_000_000


def find_duplicate_keys(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Return duplicate key values, given a mapping of table name to (DataFrame, key columns)."""
    duplicate_dfs = [
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .count()
        .filter("count > 1")
        .select(
            *alias_columns(
                table_name=F.lit(name),
                key_value=F.concat_ws("|", *key_cols),
                occurrences="count",
            )
        )
        for name, (df, key_cols) in tables.items()
    ]
    return reduce(DataFrame.unionByName, duplicate_dfs)


def find_orphaned_anomalies(anomalies: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return anomalies whose ``tx_id`` has no matching stored transaction."""
    stored_ids = build_tx_id_key_set(anomalies).screen(transactions.select("tx_id"))
    missing_ids = (
        anomalies.select("tx_id").distinct().join(stored_ids, "tx_id", "left_anti")
    )
    return Lookup(missing_ids, ["tx_id"]).attach(anomalies, spread_by="id")


def reconcile_summary(summary: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare the stored summary with the stored transactions, for every key on either side."""
    join_keys = ["summary_date", "category"]
    stored = summary.select(
        *join_keys, *alias_columns(stored_total="total_amount", stored_count="tx_count")
    )
    actual = daily_summary(transactions).select(
        *join_keys, *alias_columns(actual_total="total_amount", actual_count="tx_count")
    )
    return stored.join(actual, join_keys, "full").withColumns(
        {
            "total_gap": (
                zero_if_null("actual_total") - zero_if_null("stored_total")
            ).cast(TOTAL_TYPE),
            "status": F.when(F.isnull("stored_count"), "missing_summary")
            .when(F.isnull("actual_count"), "no_transactions")
            .when(
                F.expr("stored_total = actual_total AND stored_count = actual_count"),
                "match",
            )
            .otherwise("differs"),
        }
    )


def reconcile_feed(
    feed: DataFrame, transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate feed row counts and amounts by run date and outcome: new, resent, already stored or unusable."""
    valid_rows = filter_storable_rows(feed, policy)
    # Pre-aggregate to one row per id and batch, regardless of how often the id was resent.
    deliveries = valid_rows.groupBy("tx_id", "run_date").agg(
        *alias_columns(
            copies=F.count("*"),
            total=F.sum("amount"),
            first_seq=F.min("arrival_seq"),
            first_amount=F.min_by("amount", "arrival_seq"),
        )
    )
    stored_ids = (
        build_tx_id_key_set(feed)
        .screen(transactions)
        .select("tx_id", F.lit(True).alias("is_stored"))
    )
    valid_outcomes = (
        deliveries.withColumn(
            "is_first",
            F.col("first_seq") == F.min("first_seq").over(Window.partitionBy("tx_id")),
        )
        .join(stored_ids, "tx_id", "left")
        .selectExpr(
            "run_date",
            """stack(2,
                CASE WHEN is_stored THEN 'already_stored' WHEN is_first THEN 'new' ELSE 'resent' END,
                1L, CAST(first_amount AS DECIMAL(22, 2)),
                if(is_stored, 'already_stored', 'resent'),
                copies - 1, CAST(total - first_amount AS DECIMAL(22, 2))
            ) AS (fate, row_count, total_amount)""",
        )
        .filter("row_count > 0")
    )
    invalid_outcomes = feed.filter(
        ~passes_rules(build_storage_rules(policy))
    ).selectExpr("run_date", "'unusable' AS fate", "1L AS row_count")
    return (
        valid_outcomes.unionByName(invalid_outcomes, allowMissingColumns=True)
        .groupBy("run_date", "fate")
        .agg(
            *alias_columns(
                row_count=F.sum("row_count"),
                total_amount=F.sum("total_amount").cast(TOTAL_TYPE),
            )
        )
    )


def track_reject_outcomes(
    feed: DataFrame, transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the outcome for each transaction id with a feed row that failed validation.

    ``outcome`` is ``already_stored`` if the id is in the table, ``redundant`` if a valid row arrived
    before the first rejected one, ``corrected`` if one arrived after, and otherwise ``open``,
    meaning the transaction is still missing.
    """
    first_delivery_aggs = alias_columns(
        seq=F.min("arrival_seq"), run_date=F.min_by("run_date", "arrival_seq")
    )
    invalid_rows = feed.filter(
        is_non_empty("tx_id") & ~passes_rules(build_storage_rules(policy))
    )
    rejected = checkpoint(
        invalid_rows.groupBy("tx_id").agg(
            F.count("*").alias("reject_count"), *first_delivery_aggs
        )
    )
    rejected_ids = build_tx_id_key_set(rejected)
    first_valid = (
        rejected_ids.screen(filter_storable_rows(feed, policy))
        .groupBy("tx_id")
        .agg(*first_delivery_aggs)
    )
    stored_ids = rejected_ids.screen(transactions).select(
        "tx_id", F.lit(True).alias("is_stored")
    )
    outcome = F.expr(
        "CASE WHEN is_stored THEN 'already_stored' WHEN good.seq < bad.seq THEN 'redundant'"
        " WHEN good.seq > bad.seq THEN 'corrected' ELSE 'open' END"
    )
    return (
        rejected.alias("bad")
        .join(first_valid.alias("good"), "tx_id", "left")
        .join(stored_ids, "tx_id", "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            "tx_id",
            "bad.run_date AS rejected_on",
            "reject_count",
            "outcome",
            "if(outcome = 'corrected', datediff(good.run_date, bad.run_date), NULL) AS days_to_correct",
        )
    )


def find_conflicting_redeliveries(
    feed: DataFrame, transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ids with conflicting versions, of which a first-write-wins load keeps only one.

    Most ids are unique, so candidate duplicates are found by counting id hashes. Only candidates
    are compared on the id and all content fields, so hash collisions do not affect the result.
    """
    incoming = filter_storable_rows(feed, policy).select(
        "tx_id", *CONTENT_FIELDS, F.lit(False).alias("is_stored")
    )
    stored = transactions.select(
        "tx_id", *CONTENT_FIELDS, F.lit(True).alias("is_stored")
    )
    id_hash = F.xxhash64("tx_id").alias("id_hash")
    hash_counts = (
        incoming.unionByName(build_tx_id_key_set(feed).screen(stored))
        .groupBy(id_hash)
        .count()
    )
    duplicate_hashes = KeySet(
        materialize(hash_counts.filter("count > 1").select("id_hash"))
    )
    versions = (
        duplicate_hashes.screen(incoming.unionByName(stored).select("*", id_hash))
        .groupBy("tx_id", *CONTENT_FIELDS)
        .agg(
            F.expr("count_if(NOT is_stored) AS feed_count"),
            F.bool_or("is_stored").alias("is_stored"),
        )
    )
    differing_fields = [
        F.when(
            F.expr(f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"),
            name,
        )
        for name in CONTENT_FIELDS
    ]
    return (
        versions.groupBy("tx_id")
        .agg(
            *alias_columns(
                version_count=F.count("*"),
                feed_count=F.sum("feed_count"),
                is_stored=F.bool_or("is_stored"),
                differing_fields=F.concat_ws(",", *differing_fields),
                amount_spread=(F.max("amount") - F.min("amount")).try_cast(AMOUNT_TYPE),
            )
        )
        .filter("version_count > 1")
    )


def compute_load_timeliness(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY, sla: timedelta = LOAD_SLA
) -> DataFrame:
    """Report, per business date, the volume loaded within ``sla`` of the run and when 99% of rows had loaded."""
    loads = transactions.groupBy("tx_date", "ingested_at").agg(
        *alias_columns(count=F.count("*"), total=F.sum("amount"))
    )
    # A loader may timestamp each row separately, so compute each day's running totals in one-second blocks.
    running_totals = with_running_totals(
        loads,
        ["tx_date"],
        F.unix_micros("ingested_at"),
        ["count", "total"],
        block=_MICROSECONDS,
    )
    on_time = F.col("ingested_at") <= add_duration(
        at_time("tx_date", policy.run_time), sla
    )
    is_99_pct_loaded = F.expr("100 * running_count >= 99 * overall_count")
    return running_totals.groupBy("tx_date").agg(
        *alias_columns(
            tx_count=F.sum("count"),
            load_count=F.count("*"),
            on_time_count=zero_if_null(F.sum(F.when(on_time, F.col("count")))),
            late_amount=(
                F.max("overall_total")
                - zero_if_null(F.sum(F.when(on_time, F.col("total"))))
            ).cast(TOTAL_TYPE),
            first_load_at=F.min("ingested_at"),
            last_load_at=F.max("ingested_at"),
            complete_99_at=F.min(F.when(is_99_pct_loaded, F.col("ingested_at"))),
            sla_met=F.bool_or(on_time),
        )
    )
