"""Fraud case transformations over the anomaly log and analyst reviews."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlake.functions.columns import alias_columns, zero_if_null
from txlake.functions.dates import daily_window, utc_date
from txlake.functions.money import TOTAL_TYPE
from txlake.functions.text import is_non_empty
from txlake.operators.joins import (
    KeySet,
    Lookup,
    join_lookups,
    broadcast_if_small,
    build_tx_id_key_set,
)
from txlake.operators.ordering import get_first_per_key
from txlake.sources.scratch import checkpoint


def build_fraud_labels(reviews: DataFrame) -> DataFrame:
    """Return one label per transaction with a verdict, true if any review marked it as fraud."""
    return (
        reviews.filter("is_fraud IS NOT NULL")
        .groupBy("tx_id")
        .agg(F.bool_or("is_fraud").alias("is_fraud"))
    )


def get_top_recent_anomalies(
    anomalies: DataFrame, as_of: datetime, days: int = 7, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` anomalies detected since ``days`` before ``as_of``, by descending amount."""
    sort_cols = [F.desc("amount"), "tx_id", "id"]
    top_anomalies = (
        anomalies.filter(F.col("detected_at") >= as_of - timedelta(days=days))
        .orderBy(*sort_cols)
        .limit(limit)
    )
    row_no = F.row_number().over(Window.orderBy(*sort_cols))
    return top_anomalies.select(
        row_no.alias("row_no"), "tx_id", "user_id", "amount", "reason", "detected_at"
    )


def get_first_detections(anomalies: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each transaction's first detection, with its duplicate count and, if still stored, its ``tx_date``."""
    first_detections = get_first_per_key(
        anomalies.drop("tx_date"), ["tx_id"], ["detected_at", "id"], count_as="entries"
    )
    tx_dates = (
        build_tx_id_key_set(anomalies).screen(transactions).select("tx_id", "tx_date")
    )
    return first_detections.join(tx_dates, "tx_id", "left").selectExpr(
        "tx_id",
        "id",
        "user_id",
        "amount",
        "reason",
        "detected_at",
        "tx_date",
        "entries - 1 AS dropped_count",
    )


def compute_review_backlog(anomalies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute case counts and the backlog's size, amount and age for each day on which a case opens or closes.

    A case is a flagged transaction. It opens at its first detection and closes at its first
    verdict, but never before it opens. Cases are pre-aggregated by open and close date, so window
    sizes are bounded by the number of dates rather than the size of the anomaly log.
    """
    first_detections = get_first_per_key(
        anomalies.select("tx_id", "detected_at", "id", "amount"),
        ["tx_id"],
        ["detected_at", "id"],
    )
    reviews_by_tx = reviews.filter("is_fraud IS NOT NULL").groupBy("tx_id")
    verdicts = reviews_by_tx.agg(
        *alias_columns(decided_at=F.min("reviewed_at"), is_fraud=F.bool_or("is_fraud"))
    )
    closed_at = F.when(
        F.isnotnull("decided_at"), F.greatest("decided_at", "detected_at")
    )
    cohorts = checkpoint(
        first_detections.join(verdicts, "tx_id", "left")
        .groupBy(
            *alias_columns(opened=utc_date("detected_at"), closed=utc_date(closed_at))
        )
        .agg(
            *alias_columns(
                cases=F.count("*"),
                confirmed=F.count_if("is_fraud"),
                amount=F.sum("amount"),
            )
        )
    )
    # An open date becomes the oldest in the backlog once all cases opened earlier are closed.
    preceding_window = Window.orderBy("opened").rowsBetween(
        Window.unboundedPreceding, -1
    )
    oldest_open_dates = (
        cohorts.groupBy("opened")
        .agg(
            *alias_columns(
                last_closed=F.max("closed"), stays_open=F.bool_or(F.isnull("closed"))
            )
        )
        .withColumns(
            {
                "cleared": F.max("last_closed").over(preceding_window),
                "never": F.bool_or("stays_open").over(preceding_window),
            }
        )
        .filter("never IS NOT TRUE")
        .selectExpr("greatest(opened, cleared) AS backlog_date", "opened AS oldest")
    )
    backlog_deltas = cohorts.selectExpr(
        "stack(2, opened, cases, 0L, 0L, amount, closed, 0L, cases, confirmed, -amount)"
        " AS (backlog_date, opened_count, closed_count, confirmed_count, change)"
    )
    count_cols = ("opened_count", "closed_count", "confirmed_count")
    daily_deltas = (
        backlog_deltas.dropna(subset="backlog_date")
        .unionByName(oldest_open_dates, allowMissingColumns=True)
        .groupBy("backlog_date")
        .agg(
            *(F.sum(name).alias(name) for name in (*count_cols, "change")),
            F.max("oldest").alias("oldest"),
        )
    )
    running_window = Window.orderBy("backlog_date")
    open_count = F.sum(F.expr("opened_count - closed_count")).over(running_window)
    return daily_deltas.select(
        "backlog_date",
        *count_cols,
        *alias_columns(
            open_count=open_count,
            open_amount=F.sum("change").over(running_window).cast(TOTAL_TYPE),
            oldest_open_days=F.when(
                open_count > 0,
                F.datediff("backlog_date", F.max("oldest").over(running_window)),
            ),
        ),
    )


def with_anomaly_flag(transactions: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add ``is_flagged``, true for transactions that appear in the anomaly log at least once."""
    flagged_ids = broadcast_if_small(
        anomalies.select("tx_id").distinct().withColumn("is_flagged", F.lit(True))
    )
    return transactions.join(flagged_ids, "tx_id", "left").fillna({"is_flagged": False})


def build_case_context(
    anomalies: DataFrame, transactions: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Enrich flagged transactions with the user's recent spend, prior flags and previous payment date at the merchant."""
    visit_keys = ["user_id", "merchant", "tx_date"]
    flagged = build_tx_id_key_set(anomalies).select(transactions)
    cases = checkpoint(
        flagged.select("tx_id", "user_id", "merchant", "amount", "tx_date")
    )
    # Union the cases as marker rows with a null amount, so they are counted without a second join on tx_id.
    markers = cases.select(*visit_keys, F.lit(1).alias("flags"))
    activity = transactions.select(*visit_keys, "amount").unionByName(
        markers, allowMissingColumns=True
    )

    user_window = daily_window("user_id")
    lookback_window = user_window.rangeBetween(-lookback_days, -1)
    user_history = (
        activity.groupBy("user_id", "tx_date")
        .agg(
            *alias_columns(
                payments=F.count("amount"),
                spent=F.sum("amount"),
                largest=F.max("amount"),
                flags=F.sum("flags"),
            )
        )
        .select(
            "user_id",
            "tx_date",
            *alias_columns(
                day_flags="flags",
                prior_count=zero_if_null(F.sum("payments").over(lookback_window)),
                prior_spent=zero_if_null(F.sum("spent").over(lookback_window)).cast(
                    TOTAL_TYPE
                ),
                prior_max=F.max("largest").over(lookback_window),
                earlier_flags=zero_if_null(
                    F.sum("flags").over(
                        user_window.rowsBetween(Window.unboundedPreceding, -1)
                    )
                ),
            ),
        )
        .filter("day_flags > 0")
    )
    merchant_history = (
        KeySet(cases.select("user_id", "merchant"))
        .screen(activity.filter(is_non_empty("merchant")))
        .groupBy(*visit_keys)
        .agg(F.sum("flags").alias("flags"))
        .withColumn(
            "last_merchant_date",
            F.lag("tx_date").over(daily_window("user_id", "merchant")),
        )
        .filter("flags > 0")
    )
    context = join_lookups(
        cases,
        Lookup(user_history, ["user_id", "tx_date"]),
        Lookup(merchant_history, visit_keys),
    )
    return context.drop("day_flags", "flags")
