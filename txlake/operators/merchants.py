"""Merchant analytics and user-merchant payment patterns. Rows without a merchant are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.config import TOP_RANKS, Z_THRESHOLD
from txlake.functions.columns import alias_columns, zero_if_null
from txlake.functions.dates import daily_window, month_start
from txlake.functions.moments import Moments
from txlake.functions.money import ratio
from txlake.functions.text import is_non_empty
from txlake.operators.joins import Lookup
from txlake.operators.ordering import filter_top_ranks
from txlake.operators.summaries import filter_categorised
from txlake.sources.scratch import checkpoint

PAYMENT_MATCH_KEYS = ("user_id", "merchant", "amount", "currency")


def rank_top_merchants(transactions: DataFrame, ranks: int = TOP_RANKS) -> DataFrame:
    """Return the top merchants by total amount per month and category, with user count and category share."""
    keys = ["month_start", "category"]
    merchant_txs = (
        filter_categorised(transactions)
        .filter(is_non_empty("merchant"))
        .withColumn("month_start", month_start("tx_date"))
    )
    merchant_totals = merchant_txs.groupBy(*keys, "merchant").agg(
        *alias_columns(
            total_amount=F.sum("amount"),
            tx_count=F.count("*"),
            user_count=F.count_distinct("user_id"),
        )
    )
    # Aggregate category totals separately, since a window would buffer all of a category's merchants.
    category_totals = merchant_txs.groupBy(*keys).agg(
        F.sum("amount").alias("category_total")
    )
    top_merchants = filter_top_ranks(merchant_totals, keys, "total_amount", ranks).join(
        category_totals, keys
    )
    return top_merchants.select(
        *merchant_totals.columns,
        ratio("total_amount", "category_total").alias("category_share"),
        "rank",
    )


def find_volume_spikes(
    transactions: DataFrame,
    baseline_days: int = 14,
    min_count: int = 5,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Return the days on which a merchant's transaction count spikes above its trailing calendar-day baseline.

    Days without transactions count as zero. They do not affect the sums, so no date spine is needed.
    """
    baseline = Moments.prefixed("baseline")
    baseline_window = daily_window("merchant").rangeBetween(-baseline_days, -1)
    tx_count = F.col("tx_count").cast("decimal(14, 0)")
    first_eligible_date = transactions.select(
        F.date_add(F.min("tx_date"), baseline_days)
    ).scalar()
    above_flat_baseline = (baseline.deviation() == 0) & (
        F.col("tx_count") > baseline.mean()
    )
    return (
        transactions.filter(is_non_empty("merchant"))
        .groupBy("merchant", "tx_date")
        .agg(F.count("*").alias("tx_count"))
        .withColumns(
            {
                baseline.count: F.lit(baseline_days),
                baseline.total: zero_if_null(F.sum(tx_count).over(baseline_window)),
                baseline.squares: zero_if_null(
                    F.sum(tx_count * tx_count).over(baseline_window)
                ),
            }
        )
        .filter(
            (F.col("tx_count") >= min_count) & (F.col("tx_date") >= first_eligible_date)
        )
        .filter(baseline.exceeds("tx_count", threshold) | above_flat_baseline)
        .withColumns(
            {"baseline_avg": baseline.mean(), "z_score": baseline.z_score("tx_count")}
        )
        .drop(*baseline.names)
    )


def find_recurring_payments(
    transactions: DataFrame, min_dates: int = 3, min_period_days: int = 7
) -> DataFrame:
    """Detect subscriptions: identical payments whose date intervals are all multiples of the shortest one."""
    # collect_set is bounded by the number of calendar dates, regardless of the number of payments.
    payment_series = (
        transactions.filter(is_non_empty("merchant"))
        .groupBy(*PAYMENT_MATCH_KEYS)
        .agg(F.sort_array(F.collect_set("tx_date")).alias("dates"))
        .filter(F.size("dates") >= min_dates)
    )
    return (
        payment_series.selectExpr(
            "*",
            "transform(slice(dates, 2, size(dates)), (day, i) -> datediff(day, dates[i])) AS gaps",
        )
        .withColumn("period_days", F.array_min("gaps"))
        .filter(
            (F.col("period_days") >= min_period_days)
            & F.expr("forall(gaps, gap -> gap % period_days = 0)")
        )
        .selectExpr(
            *PAYMENT_MATCH_KEYS,
            "period_days",
            "bigint(size(dates)) AS date_count",
            "array_min(dates) AS first_date",
            "array_max(dates) AS last_date",
            "array_max(dates) + period_days AS next_due",
        )
    )


def find_duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Return same-day duplicate payments, each referencing the earliest ingested one as ``original_tx_id``.

    Duplicates are rare, so candidates are found by counting 8-byte fingerprints, and only those
    are compared on the full key.
    """
    keys = [*PAYMENT_MATCH_KEYS, "tx_date"]
    charges = transactions.filter(is_non_empty("merchant")).select(
        "tx_id", "ingested_at", *keys
    )
    charges = charges.withColumn("fingerprint", F.xxhash64(*keys))
    duplicate_fingerprints = Lookup(
        charges.groupBy("fingerprint").count().filter("count > 1"), ["fingerprint"]
    )
    candidates = checkpoint(
        duplicate_fingerprints.attach(charges).drop("fingerprint", "count")
    )
    charge_groups = candidates.groupBy(*keys).agg(
        F.expr("min(struct(ingested_at, tx_id)).tx_id AS original_tx_id"),
        F.count("*").alias("charge_count"),
    )
    return (
        Lookup(charge_groups, keys)
        .attach(candidates)
        .filter("tx_id <> original_tx_id")
        .select(
            "tx_id",
            "original_tx_id",
            "user_id",
            "merchant",
            "amount",
            "tx_date",
            "charge_count",
        )
    )
