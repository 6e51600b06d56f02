"""Approximate aggregates and sampling, using summaries whose size is independent of the row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlake.functions.columns import alias_columns, zero_if_null
from txlake.functions.dates import daily_window, week_start
from txlake.functions.money import AMOUNT_TYPE
from txlake.functions.text import is_non_empty
from txlake.operators.joins import Lookup
from txlake.operators.summaries import filter_categorised
from txlake.sources.scratch import checkpoint_with_metrics

# 2^14 registers take about 16 KB and have a standard error of 0.8%.
USER_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# Tracking this many merchants bounds each count's error at 0.1% of the week's payments.
TRACKED_MERCHANTS = 3_000
_MERGE_BUCKETS = 256

# Oversampling factor for the audit sample: the expected number of candidates per sampled row in a stratum.
_CANDIDATE_MARGIN = 5


def build_user_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of paying users per date and category."""
    return (
        filter_categorised(transactions)
        .groupBy("tx_date", "category")
        .agg(
            *alias_columns(
                tx_count=F.count("*"),
                users=F.hll_sketch_agg("user_id", USER_SKETCH_BITS),
            )
        )
    )


def estimate_active_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users over trailing windows, using only the daily sketches."""
    window = daily_window("category")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("users").over(window.rangeBetween(1 - days, 0))
        ).alias(f"users_{days}d")
        for days in window_days
    ]
    return sketches.select("tx_date", "category", "tx_count", *estimates)


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per date and category. Each estimate is an observed amount."""
    cents = (F.col("amount") * 100).cast("long")
    estimates = F.percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    groups = transactions.groupBy("tx_date", "category").agg(
        *alias_columns(tx_count=F.count("*"), cents=estimates)
    )
    quantiles = [
        F.expr(f"cents[{i}] * 0.01").cast(AMOUNT_TYPE).alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return groups.select("tx_date", "category", "tx_count", *quantiles)


def find_frequent_merchants(
    transactions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return merchants with at least ``min_share`` of a week's payments. May include some just below it.

    Each task builds a frequent-items sketch per week. The sketches are merged in two stages, so
    no single task has to merge all of a week's sketches.
    """
    cutoff = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    sketches = (
        transactions.filter(is_non_empty("merchant"))
        .select(
            "merchant",
            *alias_columns(
                week_start=week_start("tx_date"),
                lane=F.spark_partition_id() % _MERGE_BUCKETS,
            ),
        )
        .groupBy("week_start", "lane")
        .agg(
            *alias_columns(
                payments=F.count("*"),
                sketch=F.expr(
                    f"approx_top_k_accumulate(merchant, {TRACKED_MERCHANTS})"
                ),
            )
        )
    )
    merge_expr = f"approx_top_k_combine(sketch, {TRACKED_MERCHANTS})"
    return (
        sketches.groupBy("week_start")
        .agg(
            *alias_columns(
                week_count=F.sum("payments"),
                top=F.expr(f"approx_top_k_estimate({merge_expr}, {top_k})"),
            )
        )
        .select(
            "week_start", "week_count", F.inline("top").alias("merchant", "est_count")
        )
        .filter(F.col("est_count") >= cutoff * F.col("week_count"))
        .select("week_start", "merchant", "week_count", "est_count")
    )


def draw_stratified_sample(transactions: DataFrame, size: int = 25) -> DataFrame:
    """Sample the ``size`` rows with the lowest SHA-256 of ``tx_id`` per date and category, with sampling weights.

    Digests are uniformly distributed, so a cutoff can be estimated from the stratum size and only
    rows below it are sorted. If any stratum is undersampled, sampling is repeated on all rows.
    """
    keys = ["tx_date", "category"]
    strata = Lookup(
        transactions.groupBy(*keys).agg(F.count("*").alias("stratum_count")), keys
    )
    hashed = strata.attach(transactions).withColumn("digest", F.sha2("tx_id", 256))
    sample_size = F.least("stratum_count", F.lit(size))

    def draw_sample(df: DataFrame) -> DataFrame:
        # Spark applies the per-stratum limit in each task before the shuffle.
        ranked = df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy("digest"))
        )
        weight = (F.col("stratum_count") / sample_size).alias("weight")
        sampled = ranked.filter(F.col("place") <= size)
        return sampled.select(
            "tx_id", *keys, "user_id", "amount", "stratum_count", weight
        )

    expected_rank = F.expr(
        "stratum_count * double(bigint(conv(left(digest, 12), 16, 10))) / pow(16, 12)"
    )
    candidates = hashed.filter(expected_rank < _CANDIDATE_MARGIN * size)
    sample, (row_count,) = checkpoint_with_metrics(
        draw_sample(candidates), F.count("*")
    )
    return (
        sample
        if row_count == strata.table.agg(zero_if_null(F.sum(sample_size))).first()[0]
        else draw_sample(hashed)
    )
