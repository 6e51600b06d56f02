"""Z-score outlier detection: flag amounts that are too far above their group's mean.

A window partitioned by category would put a third of all rows in one task. To avoid that skew,
group statistics are aggregated first and joined back, so the transactions are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.config import ALERT_THRESHOLD, DEFAULT_POLICY, Z_THRESHOLD, Policy
from txlake.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    zero_if_null,
)
from txlake.functions.dates import at_time, utc_date
from txlake.functions.moments import AMOUNT_MOMENTS, Moments
from txlake.functions.money import TOTAL_TYPE, mean_amount, ratio
from txlake.operators.joins import Lookup, build_tx_id_key_set
from txlake.operators.summaries import filter_categorised
from txlake.sources.scratch import checkpoint

DATE_CATEGORY_KEYS = ("tx_date", "category")
BACKTEST_THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 4.0, 5.0)

# Template for the anomaly log's reason. Arguments: category, z-score, amount, currency, mean, currency.
REASON_FORMAT = "[%s] z-score=%s | %s %s vs category avg %s %s"


def compute_group_statistics(
    transactions: DataFrame, keys: Sequence[str] = DATE_CATEGORY_KEYS
) -> DataFrame:
    """Compute totals, the unrounded mean ``cat_avg`` and the sample standard deviation ``cat_std`` per group."""
    return (
        transactions.groupBy(*keys)
        .agg(*AMOUNT_MOMENTS.of("amount"), F.max("amount").alias("max_amount"))
        .withColumns(
            {"cat_avg": AMOUNT_MOMENTS.mean(), "cat_std": AMOUNT_MOMENTS.deviation()}
        )
    )


def compute_baselines(
    transactions: DataFrame, keys: Sequence[str], threshold: float = Z_THRESHOLD
) -> Lookup:
    """Build a lookup of group statistics and ``amount_limit``, the largest amount that is not an outlier."""
    statistics = compute_group_statistics(transactions, keys).withColumn(
        "amount_limit", AMOUNT_MOMENTS.limit(threshold)
    )
    return Lookup(statistics, keys)


def compute_daily_baselines(
    transactions: DataFrame, threshold: float = Z_THRESHOLD
) -> Lookup:
    """Compute baselines per date and category, excluding uncategorised rows."""
    return compute_baselines(
        filter_categorised(transactions), DATE_CATEGORY_KEYS, threshold
    )


def is_outlier(limit_col: str = "amount_limit") -> Column:
    """Check whether ``amount`` exceeds ``limit_col``. The result is never null."""
    return F.expr(f"(amount > {limit_col}) IS TRUE")


def find_outliers(transactions: DataFrame, baseline: Lookup) -> DataFrame:
    """Return the outliers with their group statistics and unrounded ``z_score``."""
    return (
        baseline.attach(transactions)
        .filter(is_outlier())
        .withColumn("z_score", AMOUNT_MOMENTS.z_score("amount"))
    )


def find_daily_outliers(
    transactions: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return the outliers within each date and category."""
    return find_outliers(transactions, compute_daily_baselines(transactions, threshold))


def format_outliers(outliers: DataFrame, *extra_columns: str) -> DataFrame:
    """Format outliers for display, rounding the mean and z-score to two decimal places."""
    display_columns = alias_columns(
        category_avg=mean_amount("total_amount", "tx_count"),
        z_score=F.round("z_score", 2),
    )
    return outliers.select(
        "tx_id", "user_id", "amount", "category", *extra_columns, *display_columns
    )


def to_anomaly_records(
    outliers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Convert outliers to anomaly log records, with ``detected_at`` set to the policy's run time on ``tx_date``."""
    reason = F.format_string(
        REASON_FORMAT,
        "category",
        F.col("z_score").cast(TOTAL_TYPE).cast("string"),
        F.col("amount").cast("string"),
        F.lit(policy.currency),
        mean_amount("total_amount", "tx_count").cast("string"),
        F.lit(policy.currency),
    )
    detection_columns = alias_columns(
        reason=reason, detected_at=at_time("tx_date", policy.run_time)
    )
    return outliers.select(
        "tx_id", "user_id", "amount", *detection_columns, "tx_date", "category"
    )


def alert_level(
    anomaly_count: ColumnOrName, threshold: int = ALERT_THRESHOLD
) -> Column:
    """Return ``ALERT`` if the anomaly count is strictly above the threshold, otherwise ``OK``."""
    return F.when(as_column(anomaly_count) > threshold, "ALERT").otherwise("OK")


def compute_alert_status(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the outlier count and alert status per date."""
    return (
        compute_daily_baselines(transactions, policy.z_threshold)
        .attach(transactions, "left")
        .groupBy("tx_date")
        .agg(F.count_if(is_outlier()).alias("anomaly_count"))
        .withColumns(
            {
                "threshold": F.lit(policy.alert_threshold),
                "status": alert_level("anomaly_count", policy.alert_threshold),
            }
        )
    )


def compute_revenue_impact(
    transactions: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Compute the outliers' share of revenue and the average amount excluding them, per date and category."""
    totals = (
        compute_daily_baselines(transactions, threshold)
        .attach(transactions)
        .groupBy(*DATE_CATEGORY_KEYS)
        .agg(
            *alias_columns(
                tx_count=F.count("*"),
                total_amount=F.sum("amount"),
                flagged_count=F.count_if(is_outlier()),
                flagged_amount=zero_if_null(
                    F.sum(F.when(is_outlier(), F.col("amount")))
                ),
            )
        )
    )
    return totals.select(
        *DATE_CATEGORY_KEYS,
        "tx_count",
        "total_amount",
        mean_amount("total_amount", "tx_count").alias("avg_amount"),
        "flagged_count",
        "flagged_amount",
        ratio("flagged_amount", "total_amount").alias("flagged_share"),
        mean_amount(
            F.expr("total_amount - flagged_amount"), F.expr("tx_count - flagged_count")
        ).alias("regular_avg"),
    )


def find_late_arrival_flag_changes(
    transactions: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return the rows whose outlier flag changes when their date is rescored with late-arriving data."""
    categorised = filter_categorised(transactions).withColumn(
        "on_time", utc_date("ingested_at") <= F.col("tx_date")
    )
    on_time = F.col("on_time")
    on_time_moments = Moments.prefixed("early")
    baselines = (
        categorised.groupBy(*DATE_CATEGORY_KEYS)
        .agg(
            *AMOUNT_MOMENTS.of("amount"),
            *on_time_moments.of("if(on_time, amount, NULL)"),
        )
        .withColumns(
            {
                "amount_limit": AMOUNT_MOMENTS.limit(threshold),
                "early_limit": on_time_moments.limit(threshold),
            }
        )
    )
    flagged_before = on_time & is_outlier("early_limit")
    changed = (
        Lookup(baselines, DATE_CATEGORY_KEYS)
        .attach(categorised)
        .filter(flagged_before != is_outlier())
    )
    return changed.select(
        "tx_id",
        *DATE_CATEGORY_KEYS,
        "amount",
        *alias_columns(
            z_before=F.when(on_time, on_time_moments.z_score("amount")),
            z_after=AMOUNT_MOMENTS.z_score("amount"),
            flag_change=F.when(flagged_before, "cleared")
            .when(on_time, "newly_flagged")
            .otherwise("late_flagged"),
        ),
    )


def threshold_sweep(
    transactions: DataFrame,
    labels: DataFrame,
    thresholds: Sequence[float] = BACKTEST_THRESHOLDS,
    alert_threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Backtest several thresholds in one pass against ``labels``, which has one ``is_fraud`` value per ``tx_id``."""
    limits = [
        F.struct(
            *alias_columns(
                z_threshold=F.expr(f"{z}BD"), amount_limit=AMOUNT_MOMENTS.limit(z)
            )
        )
        for z in thresholds
    ]
    group_limits = compute_group_statistics(filter_categorised(transactions)).select(
        *DATE_CATEGORY_KEYS, F.array(*limits).alias("limits")
    )
    baseline = Lookup(group_limits, DATE_CATEGORY_KEYS)
    min_threshold_index = thresholds.index(min(thresholds))

    def explode_flags(df: DataFrame) -> DataFrame:
        """Return each row once for every threshold that flags it."""
        candidates = baseline.attach(df).filter(
            is_outlier(f"limits[{min_threshold_index}].amount_limit")
        )
        return candidates.select("*", F.inline("limits")).filter(is_outlier())

    labels = checkpoint(labels)
    scoring_input = transactions.select("tx_id", "amount", *DATE_CATEGORY_KEYS)
    labelled = checkpoint(
        build_tx_id_key_set(labels).screen(scoring_input).join(labels, "tx_id")
    )
    fraud_count = labelled.select(F.count_if("is_fraud")).scalar()
    flag_counts = (
        explode_flags(transactions)
        .groupBy("z_threshold", "tx_date")
        .count()
        .groupBy("z_threshold")
        .agg(
            *alias_columns(
                flagged_count=F.sum("count"),
                alert_days=F.count_if(F.col("count") > alert_threshold),
            )
        )
    )
    label_aggs = alias_columns(
        reviewed_count=F.count("*"), confirmed_count=F.count_if("is_fraud")
    )
    all_thresholds = F.explode(F.array(*(F.expr(f"{z}BD") for z in thresholds))).alias(
        "z_threshold"
    )
    return (
        transactions.sparkSession.range(1)
        .select(all_thresholds)
        .join(flag_counts, "z_threshold", "left")
        .join(
            explode_flags(labelled).groupBy("z_threshold").agg(*label_aggs),
            "z_threshold",
            "left",
        )
        .fillna(0)
        .withColumn("hit_rate", ratio("confirmed_count", "reviewed_count"))
        .withColumn("catch_rate", ratio("confirmed_count", fraud_count))
    )
