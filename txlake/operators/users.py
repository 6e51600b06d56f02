"""Per-user spend aggregations.

The data can be heavily skewed towards one account, so windows partitioned by user only run on
rows pre-aggregated to one per day or week.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlake.config import TOP_RANKS, Z_THRESHOLD
from txlake.functions.columns import alias_columns
from txlake.functions.dates import daily_window, week_start
from txlake.functions.moments import AMOUNT_MOMENTS, Moments
from txlake.functions.money import TOTAL_TYPE, ratio
from txlake.functions.text import is_non_empty
from txlake.operators.joins import Lookup
from txlake.operators.ordering import (
    compute_exact_median,
    with_running_totals,
    filter_top_ranks,
)
from txlake.operators.summaries import filter_categorised
from txlake.session import run_in_parallel
from txlake.sources.scratch import materialize

# Minimum number of baseline transactions required for outlier detection.
MIN_BASELINE_SIZE = 9


def user_spend(transactions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``total_spent`` and ``tx_count``, grouped by ``keys`` and user."""
    return transactions.groupBy(*keys, "user_id").agg(
        *alias_columns(total_spent=F.sum("amount"), tx_count=F.count("*"))
    )


def top_spenders(
    transactions: DataFrame, keys: Sequence[str] = (), ranks: int = TOP_RANKS
) -> DataFrame:
    """Return the users with the ``ranks`` highest distinct totals. Ties can yield more than ``ranks`` users."""
    return filter_top_ranks(
        user_spend(transactions, keys).drop("tx_count"), keys, "total_spent", ranks
    )


def build_spend_profiles(transactions: DataFrame) -> DataFrame:
    """Build one row per user with total spend, global rank, activity, median amount and top category."""
    daily_spend = user_spend(transactions, ["tx_date"])
    activity = daily_spend.groupBy("user_id").agg(
        *alias_columns(
            tx_count=F.sum("tx_count"),
            total_spent=F.sum("total_spent").cast(TOTAL_TYPE),
            first_date=F.min("tx_date"),
            last_date=F.max("tx_date"),
            active_days=F.count("*"),
        )
    )
    ranked_users, medians = run_in_parallel(
        transactions.sparkSession,
        lambda: _with_spend_rank(materialize(activity)),
        lambda: compute_exact_median(
            materialize(transactions.groupBy("user_id", "amount").count()),
            ["user_id"],
            "amount",
        ),
    )
    merchant_transactions = transactions.filter(is_non_empty("merchant"))
    merchant_counts = merchant_transactions.groupBy("user_id").agg(
        F.count_distinct("merchant").alias("shops")
    )
    top_categories = (
        user_spend(filter_categorised(transactions), ["category"])
        .groupBy("user_id")
        .agg(F.expr("min(struct(-total_spent, category)).category AS top_category"))
    )
    return (
        ranked_users.join(medians, "user_id")
        .join(merchant_counts, "user_id", "left")
        .join(top_categories, "user_id", "left")
        .selectExpr(
            "user_id",
            "tx_count",
            "total_spent",
            "spend_rank",
            "first_date",
            "last_date",
            "active_days",
            "coalesce(shops, 0) AS merchant_count",
            "lower AS median_amount",
            "top_category",
        )
    )


def compute_rolling_spend(transactions: DataFrame) -> DataFrame:
    """Compute daily, trailing 7- and 30-calendar-day, and cumulative spend per user and active day."""
    user_window = daily_window("user_id")
    window_7d = user_window.rangeBetween(-6, 0)
    window_30d = user_window.rangeBetween(-29, 0)
    return user_spend(transactions, ["tx_date"]).select(
        "user_id",
        "tx_date",
        *alias_columns(
            day_spent="total_spent",
            spent_7d=F.sum("total_spent").over(window_7d).cast(TOTAL_TYPE),
            spent_30d=F.sum("total_spent").over(window_30d).cast(TOTAL_TYPE),
            tx_count_30d=F.sum("tx_count").over(window_30d),
            spent_to_date=F.sum("total_spent").over(user_window).cast(TOTAL_TYPE),
            days_since_previous=F.datediff(
                "tx_date", F.lag("tx_date").over(user_window)
            ),
        ),
    )


def spend_concentration(transactions: DataFrame) -> DataFrame:
    """Compute revenue per spend percentile band: the top 1% of users, the next 1%, and so on.

    Users with equal totals occupy a contiguous range of positions, which is split across the bands
    it overlaps. This avoids a global row number over users, and the final window spans at most 100 rows.
    """
    spend_histogram = user_spend(transactions).groupBy("total_spent").count()
    position_ranges = with_running_totals(
        spend_histogram, [], -F.col("total_spent"), ["count"]
    ).selectExpr(
        "total_spent AS spent",
        "running_count - count AS start",
        "running_count AS stop",
        "overall_count AS n",
    )
    bands = (
        position_ranges.withColumn(
            "band",
            F.expr("explode(sequence(100 * start div n, 100 * (stop - 1) div n))"),
        )
        .withColumn(
            "users",
            F.expr(
                "least(stop, ((band + 1) * n + 99) div 100) - greatest(start, (band * n + 99) div 100)"
            ),
        )
        .filter("users > 0")
        .groupBy(F.expr("int(band + 1) AS percent_band"))
        .agg(
            *alias_columns(
                user_count=F.sum("users"),
                total_spent=F.expr("sum(users * spent)").cast(TOTAL_TYPE),
                min_spent=F.min("spent"),
            )
        )
    )
    cumulative_window = Window.orderBy("percent_band")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    revenue = F.sum("total_spent")
    return bands.withColumn(
        "cumulative_share",
        ratio(revenue.over(cumulative_window), revenue.over(global_window)),
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first transaction."""
    weekly_spend = user_spend(
        transactions.withColumn("week", week_start("tx_date")), ["week"]
    )
    cohorts = (
        weekly_spend.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week", F.expr("int(datediff(week, cohort_week) div 7) AS week_no")
        )
        .agg(
            *alias_columns(
                active_users=F.count("*"),
                total_spent=F.sum("total_spent").cast(TOTAL_TYPE),
            )
        )
    )
    # Every member is active in week 0, so that week's count is the size of the cohort.
    cohort_size = F.first("active_users").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    return cohorts.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_size"),
        "active_users",
        "total_spent",
    ).withColumn("retention_rate", ratio("active_users", "cohort_size"))


def find_user_outliers(
    transactions: DataFrame, lookback_days: int = 28, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return transactions whose z-score against the user's preceding ``lookback_days`` exceeds ``threshold``."""
    baseline = Moments.prefixed("baseline")
    keys = ["user_id", "tx_date"]
    lookback_window = daily_window("user_id").rangeBetween(-lookback_days, -1)
    # Only the days whose maximum amount is an outlier are joined back to the transactions.
    outlier_days = (
        transactions.groupBy(*keys)
        .agg(*AMOUNT_MOMENTS.of("amount"), F.max("amount").alias("max_amount"))
        .withColumns(
            {
                baseline_col: F.sum(daily_col).over(lookback_window)
                for baseline_col, daily_col in zip(
                    baseline.names, AMOUNT_MOMENTS.names, strict=True
                )
            }
        )
        .filter(
            (F.col(baseline.count) >= MIN_BASELINE_SIZE)
            & baseline.exceeds("max_amount", threshold)
        )
        .select(*keys, *baseline.names)
    )
    return (
        Lookup(outlier_days, keys)
        .attach(transactions)
        .filter(baseline.exceeds("amount", threshold))
        .select(
            "tx_id",
            *keys,
            "amount",
            baseline.count,
            *alias_columns(
                baseline_avg=baseline.mean(),
                baseline_std=baseline.deviation(),
                z_score=baseline.z_score("amount"),
            ),
        )
    )


def _with_spend_rank(users: DataFrame) -> DataFrame:
    """Add each user's global dense rank by spend, computed as a running count of distinct totals."""
    distinct_totals = (
        users.select("total_spent").distinct().withColumn("totals", F.lit(1))
    )
    running_counts = with_running_totals(
        distinct_totals, [], -F.col("total_spent"), ["totals"]
    )
    rank_lookup = Lookup(
        running_counts.selectExpr("total_spent", "running_totals AS spend_rank"),
        ["total_spent"],
    )
    return rank_lookup.attach(users, spread_by="user_id")
