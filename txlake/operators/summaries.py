"""Revenue aggregations by category and period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from txlake.functions.columns import alias_columns, zero_if_null
from txlake.functions.dates import daily_window, month_start, week_start
from txlake.functions.money import RATE_TYPE, SHARE_TYPE, TOTAL_TYPE, mean_amount, ratio
from txlake.functions.text import ascii_upper


def amount_aggs() -> list[Column]:
    """Return the sum, count and max aggregate expressions used to build a summary."""
    return alias_columns(
        total_amount=F.sum("amount"), tx_count=F.count("*"), max_amount=F.max("amount")
    )


def amount_merge_aggs() -> list[Column]:
    """Return the expressions that merge partial aggregates produced by ``amount_aggs``."""
    return alias_columns(
        total_amount=F.sum("total_amount").cast(TOTAL_TYPE),
        tx_count=F.sum("tx_count"),
        max_amount=F.max("max_amount"),
    )


def summary_measures() -> list[Column | str]:
    """Return the four published measures, deriving the average from the total and count."""
    return [
        "total_amount",
        "tx_count",
        mean_amount("total_amount", "tx_count").alias("avg_amount"),
        "max_amount",
    ]


def filter_categorised(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null category, which the published summaries exclude."""
    return transactions.filter(F.col("category").isNotNull())


def to_summary_rows(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert totals per ``tx_date`` and category to summary table rows."""
    return totals.select(
        F.col("tx_date").alias("summary_date"),
        "category",
        *summary_measures(),
        *extra_columns
    )


def compute_daily_totals(transactions: DataFrame) -> DataFrame:
    """Compute the total, count and maximum per date and category, ignoring currency and including outliers."""
    return (
        filter_categorised(transactions)
        .groupBy("tx_date", "category")
        .agg(*amount_aggs())
    )


def daily_summary(transactions: DataFrame) -> DataFrame:
    """Build the published summary per date and category."""
    return to_summary_rows(compute_daily_totals(transactions))


def build_export_summary(transactions: DataFrame, *keys: str) -> DataFrame:
    """Build the export summary, which keeps null categories, leaves the mean unrounded and adds the minimum."""
    return transactions.groupBy(*keys, "category").agg(
        *alias_columns(
            total_amount=F.sum("amount"),
            tx_count=F.count("*"),
            avg_amount=F.expr("double(sum(amount) / count(*))"),
            max_amount=F.max("amount"),
            min_amount=F.min("amount"),
        )
    )


def share_of_total(*keys: str, result: DecimalType = SHARE_TYPE) -> Column:
    """Return each summary row's share of ``total_amount``, partitioned by ``keys``."""
    return ratio(
        "total_amount", F.sum("total_amount").over(Window.partitionBy(*keys)), result
    )


def summary_sort_order() -> list[Column]:
    """Return the summary sort order: total descending, with category as the tiebreaker."""
    return [F.desc("total_amount"), F.asc_nulls_last("category")]


def row_number_by_total(*keys: str) -> Column:
    """Return the 1-based row number in summary sort order, partitioned by ``keys``."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*summary_sort_order()))


def compute_revenue_share_history(summary: DataFrame) -> DataFrame:
    """Compute each category's share of daily revenue, numbering rows by date and total, both descending.

    Rows are numbered within their date and offset by the number of newer rows, so only one row
    per calendar date is sorted globally and broadcast.
    """
    newer_dates_window = Window.orderBy(F.desc("summary_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    date_counts = summary.groupBy("summary_date").count()
    offsets = date_counts.select(
        "summary_date",
        zero_if_null(F.sum("count").over(newer_dates_window)).alias("newer_rows"),
    )
    return summary.join(F.broadcast(offsets), "summary_date").select(
        "summary_date",
        "category",
        "total_amount",
        share_of_total("summary_date", result=RATE_TYPE).alias("share"),
        (F.col("newer_rows") + row_number_by_total("summary_date"))
        .cast("int")
        .alias("row_no"),
    )


def rank_by_avg_ticket(totals: DataFrame) -> DataFrame:
    """Dense-rank each day's categories by average transaction value, rounded to the cent."""
    rank_window = Window.partitionBy("tx_date").orderBy(F.desc("avg_tx_value"))
    avg_tx_value = mean_amount("total_amount", "tx_count").alias("avg_tx_value")
    averages = totals.select("tx_date", "category", "tx_count", avg_tx_value)
    return averages.withColumn("ticket_rank", F.dense_rank().over(rank_window))


def compute_currency_mix(transactions: DataFrame) -> DataFrame:
    """Break down each daily category total by trimmed, uppercased currency. Amounts are not converted."""
    return (
        transactions.groupBy(
            "tx_date", "category", ascii_upper(F.trim("currency")).alias("currency")
        )
        .agg(*alias_columns(tx_count=F.count("*"), total_amount=F.sum("amount")))
        .withColumn("amount_share", share_of_total("tx_date", "category"))
    )


def category_trend(transactions: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per category with its 7-day mean, week-over-week change and month-to-date total."""
    date_range = transactions.select(
        F.struct(*alias_columns(first=F.min("tx_date"), last=F.max("tx_date")))
    ).scalar()
    category_window = daily_window("category")
    # Fill date gaps by exploding each row up to the next date with revenue; the added dates get a zero total.
    gap_filled = (
        compute_daily_totals(transactions)
        .withColumns(
            {
                "span": date_range,
                "previous": F.lag("tx_date").over(category_window),
                "next": F.lead("tx_date").over(category_window),
            }
        )
        .withColumn(
            "day",
            F.expr(
                "explode(sequence(if(previous IS NULL, span.first, tx_date), coalesce(next - 1, span.last)))"
            ),
        )
        .selectExpr(
            "day AS tx_date",
            "category",
            "if(day = tx_date, total_amount, 0) AS total_amount",
        )
    )
    window_7d = category_window.rangeBetween(-6, 0)
    total_7d_ago = F.lag("total_amount", 7).over(category_window)
    return gap_filled.withColumns(
        {
            "avg_7d": F.when(
                F.count("*").over(window_7d) == 7,
                ratio(F.sum("total_amount").over(window_7d), F.lit(7), TOTAL_TYPE),
            ),
            "week_change": ratio(
                F.col("total_amount") - total_7d_ago, total_7d_ago, RATE_TYPE
            ),
            "month_to_date": F.sum("total_amount")
            .over(daily_window("category", month_start("tx_date")))
            .cast(TOTAL_TYPE),
        }
    )


def period_rollup(transactions: DataFrame) -> DataFrame:
    """Compute weekly, monthly and all-time measures per category, with subtotals and exact distinct user counts."""
    partial_totals = transactions.groupBy(
        "user_id",
        "category",
        *alias_columns(week=week_start("tx_date"), month=month_start("tx_date"))
    ).agg(*amount_aggs())
    rollup_keys = ["grain", "period_start", "is_subtotal", "category"]
    # Pre-aggregation leaves a few rows per user and week regardless of transaction volume. After repartitioning
    # by user, the six-fold expansion to grains and subtotals and the per-user aggregation need no further shuffle.
    user_totals = (
        partial_totals.repartition("user_id")
        .selectExpr(
            "*",
            "stack(3, 'week', week, 'month', month, 'all', NULL) AS (grain, period_start)",
        )
        .withColumn("is_subtotal", F.explode(F.lit([False, True])))
        .withColumn("category", F.expr("if(is_subtotal, NULL, category)"))
        .groupBy("user_id", *rollup_keys)
        .agg(*amount_merge_aggs())
    )
    totals = user_totals.groupBy(*rollup_keys).agg(
        *amount_merge_aggs(), F.count("*").alias("user_count")
    )
    return totals.select(*rollup_keys, *summary_measures(), "user_count")
