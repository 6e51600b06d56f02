"""Revenue by category: Gold tables, reports and analytical queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.config import RUN_TIME
from txlake.operators import reports, summaries, validation
from txlake.plans.maintenance import refresh_summary, restate_late_days
from txlake.plans.provisioning import create_sandbox
from txlake.queries import sql
from txlake.queries.daily import RUN_DATE
from txlake.sources import schemas
from txlake.sources.scratch import checkpoint, new_scratch_path
from txlake.sources.snapshot import read_feed, read_table, read_transactions
from txlake.warehouse import exports, specs

# Default timestamp that queries use as the current time.
RUN_INSTANT = datetime.combine(RUN_DATE, RUN_TIME, UTC)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and the total, average and maximum amount per date and category."""
    return summaries.daily_summary(read_transactions(spark, data_dir))


CATEGORY_SUMMARY_SQL = f"SELECT tx_date AS summary_date, category, {sql.MEASURES} FROM {sql.CATEGORISED} GROUP BY ALL"


def category_summary_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time summary per category with the minimum amount, including uncategorised rows."""
    return summaries.build_export_summary(read_transactions(spark, data_dir)).orderBy(
        *summaries.summary_sort_order()
    )


CATEGORY_SUMMARY_MIN_SQL = (
    f"SELECT category, {sql.EXPORT_MEASURES} FROM raw_transactions GROUP BY category"
)


def summary_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary sorted by date and then total amount, both descending."""
    ranked_df = category_summary(spark, data_dir).withColumn(
        "row_no", summaries.row_number_by_total("summary_date")
    )
    return ranked_df.orderBy(F.desc("summary_date"), "row_no")


SUMMARY_ORDERED_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY summary_date ORDER BY total_amount DESC, category)::INTEGER AS row_no
    FROM ({CATEGORY_SUMMARY_SQL})
"""


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily revenue share and average transaction value directly from transactions."""
    kpi_df = reports.kpi_lines(
        summaries.compute_daily_totals(read_transactions(spark, data_dir))
    )
    return kpi_df.select(
        "tx_date",
        "category",
        "total_amount",
        "tx_count",
        "revenue_share",
        "avg_tx_value",
    )


REVENUE_SHARE_SQL = f"""
    SELECT summary_date AS tx_date, category, total_amount, tx_count,
           coalesce({sql.share_of_daily_total("summary_date")}, 0)::DECIMAL(6, 4) AS revenue_share, avg_amount AS avg_tx_value
    FROM ({CATEGORY_SUMMARY_SQL})
"""


def daily_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write a text KPI report for each date and return the report lines with their metrics."""
    totals = summaries.compute_daily_totals(read_transactions(spark, data_dir))
    report_df = checkpoint(reports.kpi_lines(totals).drop("max_amount", "ticket_line"))
    exports.write_reports(report_df, output_root or new_scratch_path(spark, "reports"))
    return report_df


DAILY_REPORT_SQL = f"""
    SELECT tx_date, category,
           row_number() OVER (PARTITION BY tx_date ORDER BY total_amount DESC, category)::INTEGER AS row_no,
           total_amount, tx_count, revenue_share, avg_tx_value,
           printf('  %s%s | %10s PLN | tx: %4d | share: %5s', category, repeat(' ', 15 - length(category)),
                  total_amount::VARCHAR, tx_count, round(revenue_share * 100, 1) || '%') AS line
    FROM ({REVENUE_SHARE_SQL})
"""


def avg_ticket_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by average transaction value within each day."""
    return summaries.rank_by_avg_ticket(
        summaries.compute_daily_totals(read_transactions(spark, data_dir))
    )


AVG_TICKET_RANK_SQL = f"""
    SELECT tx_date, category, tx_count, avg_tx_value,
           dense_rank() OVER (PARTITION BY tx_date ORDER BY avg_tx_value DESC)::INTEGER AS ticket_rank
    FROM ({REVENUE_SHARE_SQL})
"""


def summary_upsert(
    spark: SparkSession, data_dir: str, processed_at: datetime = RUN_INSTANT
) -> DataFrame:
    """Recompute the summary of every stored date, upsert it, and return the summary table."""
    warehouse = create_sandbox(spark, data_dir, specs.TRANSACTIONS, specs.DAILY_SUMMARY)
    refresh_summary(warehouse, processed_at)
    return (
        warehouse.table(specs.DAILY_SUMMARY).read().select(*schemas.DAILY_SUMMARY.names)
    )


SUMMARY_UPSERT_SQL = f"""
    WITH fresh AS (SELECT *, TIMESTAMPTZ '{RUN_INSTANT}' AS processed_at FROM ({CATEGORY_SUMMARY_SQL}))
    {sql.summary_after_upsert("fresh")}
"""


def summary_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export each date's summary to its own directory and read all exports back."""
    root = output_root or new_scratch_path(spark, "exports")
    exports.export_summaries(
        summaries.build_export_summary(read_transactions(spark, data_dir), "tx_date"),
        root,
    )
    return exports.read_summaries(spark, root)


SUMMARY_EXPORT_SQL = f"SELECT tx_date AS summary_date, category, {sql.EXPORT_MEASURES} FROM raw_transactions GROUP BY ALL"


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then restate and return the daily summaries affected by late-arriving rows."""
    warehouse = create_sandbox(spark, data_dir, specs.TRANSACTIONS, specs.DAILY_SUMMARY)
    storable_df = validation.filter_storable_rows(read_feed(spark, data_dir))
    warehouse.table(specs.TRANSACTIONS).insert_absent(storable_df, ["arrival_seq"])
    return restate_late_days(warehouse)


LATE_ARRIVAL_RESTATEMENT_SQL = f"""
    SELECT tx_date AS summary_date, category, count(*) FILTER (is_late) AS late_count,
           (sum(amount) FILTER (is_late))::DECIMAL(22, 2) AS late_amount, {sql.MEASURES}
    FROM (SELECT tx_date, category, amount, tx_date < run_date AS is_late FROM {sql.NEW_ROWS}
          UNION ALL SELECT tx_date, category, amount, false FROM raw_transactions)
    GROUP BY tx_date, category HAVING bool_or(is_late)
"""


def daily_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily revenue share from all stored summaries, newest first."""
    return summaries.compute_revenue_share_history(
        read_table(spark, data_dir, "daily_summary")
    ).orderBy("row_no")


DAILY_REVENUE_SHARE_SQL = f"""
    SELECT summary_date, category, total_amount::DECIMAL(22, 2) AS total_amount,
           {sql.share_of_daily_total("summary_date", 18)} AS share,
           row_number() OVER (ORDER BY summary_date DESC, total_amount DESC, category)::INTEGER AS row_no
    FROM daily_summary
"""


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily category revenue with its 7-day moving average, week-over-week change and month-to-date total."""
    return summaries.category_trend(read_transactions(spark, data_dir))


CATEGORY_TREND_SQL = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min(tx_date), max(tx_date), INTERVAL 1 DAY))::DATE AS tx_date
        FROM raw_transactions),
    days AS (
        SELECT tx_date, category, coalesce({sql.TOTAL}, 0) AS total_amount
        FROM (FROM calendar, (SELECT DISTINCT category FROM {sql.CATEGORISED}))
        LEFT JOIN raw_transactions USING (tx_date, category) GROUP BY ALL),
    lagged AS (
        SELECT *, row_number() OVER days AS day_no, lag(total_amount, 7) OVER days AS week_ago,
               sum(total_amount) OVER (days ROWS 6 PRECEDING) AS week_total
        FROM days WINDOW days AS (PARTITION BY category ORDER BY tx_date))
    SELECT tx_date, category, total_amount,
           CASE WHEN day_no >= 7 THEN {sql.rounded_divide("week_total", "7", 22, 2)} END AS avg_7d,
           {sql.rounded_divide("total_amount - week_ago", "week_ago", 18, 4)} AS week_change,
           (sum(total_amount) OVER (PARTITION BY category, date_trunc('month', tx_date)
                              ORDER BY tx_date))::DECIMAL(22, 2)
               AS month_to_date
    FROM lagged
"""


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly and all-time aggregates per category, with subtotals."""
    return summaries.period_rollup(read_transactions(spark, data_dir))


PERIOD_ROLLUP_SQL = f"""
    SELECT grain, period_start, grouping(category) = 1 AS is_subtotal, category, {sql.MEASURES},
           count(DISTINCT user_id) AS user_count
    FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain,
                 unnest([date_trunc('week', tx_date)::DATE, date_trunc('month', tx_date)::DATE, NULL]) AS period_start
          FROM raw_transactions)
    GROUP BY grain, period_start, ROLLUP (category)
"""


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each daily category total by currency to show the foreign currency share."""
    return summaries.compute_currency_mix(read_transactions(spark, data_dir))


CURRENCY_MIX_SQL = f"""
    SELECT *, {sql.share_of_daily_total("tx_date, category")} AS amount_share
    FROM (SELECT tx_date, category,
                 translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency,
                 count(*) AS tx_count, {sql.TOTAL} AS total_amount
          FROM raw_transactions GROUP BY 1, 2, 3)
"""
