"""User and merchant analytics queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txlake.operators import merchants, names, statements, users
from txlake.queries import sql
from txlake.sources.snapshot import read_transactions

STATEMENT_FIRST = date(2024, 1, 15)
STATEMENT_LAST = date(2024, 2, 14)


def user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total spend and payment count per user."""
    return users.user_spend(read_transactions(spark, data_dir))


USER_SPEND_SQL = f"""
    SELECT user_id, {sql.TOTAL} AS total_spent, count(*) AS tx_count FROM raw_transactions GROUP BY user_id
"""


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with the ten highest spend totals per day, including ties."""
    return users.top_spenders(read_transactions(spark, data_dir), ["tx_date"])


TOP_SPENDERS_SQL = f"""
    SELECT tx_date, user_id, {sql.TOTAL} AS total_spent,
           dense_rank() OVER (PARTITION BY tx_date ORDER BY sum(amount) DESC)::INTEGER AS rank
    FROM raw_transactions GROUP BY tx_date, user_id QUALIFY rank <= 10
"""


def user_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user: spend, overall rank, activity, median amount and top category."""
    return users.build_spend_profiles(read_transactions(spark, data_dir))


USER_SPEND_PROFILE_SQL = f"""
    WITH favourites AS (
        SELECT user_id, category AS top_category FROM {sql.CATEGORISED} GROUP BY user_id, category
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(amount) DESC, category) = 1)
    SELECT user_id, count(*) AS tx_count, {sql.TOTAL} AS total_spent,
           dense_rank() OVER (ORDER BY sum(amount) DESC) AS spend_rank,
           min(tx_date) AS first_date, max(tx_date) AS last_date, count(DISTINCT tx_date) AS active_days,
           count(DISTINCT nullif(merchant, '')) AS merchant_count,
           list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount, top_category
    FROM raw_transactions LEFT JOIN favourites USING (user_id) GROUP BY user_id, top_category
"""


def user_statement(
    spark: SparkSession,
    data_dir: str,
    first: date = STATEMENT_FIRST,
    last: date = STATEMENT_LAST,
    user_id: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Build itemised statements with running totals for a date range, optionally filtered by user or category."""
    payments = statements.filter_payments(
        read_transactions(spark, data_dir), first, last, user_id, category
    )
    return statements.build_statement_lines(payments)


USER_STATEMENT_SQL = f"""
    SELECT tx_id, user_id, row_number() OVER so_far AS line_no, tx_date, merchant, category, currency, amount,
           (sum(amount) OVER so_far)::DECIMAL(22, 2) AS running_total
    FROM raw_transactions WHERE tx_date BETWEEN '{STATEMENT_FIRST}' AND '{STATEMENT_LAST}'
    WINDOW so_far AS (PARTITION BY user_id ORDER BY tx_date, ingested_at, tx_id)
"""


def user_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily, rolling and cumulative spend for limit monitoring."""
    return users.compute_rolling_spend(read_transactions(spark, data_dir))


USER_ROLLING_SPEND_SQL = f"""
    SELECT user_id, day AS tx_date, (sum(amount) FILTER (age = 0))::DECIMAL(22, 2) AS day_spent,
           (sum(amount) FILTER (age < 7))::DECIMAL(22, 2) AS spent_7d,
           (sum(amount) FILTER (age < 30))::DECIMAL(22, 2) AS spent_30d,
           count(*) FILTER (age < 30) AS tx_count_30d, {sql.TOTAL} AS spent_to_date,
           (min(age) FILTER (age > 0))::INTEGER AS days_since_previous
    FROM (SELECT user_id, day, amount, day - tx_date AS age
          FROM (SELECT DISTINCT user_id, tx_date AS day FROM raw_transactions) JOIN raw_transactions USING (user_id))
    WHERE age >= 0 GROUP BY user_id, day
"""


def user_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments that are unusually large relative to the user's baseline over the preceding 28 days."""
    return users.find_user_outliers(read_transactions(spark, data_dir))


USER_BASELINE_ANOMALIES_SQL = f"""
    SELECT tx_id, user_id, tx_date, amount, count(*) OVER past AS baseline_count, avg(amount) OVER past AS baseline_avg,
           stddev_samp(amount) OVER past AS baseline_std, {sql.z_score("past")} AS z_score
    FROM raw_transactions
    WINDOW past AS (
        PARTITION BY user_id ORDER BY tx_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY baseline_count >= 9 AND min(amount) OVER past < max(amount) OVER past AND {sql.exceeds_threshold("z_score")}
"""


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share by user spend percentile (top 1%, top 2% and so on)."""
    return users.spend_concentration(read_transactions(spark, data_dir))


SPEND_CONCENTRATION_SQL = f"""
    WITH bands AS (
        SELECT percent_band, count(*) AS user_count, sum(spent)::DECIMAL(22, 2) AS total_spent, min(spent) AS min_spent
        FROM (SELECT total_spent AS spent,
                     (100 * (row_number() OVER (ORDER BY total_spent DESC) - 1) // count(*) OVER () + 1)::INTEGER
                         AS percent_band
              FROM ({USER_SPEND_SQL}))
        GROUP BY percent_band)
    SELECT *, {sql.rounded_divide("sum(total_spent) OVER (ORDER BY percent_band)", "sum(total_spent) OVER ()", 6, 4)}
               AS cumulative_share
    FROM bands
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and spend for user cohorts defined by the week of first payment."""
    return users.cohort_retention(read_transactions(spark, data_dir))


COHORT_RETENTION_SQL = f"""
    WITH members AS (
        SELECT user_id, date_trunc('week', min(tx_date))::DATE AS cohort_week,
               count(*) OVER (PARTITION BY cohort_week) AS cohort_size
        FROM raw_transactions GROUP BY user_id)
    SELECT cohort_week, ((tx_date - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
           count(DISTINCT user_id) AS active_users,
           {sql.TOTAL} AS total_spent, {sql.rounded_divide("active_users", "cohort_size", 6, 4)} AS retention_rate
    FROM raw_transactions JOIN members USING (user_id) GROUP BY 1, 2, 3
"""


def merchant_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top merchants per month and category, with their user count and revenue share."""
    return merchants.rank_top_merchants(read_transactions(spark, data_dir))


MERCHANT_LEADERBOARD_SQL = f"""
    SELECT *, {sql.share_of_daily_total("month_start, category")} AS category_share,
           dense_rank() OVER (PARTITION BY month_start, category ORDER BY total_amount DESC)::INTEGER AS rank
    FROM (SELECT date_trunc('month', tx_date)::DATE AS month_start, category, merchant, {sql.TOTAL} AS total_amount,
                 count(*) AS tx_count, count(DISTINCT user_id) AS user_count
          FROM {sql.CATEGORISED} WHERE merchant <> '' GROUP BY ALL)
    QUALIFY rank <= 10
"""


def merchant_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a merchant's payment count spikes relative to the preceding 14 days."""
    return merchants.find_volume_spikes(read_transactions(spark, data_dir))


MERCHANT_VOLUME_SPIKES_SQL = f"""
    WITH days AS (
        SELECT merchant, tx_date, count(*) AS tx_count FROM raw_transactions WHERE merchant <> '' GROUP BY ALL)
    SELECT d.merchant, d.tx_date, d.tx_count, avg(coalesce(p.tx_count, 0)) AS baseline_avg,
           (d.tx_count - baseline_avg) / nullif(stddev_samp(coalesce(p.tx_count, 0)), 0) AS z_score
    FROM (SELECT *, tx_date - unnest(range(1, 15))::INTEGER AS earlier FROM days) AS d
    LEFT JOIN days AS p ON p.merchant = d.merchant AND p.tx_date = d.earlier
    WHERE d.tx_count >= 5 AND d.tx_date >= (SELECT min(tx_date) + 14 FROM raw_transactions)
    GROUP BY 1, 2, 3 HAVING {sql.exceeds_threshold("z_score")} OR (z_score IS NULL AND d.tx_count > baseline_avg)
"""


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions: the same amount paid to the same merchant at a regular interval."""
    return merchants.find_recurring_payments(read_transactions(spark, data_dir))


RECURRING_PAYMENTS_SQL = """
    WITH gaps AS (
        SELECT *, tx_date - lag(tx_date) OVER (PARTITION BY user_id, merchant, amount, currency ORDER BY tx_date) AS gap
        FROM (SELECT DISTINCT user_id, merchant, amount, currency, tx_date FROM raw_transactions WHERE merchant <> ''))
    SELECT user_id, merchant, amount, currency, period_days, count(*) AS date_count, min(tx_date) AS first_date,
           max(tx_date) AS last_date, max(tx_date) + period_days AS next_due
    FROM (SELECT *, (min(gap) OVER (PARTITION BY user_id, merchant, amount, currency))::INTEGER AS period_days
          FROM gaps)
    GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 3 AND period_days >= 7 AND bool_and(gap % period_days = 0)
"""


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: the same payment under several ids, which deduplication by id cannot catch."""
    return merchants.find_duplicate_charges(read_transactions(spark, data_dir))


DUPLICATE_CHARGES_SQL = """
    SELECT tx_id, first_value(tx_id) OVER (payment ORDER BY ingested_at, tx_id) AS original_tx_id,
           user_id, merchant, amount, tx_date, count(*) OVER payment AS charge_count
    FROM raw_transactions WHERE merchant <> ''
    WINDOW payment AS (PARTITION BY user_id, merchant, amount, currency, tx_date)
    QUALIFY tx_id <> original_tx_id
"""


def merchant_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a merchant to one canonical name, so that merchant reports aggregate correctly."""
    return names.resolve_merchants(read_transactions(spark, data_dir))


def resolved_merchant_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top merchants per month and category, grouped by canonical merchant name."""
    return merchants.rank_top_merchants(
        names.with_canonical_merchants(read_transactions(spark, data_dir))
    )
