"""Anomaly detection and anomaly log review queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txlake.config import ALERT_THRESHOLD, Policy
from txlake.operators import cases, graphs, outliers, robust
from txlake.plans.maintenance import deduplicate_anomaly_log, log_outliers
from txlake.plans.provisioning import create_sandbox
from txlake.queries import sql
from txlake.queries.revenue import RUN_INSTANT
from txlake.sources.snapshot import read_table, read_transactions
from txlake.warehouse import specs


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score baseline: the mean and standard deviation of amounts per day and category."""
    statistics = outliers.compute_group_statistics(read_transactions(spark, data_dir))
    return statistics.select("tx_date", "category", "tx_count", "cat_avg", "cat_std")


CATEGORY_STATS_SQL = """
    SELECT tx_date, category, count(*) AS tx_count, avg(amount) AS cat_avg, stddev_samp(amount) AS cat_std
    FROM raw_transactions GROUP BY ALL
"""


def zscore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments above the z-score threshold for their day and category, with the amount limit exceeded."""
    flagged = outliers.find_daily_outliers(read_transactions(spark, data_dir))
    return flagged.select(
        "tx_id", "tx_date", "category", "amount", "amount_limit", "z_score"
    )


ZSCORE_FILTER_SQL = f"""
    SELECT tx_id, tx_date, category, amount,
           (floor(round(100 * (cat_avg + 2.5 * cat_std), 6)) / 100)::DECIMAL(17, 2) AS amount_limit, z AS z_score
    FROM {sql.DAILY_Z_SCORES} JOIN ({CATEGORY_STATS_SQL}) USING (tx_date, category) WHERE is_outlier
"""


def anomalies_stats_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily outliers with the unrounded category mean and the z-score rounded to two decimal places."""
    flagged = outliers.find_daily_outliers(read_transactions(spark, data_dir))
    return flagged.selectExpr(
        "tx_id",
        "user_id",
        "amount",
        "category",
        "tx_date",
        "cat_avg",
        "round(z_score, 2) AS z_score",
    )


ANOMALIES_STATS_JOIN_SQL = f"""
    SELECT tx_id, user_id, amount, category, tx_date, cat_avg, round(z, 2) AS z_score
    FROM {sql.DAILY_Z_SCORES} JOIN ({CATEGORY_STATS_SQL}) USING (tx_date, category) WHERE is_outlier
"""


def anomalies_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers per category over the full history, including uncategorised rows."""
    transactions = read_transactions(spark, data_dir)
    baseline = outliers.compute_baselines(transactions, ["category"])
    return outliers.format_outliers(outliers.find_outliers(transactions, baseline))


ANOMALIES_WINDOW_SQL = f"""
    SELECT tx_id, user_id, amount, category, category_avg, round(z, 2) AS z_score
    FROM {sql.with_z_scores("raw_transactions", "category")} WHERE is_outlier
"""


def anomaly_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's outliers to the anomaly log with a readable reason, and return the new entries."""
    warehouse = create_sandbox(spark, data_dir, specs.TRANSACTIONS, specs.ANOMALIES)
    log_outliers(warehouse)
    return warehouse.table(specs.ANOMALIES).read_written().drop("id", "detected_date")


ANOMALY_APPEND_SQL = f"""
    SELECT tx_id, user_id, amount,
           '[' || category || '] z-score=' || z::DECIMAL(12, 2) || ' | ' || amount || ' PLN vs category avg '
               || category_avg || ' PLN' AS reason,
           {sql.run_timestamp("tx_date")} AS detected_at, tx_date
    FROM {sql.DAILY_Z_SCORES} ANTI JOIN anomalies USING (tx_id) WHERE is_outlier
"""


def alert_status(
    spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Report whether each day's anomaly count exceeds the on-call alert threshold."""
    return outliers.compute_alert_status(
        read_transactions(spark, data_dir), Policy(alert_threshold=threshold)
    )


ALERT_STATUS_SQL = f"""
    SELECT tx_date, count(category) FILTER (is_outlier) AS anomaly_count, 10 AS threshold,
           if(anomaly_count > 10, 'ALERT', 'OK') AS status
    FROM {sql.with_z_scores("raw_transactions")} GROUP BY tx_date
"""


def outlier_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue from outliers per day and category, and the average amount excluding them."""
    return outliers.compute_revenue_impact(read_transactions(spark, data_dir))


OUTLIER_REVENUE_IMPACT_SQL = f"""
    SELECT tx_date, category, count(*) AS tx_count, {sql.TOTAL} AS total_amount, {sql.MEAN} AS avg_amount,
           count(*) FILTER (is_outlier) AS flagged_count,
           coalesce(sum(amount) FILTER (is_outlier), 0)::DECIMAL(22, 2) AS flagged_amount,
           {sql.rounded_divide("flagged_amount", "total_amount", 6, 4)} AS flagged_share,
           {sql.rounded_divide("sum(amount) FILTER (NOT is_outlier)", "count(*) FILTER (NOT is_outlier)", 12, 2)}
               AS regular_avg
    FROM {sql.DAILY_Z_SCORES} GROUP BY tx_date, category
"""


def anomaly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier flags that change when a day is rescored with its late-arriving rows."""
    return outliers.find_late_arrival_flag_changes(read_transactions(spark, data_dir))


ANOMALY_RESTATEMENT_SQL = f"""
    SELECT tx_id, tx_date, category, amount, z_before, z AS z_after,
           CASE WHEN NOT is_outlier THEN 'cleared' WHEN on_time THEN 'newly_flagged'
                ELSE 'late_flagged' END AS flag_change
    FROM (SELECT *, timezone('UTC', ingested_at)::DATE <= tx_date AS on_time,
                 {sql.z_score("(PARTITION BY tx_date, category)", "if(on_time, amount, NULL)")} AS z_before
          FROM {sql.DAILY_Z_SCORES})
    WHERE is_outlier <> {sql.exceeds_threshold("z_before")}
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest z-score thresholds: flag counts, alert days, and precision and recall against analyst labels."""
    labels = cases.build_fraud_labels(read_table(spark, data_dir, "tx_reviews"))
    return outliers.threshold_sweep(read_transactions(spark, data_dir), labels)


THRESHOLD_SWEEP_SQL = f"""
    WITH labels AS (
        SELECT tx_id, bool_or(is_fraud) AS is_fraud
        FROM tx_reviews SEMI JOIN raw_transactions USING (tx_id) GROUP BY tx_id),
    days AS (
        SELECT z_threshold, count(tx_id) AS flagged, count(is_fraud) AS reviewed,
               count(*) FILTER (is_fraud) AS confirmed
        FROM (SELECT unnest([1.5, 2.0, 2.5, 3.0, 4.0, 5.0]) AS z_threshold)
        LEFT JOIN (FROM {sql.DAILY_Z_SCORES} LEFT JOIN labels USING (tx_id)) ON {sql.exceeds_threshold("z", "z_threshold")}
        GROUP BY z_threshold, tx_date)
    SELECT z_threshold, sum(flagged)::BIGINT AS flagged_count, count(*) FILTER (flagged > 10) AS alert_days,
           sum(reviewed)::BIGINT AS reviewed_count, sum(confirmed)::BIGINT AS confirmed_count,
           {sql.rounded_divide("confirmed_count", "reviewed_count", 6, 4)} AS hit_rate,
           {sql.rounded_divide("confirmed_count", "SELECT count(*) FROM labels WHERE is_fraud", 6, 4)} AS catch_rate
    FROM days GROUP BY z_threshold
"""


def robust_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag large amounts using the median and median absolute deviation (MAD), which resist outlier masking."""
    return robust.find_robust_outliers(read_transactions(spark, data_dir))


ROBUST_ANOMALIES_SQL = f"""
    WITH centred AS (
        SELECT *, median(amount::DECIMAL(18, 4)) OVER (PARTITION BY tx_date, category) AS centre
        FROM {sql.CATEGORISED}),
    scaled AS (SELECT *, median(abs(amount - centre)) OVER (PARTITION BY tx_date, category) AS spread FROM centred)
    SELECT tx_id, tx_date, category, amount, centre::DOUBLE AS median_amount, spread::DOUBLE AS mad,
           0.6745 * (amount - centre)::DOUBLE / spread AS robust_z
    FROM scaled WHERE spread > 0 AND {sql.exceeds_threshold("robust_z", "3.5")}
"""


def sigma_clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category baselines by iteratively removing z-score outliers until none remain."""
    return robust.compute_sigma_clipped_baselines(read_transactions(spark, data_dir))


SIGMA_CLIPPED_BASELINES_SQL = f"""
    WITH RECURSIVE clipping AS (
        SELECT category, 0 AS removals, count(*) AS size, list(amount) AS kept FROM {sql.CATEGORISED} GROUP BY category
        UNION ALL
        SELECT category, removals + 1, size, list_filter(kept, lambda x: NOT {sql.exceeds_threshold("(x - mean) / deviation")})
        FROM (SELECT *, list_avg(kept) AS mean, nullif(list_stddev_samp(kept), 0) AS deviation FROM clipping)
        WHERE {sql.exceeds_threshold("(list_max(kept) - mean) / deviation")})
    SELECT category, removals AS round_count, len(kept) AS kept_count, size - len(kept) AS removed_count,
           list_avg(kept) AS kept_avg, list_stddev_samp(kept) AS kept_std, list_max(kept) AS kept_max
    FROM clipping QUALIFY removals = max(removals) OVER (PARTITION BY category)
"""


def recent_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_INSTANT
) -> DataFrame:
    """Return the 20 largest anomalies logged in the last seven days."""
    return cases.get_top_recent_anomalies(
        read_table(spark, data_dir, "anomalies"), as_of
    )


RECENT_ANOMALIES_SQL = f"""
    SELECT row_number() OVER (ORDER BY amount DESC, tx_id, id)::INTEGER AS row_no,
           tx_id, user_id, amount, reason, detected_at
    FROM anomalies WHERE detected_at >= TIMESTAMPTZ '{RUN_INSTANT}' - INTERVAL 168 HOURS QUALIFY row_no <= 20
"""


def anomaly_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate anomaly log entries caused by retries, and return each transaction's first detection."""
    return deduplicate_anomaly_log(
        create_sandbox(spark, data_dir, specs.TRANSACTIONS, specs.ANOMALIES)
    )


ANOMALY_LOG_DEDUP_SQL = """
    SELECT tx_id, id, user_id, amount, reason, detected_at, tx_date,
           count(*) OVER (PARTITION BY tx_id) - 1 AS dropped_count
    FROM anomalies LEFT JOIN (SELECT tx_id, tx_date FROM raw_transactions) USING (tx_id)
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY detected_at, id) = 1
"""


def anomaly_case_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged anomaly with the user's recent spend, earlier flags and history with the merchant."""
    return cases.build_case_context(
        read_table(spark, data_dir, "anomalies"), read_transactions(spark, data_dir)
    )


ANOMALY_CASE_CONTEXT_SQL = """
    WITH marked AS (SELECT *, tx_id IN (SELECT tx_id FROM anomalies) AS is_logged FROM raw_transactions)
    SELECT c.tx_id, c.user_id, c.merchant, c.amount, c.tx_date,
           count(*) FILTER (p.tx_date >= c.tx_date - 7) AS prior_count,
           coalesce(sum(p.amount) FILTER (p.tx_date >= c.tx_date - 7), 0)::DECIMAL(22, 2) AS prior_spent,
           max(p.amount) FILTER (p.tx_date >= c.tx_date - 7) AS prior_max,
           count(*) FILTER (p.is_logged) AS earlier_flags,
           max(p.tx_date) FILTER (p.merchant = c.merchant AND c.merchant <> '') AS last_merchant_date
    FROM marked AS c LEFT JOIN marked AS p ON p.user_id = c.user_id AND p.tx_date < c.tx_date
    WHERE c.is_logged GROUP BY 1, 2, 3, 4, 5
"""


def anomaly_review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily anomaly review backlog: cases opened, closed and still awaiting an analyst decision."""
    return cases.compute_review_backlog(
        read_table(spark, data_dir, "anomalies"),
        read_table(spark, data_dir, "tx_reviews"),
    )


ANOMALY_REVIEW_BACKLOG_SQL = """
    WITH verdicts AS (
        SELECT tx_id, timezone('UTC', min(reviewed_at))::DATE AS decided, bool_or(is_fraud) AS confirmed
        FROM tx_reviews WHERE is_fraud IS NOT NULL GROUP BY tx_id),
    cases AS (
        SELECT amount, confirmed, timezone('UTC', detected_at)::DATE AS opened,
               if(decided < opened, opened, decided) AS closed
        FROM anomalies LEFT JOIN verdicts USING (tx_id)
        QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY detected_at, id) = 1),
    days AS (SELECT opened AS backlog_date FROM cases UNION SELECT closed FROM cases WHERE closed IS NOT NULL)
    SELECT backlog_date, count(*) FILTER (opened = backlog_date) AS opened_count,
           count(*) FILTER (closed = backlog_date) AS closed_count,
           count(*) FILTER (closed = backlog_date AND confirmed) AS confirmed_count,
           count(*) FILTER (is_open) AS open_count,
           coalesce(sum(amount) FILTER (is_open), 0)::DECIMAL(22, 2) AS open_amount,
           (backlog_date - min(opened) FILTER (is_open))::INTEGER AS oldest_open_days
    FROM (SELECT *, closed IS NULL OR closed > backlog_date AS is_open FROM days JOIN cases ON opened <= backlog_date)
    GROUP BY backlog_date
"""


def anomaly_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flagged users into rings, linked by flagged payments at the same merchant on the same day."""
    return graphs.find_anomaly_rings(
        read_table(spark, data_dir, "anomalies"), read_transactions(spark, data_dir)
    )


ANOMALY_RINGS_SQL = """
    WITH RECURSIVE flagged AS (SELECT * FROM raw_transactions SEMI JOIN anomalies USING (tx_id)),
    links AS (
        SELECT DISTINCT a.user_id AS one, b.user_id AS other
        FROM flagged AS a JOIN flagged AS b USING (merchant, tx_date) WHERE trim(merchant, ' ') <> ''),
    reach AS (
        SELECT user_id AS origin, user_id FROM flagged
        UNION
        SELECT origin, other FROM reach JOIN links ON one = user_id WHERE other > origin)
    SELECT user_id, ring_id, count(*) OVER ring AS ring_size, flagged_count,
           (sum(spent) OVER ring)::DECIMAL(22, 2) AS ring_amount
    FROM (SELECT user_id, min(origin) AS ring_id FROM reach GROUP BY user_id)
    JOIN (SELECT user_id, count(*) AS flagged_count, sum(amount) AS spent FROM flagged GROUP BY user_id) USING (user_id)
    WINDOW ring AS (PARTITION BY ring_id)
"""


def merchant_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by propagating risk from flagged users through the user-merchant payment graph."""
    return graphs.propagate_merchant_risk(
        read_table(spark, data_dir, "anomalies"), read_transactions(spark, data_dir)
    )


_RISK_STEPS = ",".join(
    f"""
    merchants{step} AS (
        SELECT merchant, count(*) AS tx_count, count(DISTINCT user_id) AS user_count, avg(risk) AS risk
        FROM used JOIN users{step - 1} USING (user_id) GROUP BY merchant),
    users{step} AS (
        SELECT user_id, 0.15 * avg(flag) + 0.85 * avg(risk) AS risk
        FROM used JOIN merchants{step} USING (merchant) GROUP BY user_id)"""
    for step in range(1, 11)
)

MERCHANT_RISK_PROPAGATION_SQL = f"""
    WITH used AS (
        SELECT user_id, merchant, (tx_id IN (SELECT tx_id FROM anomalies))::INTEGER AS flag
        FROM raw_transactions WHERE trim(merchant, ' ') <> ''),
    users0 AS (SELECT user_id, avg(flag) AS risk FROM used GROUP BY user_id),
    {_RISK_STEPS}
    SELECT * FROM merchants10
"""
