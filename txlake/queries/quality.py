"""Feed validation and data quality metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake.operators import quality, validation
from txlake.plans.gate import GatedBatches
from txlake.plans.provisioning import create_sandbox
from txlake.queries import sql
from txlake.session import run_in_parallel
from txlake.sources.schemas import SOURCE_COLUMNS
from txlake.sources.scratch import checkpoint, new_scratch_path
from txlake.sources.snapshot import read_feed, read_table, read_transactions
from txlake.warehouse import specs

_METRICS = [
    name for name in specs.DQ_RUN_LOG.schema.names if name not in ("id", "run_month")
]


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per input row and failed rule, with the rule's error message."""
    failures = quality.explode_rule_failures(read_feed(spark, data_dir))
    return failures.select("arrival_seq", "run_date", "tx_id", "rule_name", "message")


VALIDATE_RULES_SQL = f"""
    WITH feed AS {sql.FEED}
    SELECT arrival_seq, run_date, tx_id, 'missing_amount' AS rule_name, 'missing amount' AS message
    FROM feed WHERE amount IS NULL
    UNION ALL
    SELECT arrival_seq, run_date, tx_id, 'non_positive_amount', 'non-positive amount (' || amount || ')'
    FROM feed WHERE amount <= 0
    UNION ALL
    SELECT arrival_seq, run_date, tx_id, 'missing_tx_id', 'missing tx_id' FROM feed WHERE coalesce(tx_id, '') = ''
    UNION ALL
    SELECT arrival_seq, run_date, tx_id, 'unknown_category', 'unknown category (' || coalesce(category, 'null') || ')'
    FROM feed WHERE coalesce(category, '') NOT IN {sql.CATEGORIES}
"""


def split_clean_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each input row as clean or rejected, leaving its values unchanged."""
    is_clean = validation.passes_rules(validation.build_business_rules())
    return read_feed(spark, data_dir).withColumn(
        "side", F.when(is_clean, "clean").otherwise("rejected")
    )


SPLIT_CLEAN_REJECTED_SQL = f"""
    SELECT *, if(arrival_seq IN (SELECT arrival_seq FROM {sql.FEED} WHERE is_clean), 'clean', 'rejected') AS side
    FROM tx_feed
"""


def reject_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's reject rate and whether the batch fails the quality gate."""
    metrics = quality.compute_batch_metrics(read_feed(spark, data_dir))
    return metrics.select(
        "run_date", "input_count", "reject_count", "gate_reject_rate", "gate_failed"
    )


REJECT_RATE_GATE_SQL = f"""
    SELECT run_date, count(*) AS input_count, count(*) FILTER (NOT is_clean) AS reject_count,
           {sql.rounded_divide("reject_count", "input_count", 6, 4)} AS gate_reject_rate,
           10 * reject_count > input_count AS gate_failed
    FROM {sql.FEED} GROUP BY run_date
"""


def validate_silver(
    spark: SparkSession, data_dir: str, passed_path: str | None = None
) -> DataFrame:
    """Apply the quality gate per batch, quarantine rejects, write passing rows, and return each row's outcome."""
    batches = GatedBatches(read_feed(spark, data_dir))
    run_in_parallel(
        spark,
        lambda: batches.quarantine(create_sandbox(spark, data_dir)),
        lambda: batches.passed_rows().write.parquet(
            passed_path or new_scratch_path(spark, "passed")
        ),
    )
    return batches.outcomes().select(
        "arrival_seq", "run_date", "tx_id", "issues", "outcome"
    )


VALIDATE_SILVER_SQL = f"""
    SELECT arrival_seq, run_date, tx_id, {sql.ISSUES} AS issues,
           CASE WHEN NOT is_clean THEN 'rejected'
                WHEN 10 * count(*) FILTER (NOT is_clean) OVER batch > count(*) OVER batch THEN 'held'
                ELSE 'passed' END AS outcome
    FROM {sql.FEED} WINDOW batch AS (PARTITION BY run_date)
"""


def quarantine_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rejected rows to the quarantine table and return them with their reject reasons."""
    quarantine = create_sandbox(spark, data_dir).table(specs.QUARANTINE)
    quarantine.replace(
        validation.filter_rejected_rows(
            read_feed(spark, data_dir), validation.build_business_rules()
        )
    )
    issues = F.array_join("issues", "; ").alias("issues")
    return quarantine.read().select("run_date", "arrival_seq", *SOURCE_COLUMNS, issues)


QUARANTINE_WRITE_SQL = f"""
    SELECT run_date, arrival_seq, tx_id, user_id, amount, currency, merchant, category, tx_date, issues
    FROM tx_feed
    JOIN (SELECT DISTINCT arrival_seq, {sql.ISSUES} AS issues FROM {sql.FEED} WHERE NOT is_clean) USING (arrival_seq)
"""


def dq_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each batch."""
    return quality.compute_batch_metrics(read_feed(spark, data_dir)).select(*_METRICS)


DQ_METRICS_SQL = f"""
    SELECT run_date, count(*) AS input_count, count(*) FILTER (is_clean) AS total_count,
           count(*) FILTER (NOT is_clean) AS reject_count,
           {sql.rounded_divide("reject_count", "greatest(total_count, 1)", 18, 4)} AS reject_rate,
           {sql.rounded_divide("reject_count", "input_count", 6, 4)} AS gate_reject_rate,
           count(*) FILTER (is_clean AND coalesce(merchant, '') = '') AS null_merchants,
           coalesce({sql.rounded_divide("sum(amount) FILTER (is_clean)", "total_count", 12, 2)}, 0) AS avg_amount,
           coalesce(max(amount) FILTER (is_clean), 0) AS max_amount, {sql.run_timestamp("run_date")} AS logged_at
    FROM {sql.FEED} GROUP BY run_date
"""


def dq_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quality metrics for all batches, including failed ones, into the run log and return the full log."""
    quality_log = create_sandbox(spark, data_dir, specs.DQ_RUN_LOG).table(
        specs.DQ_RUN_LOG
    )
    quality_log.upsert(checkpoint(dq_metrics(spark, data_dir)))
    return quality_log.read().select(*_METRICS)


DQ_LOG_UPSERT_SQL = f"""
    {DQ_METRICS_SQL}
    UNION ALL BY NAME
    SELECT * EXCLUDE (id) FROM dq_run_log ANTI JOIN tx_feed USING (run_date)
"""


def dq_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged quality metrics for every run, newest first."""
    # An unpartitioned window is safe here because the log has only one row per date.
    row_no = F.row_number().over(Window.orderBy(F.desc("run_date"))).alias("row_no")
    runs = read_table(spark, data_dir, "dq_run_log")
    return runs.select("run_date", "total_count", "reject_count", "reject_rate", row_no)


DQ_TREND_SQL = """
    SELECT run_date, total_count, reject_count, reject_rate,
           row_number() OVER (ORDER BY run_date DESC)::INTEGER AS row_no
    FROM dq_run_log
"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction table constraint violations per batch and flag those that would block the load."""
    constraints = specs.TRANSACTIONS.violations()
    del constraints["ingested_at_not_null"]
    return quality.count_constraint_violations(read_feed(spark, data_dir), constraints)


CHECK_CONSTRAINTS_SQL = f"""
    SELECT run_date, constraint_name, count(*) FILTER (broken) AS violations,
           count(*) FILTER (broken AND is_clean) AS clean_violations, clean_violations > 0 AS blocks_load
    FROM (
        SELECT run_date, is_clean,
               unnest(['tx_id_not_null', 'user_id_not_null', 'currency_not_null', 'tx_date_not_null', 'amount_not_null',
                       'amount_positive']) AS constraint_name,
               unnest([tx_id IS NULL, user_id IS NULL, currency IS NULL, tx_date IS NULL, amount IS NULL,
                       amount <= 0]) AS broken
        FROM {sql.FEED})
    GROUP BY run_date, constraint_name
"""


def reject_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per batch, the rows that fail each rule and the rows that fail only that rule."""
    return quality.count_reject_reasons(read_feed(spark, data_dir))


REJECT_REASON_BREAKDOWN_SQL = f"""
    SELECT run_date, rule_name, count(*) AS failed_count, count(*) FILTER (rules = 1) AS sole_count,
           {sql.rounded_divide("count(*)", "max(batch_size)", 6, 4)} AS batch_share
    FROM (SELECT *, count(DISTINCT rule_name) OVER (PARTITION BY arrival_seq) AS rules FROM ({VALIDATE_RULES_SQL}))
    JOIN (SELECT run_date, count(*) AS batch_size FROM tx_feed GROUP BY run_date) USING (run_date)
    GROUP BY run_date, rule_name
"""


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw values of each source column per batch."""
    return quality.profile_columns(read_feed(spark, data_dir))


FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT run_date, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           CASE WHEN column_name NOT IN ('user_id', 'amount')
                THEN count(*) FILTER ({name}::VARCHAR = '') END AS empty_count,
           CASE WHEN column_name NOT IN ('user_id', 'amount')
                THEN max(length({name}::VARCHAR))::INTEGER END AS max_length
    FROM tx_feed GROUP BY run_date""" for name in SOURCE_COLUMNS)


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure amount distribution drift (PSI) against historical transactions, per batch and category."""
    return quality.amount_drift(
        read_feed(spark, data_dir), read_transactions(spark, data_dir)
    )


AMOUNT_DRIFT_SQL = f"""
    WITH edges AS (
        SELECT category, list(amounts[ceil(k * len(amounts) / 10)::BIGINT]) AS edges
        FROM (SELECT category, list(amount ORDER BY amount) AS amounts FROM raw_transactions GROUP BY category),
             range(1, 10) AS r(k)
        GROUP BY category),
    binned AS (
        SELECT run_date, category, len(list_filter(edges, lambda edge: edge < amount)) AS bin
        FROM (SELECT run_date, category, amount FROM {sql.FEED} WHERE is_clean
              UNION ALL SELECT NULL, category, amount FROM raw_transactions)
        LEFT JOIN edges USING (category)),
    shares AS (
        SELECT run_date, category, b, count(*) AS n, (count(*) FILTER (bin = b) + 1) / (count(*) + 10) AS share
        FROM binned, range(10) AS r(b) GROUP BY ALL)
    SELECT p.run_date, p.category, p.n AS tx_count, sum((p.share - q.share) * ln(p.share / q.share)) AS psi
    FROM shares AS p LEFT JOIN shares AS q ON q.run_date IS NULL AND q.category = p.category AND q.b = p.b
    WHERE p.run_date IS NOT NULL GROUP BY ALL
"""
