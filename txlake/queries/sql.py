"""DuckDB fragments shared by the queries' SQL statements.

These deliberately reimplement the rules independently of the Spark code, so no constants are imported.
"""


def rounded_divide(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Build a division rounded half away from zero, using integers because DuckDB divides decimals as doubles."""
    numer = f"(100 * ({dividend}))::HUGEINT"
    denom = f"nullif((100 * ({divisor}))::HUGEINT, 0)"
    unscaled = f"sign({numer}) * sign({denom}) * (({2 * 10**scale} * abs({numer}) + abs({denom})) // (2 * abs({denom})))"
    return f"(({unscaled})::DECIMAL(30, 0) * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def run_timestamp(date_expr: str, hour: int = 6) -> str:
    """Build a UTC timestamp expression for the given date and hour."""
    return f"timezone('UTC', {date_expr} + INTERVAL {hour} HOUR)"


def exceeds_threshold(z_score: str, threshold: str = "2.5") -> str:
    """Build a predicate that checks if a z-score is strictly above a threshold, ignoring floating-point noise."""
    return f"coalesce(round({z_score}, 10) > {threshold}, false)"


def z_score(window: str, amount: str = "amount") -> str:
    """Build an expression for the z-score of ``amount`` over a window."""
    return f"(({amount} - avg({amount}) OVER {window}) / nullif(stddev_samp({amount}) OVER {window}, 0))"


def with_z_scores(relation: str, keys: str = "tx_date, category") -> str:
    """Build a subquery that adds ``z``, ``is_outlier`` and ``category_avg``, partitioned by ``keys``."""
    window = f"(PARTITION BY {keys})"
    return f"""(
        SELECT *, {z_score(window)} AS z, {exceeds_threshold("z")} AS is_outlier,
               {rounded_divide(f"sum(amount) OVER {window}", f"count(*) OVER {window}", 12, 2)} AS category_avg
        FROM {relation})"""


def parse_strict_date(text: str) -> str:
    """Build an expression that parses a valid date in exact yyyy-MM-dd format and is NULL otherwise."""
    matches_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS DATE) END"


def with_validation_flags(relation: str) -> str:
    """Build a subquery that casts raw rows to the table's types and adds ``is_clean`` and ``is_storable``."""
    return f"""(
        SELECT *, coalesce(tx_id <> '' AND amount > 0 AND category IN {CATEGORIES}, false) AS is_clean,
               is_clean AND user_id IS NOT NULL AND currency IS NOT NULL AND tx_date IS NOT NULL AS is_storable
        FROM (SELECT * REPLACE (try_cast(amount::VARCHAR AS DECIMAL(12, 2)) AS amount,
                                {parse_strict_date("tx_date")} AS tx_date)
              FROM {relation}))"""


CATEGORIES = (
    "('food', 'transport', 'entertainment', 'shopping', 'utilities', 'healthcare')"
)

FEED = with_validation_flags("tx_feed")

FIRST_DELIVERIES = f"""(
    SELECT * FROM {FEED} WHERE is_storable QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY arrival_seq) = 1)"""

NEW_ROWS = (
    f"(SELECT * FROM {FIRST_DELIVERIES} ANTI JOIN raw_transactions USING (tx_id))"
)

CATEGORISED = "(SELECT * FROM raw_transactions WHERE category IS NOT NULL)"

DAILY_Z_SCORES = with_z_scores(CATEGORISED)

TOTAL = "sum(amount)::DECIMAL(22, 2)"

MEAN = rounded_divide("sum(amount)", "count(*)", 12, 2)

MEASURES = f"{TOTAL} AS total_amount, count(*) AS tx_count, {MEAN} AS avg_amount, max(amount) AS max_amount"

EXPORT_MEASURES = (
    f"{TOTAL} AS total_amount, count(*) AS tx_count, avg(amount) AS avg_amount,"
    " max(amount) AS max_amount, min(amount) AS min_amount"
)

ISSUES = f"""concat_ws('; ',
    CASE WHEN amount IS NULL THEN 'missing amount' WHEN amount <= 0 THEN 'non-positive amount (' || amount || ')' END,
    CASE WHEN coalesce(tx_id, '') = '' THEN 'missing tx_id' END,
    CASE WHEN coalesce(category, '') NOT IN {CATEGORIES}
         THEN 'unknown category (' || coalesce(category, 'null') || ')' END)"""

PAYLOADS = f"""(
    SELECT payload_id,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN day IS NOT NULL AND json_type(doc, '$.transactions') = 'ARRAY' THEN 'landed'
                ELSE 'incomplete' END AS status,
           CASE WHEN status = 'landed' THEN day END AS run_date,
           CASE WHEN status = 'landed' THEN json_extract(doc, '$.transactions[*]') ELSE [] END AS elements
    FROM (SELECT *, {parse_strict_date("(doc ->> '$.date')")} AS day
          FROM (SELECT DISTINCT payload_id, CASE WHEN json_valid(body) THEN body END AS doc FROM batch_payloads)))"""

BRONZE = f"""(
    SELECT payload_id, item_no::INTEGER AS item_no, run_date, item ->> '$.tx_id' AS tx_id,
           try_cast(item ->> '$.user_id' AS BIGINT) AS user_id, try_cast(item ->> '$.amount' AS DOUBLE) AS amount,
           CASE WHEN json_exists(item, '$.currency') THEN item ->> '$.currency' ELSE 'PLN' END AS currency,
           item ->> '$.merchant' AS merchant, item ->> '$.category' AS category, item ->> '$.tx_date' AS tx_date
    FROM (SELECT payload_id, run_date, unnest(elements) AS item, generate_subscripts(elements, 1) AS item_no
          FROM {PAYLOADS}))"""


def share_of_daily_total(keys: str, precision: int = 6) -> str:
    """Build an expression for a summary row's share of the daily total, partitioned by ``keys``."""
    return rounded_divide(
        "total_amount", f"sum(total_amount) OVER (PARTITION BY {keys})", precision, 4
    )


def summary_after_upsert(updates: str) -> str:
    """Build a query that returns the summary table as it would be after upserting ``updates``."""
    return f"""
        SELECT * FROM {updates}
        UNION ALL BY NAME
        SELECT * FROM daily_summary ANTI JOIN {updates} USING (summary_date, category)"""
