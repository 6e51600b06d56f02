"""Data quality metrics for incoming batches."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from txlake.config import DEFAULT_POLICY, Policy
from txlake.functions.columns import alias_columns, zero_if_null
from txlake.functions.dates import at_time, is_in_dates
from txlake.functions.money import AMOUNT_TYPE, RATE_TYPE, mean_amount, ratio
from txlake.functions.text import is_non_empty
from txlake.operators.ordering import compute_order_statistics
from txlake.operators.validation import (
    build_business_rules,
    filter_clean_rows,
    exceeds_reject_rate,
    with_clean_flag,
    passes_rules,
)
from txlake.sources.schemas import SOURCE_FIELDS
from txlake.sources.scratch import checkpoint

DRIFT_BINS = 10


def quality_count_aggs() -> list[Column]:
    """Return the count aggregates that the quality metrics are based on. Requires an ``is_clean`` column."""
    is_clean = F.col("is_clean")
    return alias_columns(
        input_count=F.count(is_clean),
        reject_count=F.count_if(~is_clean),
        null_merchants=F.count_if(is_clean & ~is_non_empty("merchant")),
    )


def compute_batch_metrics(
    feed: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    constraints: Mapping[str, Column] | None = None,
    expected_date: date | None = None,
) -> DataFrame:
    """Compute one row of quality metrics per run date in a single pass.

    The two reject rates have different denominators: ``gate_reject_rate`` uses all rows and determines
    ``gate_failed``, while the logged ``reject_rate`` uses the clean row count, ``total_count``.

    Args:
        feed: Raw input rows.
        policy: Validation rules and the quality gate's maximum reject rate.
        constraints: Violation predicates by name. Those matching a clean row are listed in ``broken_constraints``.
        expected_date: A run date that is always reported, with zeros if it has no input rows.
    """
    validated = with_clean_flag(feed, policy)
    if expected_date is not None:
        placeholder = feed.sparkSession.range(1, numPartitions=1).select(
            F.lit(expected_date).alias("run_date")
        )
        validated = validated.unionByName(placeholder, allowMissingColumns=True)
    is_clean = F.col("is_clean")
    clean_amount = F.when(is_clean, F.col("amount"))
    violated_names = [
        F.when(F.bool_or(is_clean & violated), name)
        for name, violated in (constraints or {}).items()
    ]
    aggregated = validated.groupBy("run_date").agg(
        *quality_count_aggs(),
        *alias_columns(
            total_count=F.count_if(is_clean),
            clean_total=F.sum(clean_amount),
            max_amount=F.max(clean_amount),
            broken_constraints=F.concat_ws(", ", *violated_names),
        ),
    )
    return aggregated.select(
        "run_date",
        "input_count",
        "total_count",
        "reject_count",
        *alias_columns(
            reject_rate=ratio(
                "reject_count", F.greatest("total_count", F.lit(1)), RATE_TYPE
            ),
            gate_reject_rate=ratio("reject_count", F.greatest("input_count", F.lit(1))),
            null_merchants="null_merchants",
            avg_amount=zero_if_null(mean_amount("clean_total", "total_count")).cast(
                AMOUNT_TYPE
            ),
            max_amount=zero_if_null("max_amount").cast(AMOUNT_TYPE),
            logged_at=at_time("run_date", policy.run_time),
            gate_failed=exceeds_reject_rate(
                "reject_count", "input_count", policy.max_reject_rate
            ),
            broken_constraints="broken_constraints",
        ),
    )


def with_validation_outcome(
    feed: DataFrame, held_dates: list[date], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``issues`` (concatenated failure messages) and ``outcome`` (rejected, held or passed) to each row."""
    rules = build_business_rules(policy)
    is_held = is_in_dates("run_date", held_dates)
    return feed.withColumns(
        {
            "issues": F.concat_ws(
                "; ", *(F.when(rule.broken, rule.message) for rule in rules)
            ),
            "outcome": F.when(~passes_rules(rules), "rejected")
            .when(is_held, "held")
            .otherwise("passed"),
        }
    )


def explode_rule_failures(
    feed: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Explode each rejected row into one row per failed rule, with ``rule_name`` and ``message``."""
    rules = build_business_rules(policy)
    failures = [
        F.when(
            rule.broken,
            F.struct(*alias_columns(rule_name=F.lit(rule.name), message=rule.message)),
        )
        for rule in rules
    ]
    return feed.filter(~passes_rules(rules)).select(
        "*", F.inline(F.array_compact(F.array(*failures)))
    )


def count_constraint_violations(
    feed: DataFrame, constraints: Mapping[str, Column], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count violations per run date and constraint, both overall and among rows that pass validation."""
    counts = [
        F.struct(
            *alias_columns(
                constraint_name=F.lit(name),
                violations=F.count_if(violated),
                clean_violations=F.count_if(violated & F.col("is_clean")),
            )
        )
        for name, violated in constraints.items()
    ]
    return (
        with_clean_flag(feed, policy)
        .groupBy("run_date")
        .agg(F.array(*counts).alias("counts"))
        .select("run_date", F.inline("counts"))
        .withColumn("blocks_load", F.col("clean_violations") > 0)
    )


def count_reject_reasons(feed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count failures per run date and rule, both overall and among rows that fail only that rule."""
    rules = build_business_rules(policy)
    has_single_failure = sum(rule.broken.cast("int") for rule in rules) == 1
    counts = [
        F.struct(
            *alias_columns(
                rule_name=F.lit(rule.name),
                failed_count=F.count_if(rule.broken),
                sole_count=F.count_if(rule.broken & has_single_failure),
            )
        )
        for rule in rules
    ]
    return (
        feed.groupBy("run_date")
        .agg(F.count("*").alias("batch_size"), F.array(*counts).alias("counts"))
        .select("run_date", "batch_size", F.inline("counts"))
        .filter("failed_count > 0")
        .withColumn("batch_share", ratio("failed_count", "batch_size"))
        .drop("batch_size")
    )


def profile_columns(feed: DataFrame) -> DataFrame:
    """Profile source columns per run date: null and exact distinct counts, plus empty count and max length for text."""
    text_columns = [
        column.name
        for column in SOURCE_FIELDS
        if isinstance(column.dataType, StringType)
    ]
    # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    string_exprs = [
        (
            column.name
            if column.name in text_columns
            else f"CAST({column.name} + 0 AS STRING) AS {column.name}"
        )
        for column in SOURCE_FIELDS
    ]
    unpivoted = feed.selectExpr("run_date", *string_exprs).unpivot(
        "run_date", None, "column_name", "value"
    )
    is_text = F.col("column_name").isin(text_columns)
    return (
        unpivoted.groupBy("run_date", "column_name", "value")
        .count()
        .groupBy("run_date", "column_name")
        .agg(
            *alias_columns(
                row_count=F.sum("count"),
                null_count=F.expr("sum(if(value IS NULL, count, 0))"),
                distinct_count=F.count("value"),
                empty_count=F.when(is_text, F.expr("sum(if(value = '', count, 0))")),
                max_length=F.when(is_text, F.max(F.length("value"))),
            )
        )
    )


def amount_drift(
    feed: DataFrame, history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the population stability index (PSI) of amounts per batch and category against ``history``.

    Bin edges are the exact historical deciles. Add-one smoothing keeps the PSI defined when a bin is empty.
    """
    edges = {
        f"edge{k}": F.ceil(k * F.col("overall_count") / DRIFT_BINS)
        for k in range(1, DRIFT_BINS)
    }
    histogram = (
        history.filter(F.col("category").isin(*policy.categories))
        .groupBy("category", "amount")
        .count()
    )
    # Safe to broadcast: there is at most one row per policy category.
    deciles = F.broadcast(
        compute_order_statistics(checkpoint(histogram), ["category"], "amount", edges)
    )
    cumulative_counts = (
        filter_clean_rows(feed, policy)
        .join(deciles, "category", "left")
        .groupBy("run_date", "category")
        .agg(
            *alias_columns(
                tx_count=F.count("*"),
                batch=F.array(
                    *(F.count_if(F.col("amount") <= F.col(edge)) for edge in edges),
                    F.count("*"),
                ),
                stored=F.array(
                    *(F.max(f"{edge}_count") for edge in edges), F.max("overall_count")
                ),
            )
        )
    )
    psi_terms = F.zip_with(
        _compute_bin_shares("batch"),
        _compute_bin_shares("stored"),
        lambda p, q: (p - q) * F.log(p / q),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    return cumulative_counts.select(
        "run_date", "category", "tx_count", psi.alias("psi")
    )


def _compute_bin_shares(cumulative_col: str) -> Column:
    """Convert an array of cumulative bin counts to per-bin proportions with add-one smoothing."""
    return F.expr(
        f"transform({cumulative_col}, (through, i) ->"
        f" (through - coalesce(get({cumulative_col}, i - 1), 0) + 1) / (element_at({cumulative_col}, -1) + {DRIFT_BINS}))"
    )
