"""Validation rules for raw input rows and conversion to the storage schema."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.config import DEFAULT_POLICY, Policy
from txlake.functions.columns import ColumnOrName, as_column
from txlake.functions.dates import at_time, parse_iso_date
from txlake.functions.money import HALF_CENT, fits_amount_type, to_amount
from txlake.functions.text import ascii_lower, is_non_empty


class Rule(NamedTuple):
    """A row-level validation rule. ``broken`` must never be null, or invalid rows would go undetected."""

    name: str
    broken: Column
    message: Column


def build_business_rules(policy: Policy = DEFAULT_POLICY) -> list[Rule]:
    """Build the rules that a clean row must pass, in the order their failure messages are reported."""
    has_amount = fits_amount_type("amount")
    category = F.col("category")
    return [
        Rule("missing_amount", ~has_amount, F.lit("missing amount")),
        Rule(
            "non_positive_amount",
            has_amount & (F.col("amount") < HALF_CENT),
            F.format_string(
                "non-positive amount (%s)", to_amount("amount").cast("string")
            ),
        ),
        Rule("missing_tx_id", ~is_non_empty("tx_id"), F.lit("missing tx_id")),
        Rule(
            "unknown_category",
            category.isNull() | ~category.isin(*policy.categories),
            F.format_string("unknown category (%s)", category),
        ),
    ]


def build_storage_rules(policy: Policy = DEFAULT_POLICY) -> list[Rule]:
    """Build the rules that a row must pass to be stored: the business rules plus required-column checks."""
    return [
        *build_business_rules(policy),
        Rule("missing_user_id", F.isnull("user_id"), F.lit("missing user_id")),
        Rule("missing_currency", F.isnull("currency"), F.lit("missing currency")),
        Rule(
            "unusable_tx_date",
            F.isnull(parse_iso_date("tx_date")),
            F.format_string("unusable tx_date (%s)", "tx_date"),
        ),
    ]


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes all of ``rules``."""
    return ~reduce(or_, (rule.broken for rule in rules))


def failed_rule_messages(rules: Sequence[Rule]) -> Column:
    """Return an array of messages for the rules that a row fails."""
    return F.array_compact(
        F.array(*(F.when(rule.broken, rule.message) for rule in rules))
    )


def exceeds_reject_rate(
    rejected_count: ColumnOrName, total_count: ColumnOrName, max_reject_rate: Decimal
) -> Column:
    """Return whether the unrounded reject rate is strictly greater than ``max_reject_rate``."""
    return as_column(rejected_count) > as_column(total_count) * F.lit(
        Decimal(str(max_reject_rate))
    )


def with_default_currency(df: DataFrame, currency: str) -> DataFrame:
    """Add a default ``currency`` column if the input has none. Existing nulls are not filled."""
    return (
        df if "currency" in df.columns else df.withColumn("currency", F.lit(currency))
    )


def conform_to_schema(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Cast raw rows to the storage types. Values that cannot be cast become null."""
    return with_default_currency(df, policy.currency).withColumns(
        {
            "amount": to_amount("amount"),
            "tx_date": parse_iso_date("tx_date"),
            "ingested_at": at_time("run_date", policy.run_time),
        }
    )


def with_clean_flag(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Conform all rows to the schema, with ``is_clean`` marking those that pass the business rules."""
    return conform_to_schema(
        df.withColumn("is_clean", passes_rules(build_business_rules(policy))), policy
    )


def filter_clean_rows(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the rows that pass the business rules, conformed to the schema."""
    return conform_to_schema(
        df.filter(passes_rules(build_business_rules(policy))), policy
    )


def filter_storable_rows(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the rows that pass the transaction table's storage rules, conformed to the schema."""
    return conform_to_schema(
        with_default_currency(df, policy.currency).filter(
            passes_rules(build_storage_rules(policy))
        ),
        policy,
    )


def filter_rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any rule, keeping their raw values and adding failure messages as ``issues``."""
    return df.filter(~passes_rules(rules)).withColumn(
        "issues", failed_rule_messages(rules)
    )


def repair_miscategorised_rows(
    df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Repair, conform and return the rows that fail only on their category's case or surrounding whitespace."""
    unknown_category_rows = df.filter(~F.col("category").isin(*policy.categories))
    normalised_category = ascii_lower(F.btrim("category", F.lit(" \t")))
    return filter_storable_rows(
        unknown_category_rows.withColumns(
            {"original_category": F.col("category"), "category": normalised_category}
        ),
        policy,
    )
