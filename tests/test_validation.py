"""Tests for business rules, the quality gate and quality metrics, with hand-computed expected results."""

import math

from tests.rows import DAY, day, feed, to_decimal, values
from txlake.config import Policy
from txlake.operators import quality, validation
from txlake.sources.feed import read_deliveries

VALIDATION_CASES = [
    ({}, []),
    ({"amount": 0.0}, ["non-positive amount (0.00)"]),
    ({"amount": -0.004}, ["non-positive amount (0.00)"]),
    ({"amount": 0.005}, []),
    ({"amount": math.nan}, ["missing amount"]),
    ({"amount": -1e10}, ["missing amount"]),
    ({"tx_id": ""}, ["missing tx_id"]),
    ({"tx_id": " ", "merchant": None, "user_id": None}, []),
    ({"category": "Food"}, ["unknown category (Food)"]),
    ({"category": "100%s"}, ["unknown category (100%s)"]),
    ({"category": None}, ["unknown category (null)"]),
    (
        {"amount": -5.0, "tx_id": None, "category": "crypto"},
        ["non-positive amount (-5.00)", "missing tx_id", "unknown category (crypto)"],
    ),
]


def test_every_failed_rule_is_listed_in_order(spark):
    df = feed(spark, [row for row, _ in VALIDATION_CASES]).withColumn(
        "issues", validation.failed_rule_messages(validation.build_business_rules())
    )
    assert [actual for _, actual in values(df, "arrival_seq", "issues")] == [
        expected for _, expected in VALIDATION_CASES
    ]


def test_every_input_row_is_either_clean_or_rejected(spark):
    df = feed(spark, [row for row, _ in VALIDATION_CASES])
    clean_seqs = values(validation.filter_clean_rows(df), "arrival_seq")
    rejected_seqs = values(
        validation.filter_rejected_rows(df, validation.build_business_rules()),
        "arrival_seq",
    )
    assert clean_seqs == [1, 4, 8]
    assert sorted(clean_seqs + rejected_seqs) == values(df, "arrival_seq")


def test_default_currency_applies_only_when_column_is_missing(spark):
    df = feed(spark, [{"currency": None}])
    assert values(validation.conform_to_schema(df), "currency") == [None]
    assert values(validation.conform_to_schema(df.drop("currency")), "currency") == [
        "PLN"
    ]
    assert values(
        validation.filter_storable_rows(df.drop("currency"), Policy(currency="EUR")),
        "currency",
    ) == ["EUR"]


def test_files_without_currency_column_default_to_home_currency(spark, tmp_path):
    df = feed(spark, [{"currency": None}])
    for name, input_df, expected in (
        ("with", df, None),
        ("without", df.drop("currency"), "PLN"),
    ):
        input_df.write.parquet(str(tmp_path / name))
        assert values(read_deliveries(spark, str(tmp_path / name)), "currency") == [
            expected
        ]


def test_accepted_categories_are_configurable(spark):
    df = feed(spark, [{"category": "food"}, {"category": "travel"}])
    assert values(
        validation.filter_clean_rows(df, Policy(categories=("travel",))), "category"
    ) == ["travel"]


def test_quality_gate_allows_exactly_ten_percent_rejects_and_empty_batch(spark):
    def make_batch(offset, valid_count, invalid_count):
        return [{"run_date": day(offset)}] * valid_count + [
            {"run_date": day(offset), "amount": 0.0}
        ] * invalid_count

    metrics_df = quality.compute_batch_metrics(
        feed(spark, make_batch(1, 9, 1) + make_batch(2, 8, 2) + make_batch(3, 0, 3)),
        expected_date=DAY,
    )
    columns = (
        "run_date",
        "total_count",
        "gate_reject_rate",
        "reject_rate",
        "gate_failed",
        "max_amount",
    )
    assert values(metrics_df, *columns) == [
        (DAY, 0, 0, 0, False, 0),
        (day(1), 9, to_decimal("0.1"), to_decimal("0.1111"), False, 10),
        (day(2), 8, to_decimal("0.2"), to_decimal("0.25"), True, 10),
        (day(3), 0, 1, 3, True, 0),
    ]


def test_category_repair_fixes_only_case_and_padding(spark):
    # Synthetic misspellings. The last two contain a Cyrillic letter and a non-breaking space.
    spellings = ["food", " FOOD\t", "Shopping", "healthcar", "fоod", "food "]
    repaired_df = validation.repair_miscategorised_rows(
        feed(spark, [{"category": text} for text in spellings])
    )
    assert values(repaired_df, "original_category", "category") == [
        (" FOOD\t", "food"),
        ("Shopping", "shopping"),
    ]
