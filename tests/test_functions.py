"""Edge-case tests for the money, date, text and z-score functions."""

import math
import random
import statistics
from datetime import date, time, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward import (
    BAD_AMOUNTS,
    BAD_DATES,
    EDGE_AMOUNTS,
    LARGEST_AMOUNT,
    AMOUNTS_AT_THRESHOLD,
)
from tests.rows import (
    DAY,
    make_amount_rows,
    feed,
    utc_timestamp,
    to_decimal,
    make_transactions_df,
    values,
)
from txlake.functions.dates import at_time, parse_iso_date, utc_date
from txlake.functions.moments import AMOUNT_MOMENTS
from txlake.functions.money import mean_amount, to_amount
from txlake.functions.text import fold_case_and_accents, pad_right, quote_sql_string
from txlake.operators.validation import build_business_rules, passes_rules


def evaluate(spark, column):
    return values(spark.range(1).select(column.alias("value")), "value")[0]


def test_rounding_and_amount_rules_match_decimal_arithmetic(spark):
    rng = random.Random(3)
    limits = [0.005, 9_999_999_999.995, -9_999_999_999.995]
    amounts = [*BAD_AMOUNTS, *EDGE_AMOUNTS]
    amounts += [
        math.nextafter(limit, direction)
        for limit in limits
        for direction in (math.inf, -math.inf)
    ]
    amounts += [
        round(rng.uniform(0, 10 ** rng.randrange(11)), 2) + 0.005 for _ in range(500)
    ]

    def round_amount(amount):
        if amount is None or not abs(amount) < 1e11:
            return None
        rounded = Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**10 else None

    df = feed(spark, make_amount_rows(*amounts)).select(
        "arrival_seq", to_amount("amount"), passes_rules(build_business_rules())
    )
    assert [row[1:] for row in values(df)] == [
        (round_amount(amount), (round_amount(amount) or 0) > 0) for amount in amounts
    ]


def test_mean_amount_avoids_double_rounding(spark):
    df = spark.range(20_001).select(
        F.expr("if(id < 10000, 1.01, 1.00)").cast("decimal(12,2)").alias("amount")
    )
    rounded_once, rounded_twice = df.agg(
        mean_amount(F.sum("amount"), F.count("*")), F.round(F.avg("amount"), 2)
    ).first()
    assert (rounded_once, rounded_twice) == (to_decimal("1.00"), to_decimal("1.01"))


def test_parses_only_valid_strict_iso_dates(spark):
    texts = {"2024-02-29", "0001-10-01"}
    for _ in range(2):
        edits = ("", " ", "\t", "\0", "T", "-", "+", "0", "3", "é")
        texts |= {
            text[:i] + edit + text[i + 1 :]
            for text in texts
            for i in range(11)
            for edit in edits
        }

    def is_valid_iso_date(text):
        try:
            return date.fromisoformat(text).isoformat() == text
        except ValueError:
            return False

    df = feed(spark, [{"tx_date": text} for text in (*BAD_DATES, *texts)])
    parsed = dict(
        values(df.select("tx_date", parse_iso_date("tx_date").alias("day")).dropna())
    )
    assert parsed == {
        text: date.fromisoformat(text) for text in texts if is_valid_iso_date(text)
    }


@pytest.mark.usefixtures("far_from_utc")
def test_timestamps_are_independent_of_session_time_zone(spark):
    assert evaluate(spark, at_time(F.lit(DAY), time(6, 30))) == utc_timestamp(
        minutes=30
    )
    assert (
        evaluate(
            spark, at_time(F.lit(DAY), time(7, tzinfo=timezone(timedelta(hours=1))))
        )
        == utc_timestamp()
    )
    assert evaluate(spark, utc_date(F.lit(utc_timestamp(hour=0)))) == DAY
    assert evaluate(spark, utc_date(F.timestamp_micros(F.lit(-1)))) == date(
        1969, 12, 31
    )


def test_amount_at_z_score_threshold_is_not_an_outlier(spark):
    moments_df = make_transactions_df(
        spark, make_amount_rows(*AMOUNTS_AT_THRESHOLD)
    ).agg(*AMOUNT_MOMENTS.of("amount"))
    result = moments_df.select(
        AMOUNT_MOMENTS.limit(2.5),
        AMOUNT_MOMENTS.exceeds("10.83", 2.5),
        AMOUNT_MOMENTS.exceeds("10.84", 2.5),
    ).first()
    assert tuple(result) == (to_decimal("10.83"), False, True)


@pytest.mark.parametrize(
    "sample", [[0.1] * 7, [LARGEST_AMOUNT, LARGEST_AMOUNT - 0.01] * 5, [1, 2, 4.5]]
)
def test_stddev_avoids_catastrophic_cancellation(spark, sample):
    sample = [to_decimal(f"{amount:.2f}") for amount in sample]
    moments_df = make_transactions_df(spark, make_amount_rows(*sample)).agg(
        *AMOUNT_MOMENTS.of("amount")
    )
    expected = float(statistics.stdev(sample))
    assert moments_df.select(AMOUNT_MOMENTS.deviation()).first()[0] == pytest.approx(
        expected, rel=1e-12, abs=0
    )


@pytest.mark.parametrize("count", [10**12, 10**16])
def test_computes_outlier_limit_when_exact_products_overflow(spark, count):
    moments_df = spark.sql(
        f"SELECT {count} AS tx_count, CAST({100 * count} AS DECIMAL(22, 2)) AS total_amount,"
        f" CAST({(100**2 + 2) * count} AS DECIMAL(35, 4)) AS sum_squares"
    )
    assert moments_df.select(AMOUNT_MOMENTS.limit(2.5)).first()[0] == to_decimal(
        "103.53"
    )


def test_case_and_accent_folding_is_consistent_across_unicode_forms(spark):
    spellings = ["Żółć Straße", "ŻÓŁĆ STRASSE", "Żółć Straße", "Ｚｏｌｃ strasse"]
    assert {
        evaluate(spark, fold_case_and_accents(F.lit(text))) for text in spellings
    } == {"zolc strasse"}


def test_pad_right_counts_characters_and_never_truncates(spark):
    assert evaluate(spark, pad_right(F.lit("🙂"), 3)) == "🙂  "
    assert evaluate(spark, pad_right(F.lit("long"), 3)) == "long"


def test_quoted_string_round_trips_through_sql_parser(spark):
    text = "it's a \\ path"
    assert spark.sql(f"SELECT {quote_sql_string(text)}").first()[0] == text
