"""Test merchant entity resolution. The names are synthetic and the misspellings are intentional."""

import itertools
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.rows import make_transactions_df, values, write_snapshot
from txlake.operators.names import resolve_merchants
from txlake.queries.customers import resolved_merchant_leaderboard
from txlake.sources.snapshot import read_transactions


def resolve(spark, tx_counts: dict[str | None, int]) -> dict[str, str]:
    df = make_transactions_df(
        spark,
        [{"merchant": name} for name, count in tx_counts.items() for _ in range(count)],
    )
    return dict(values(resolve_merchants(df), "merchant", "canonical_merchant"))


def make_name_variants(name: str) -> list[str]:
    return [
        name.upper(),
        f"  {name} ",
        unicodedata.normalize("NFD", name),
        f"POS*{name}",
        name + "".join(f" till/{i}" for i in range(400)),
        name[:3] + name[4:],
        name[:2] + name[1:],
        name[0] + name[2] + name[1] + name[3:],
        f"SQ *{name[:4]}x{name[5:]}".upper(),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_name_variants_resolve_to_canonical_names(spark, request, large):
    if large:
        request.getfixturevalue("nothing_fits_in_memory")
    rng = random.Random(6)
    stems = [
        "".join(parts).title()
        for parts in itertools.permutations(["żar", "mło", "ćwi", "bek", "sun"], 3)
    ]
    canonical_names = [
        f"{stem} {rng.choice(['Bakery', '& Sons', 'Fuel 12'])}"
        for stem in rng.sample(stems, 25)
    ]
    expected = {
        variant: name
        for name in canonical_names
        for variant in [*make_name_variants(name), name]
    }
    assert (
        resolve(
            spark,
            {
                variant: 12 if variant == name else 1
                for variant, name in expected.items()
            },
        )
        == expected
    )


def test_distinct_merchants_with_similar_names_are_not_merged(spark):
    tx_counts = {
        "Harbour Fuel 10231": 50,
        "Harbour Fuel 10232": 1,
        "Harbour Fuel": 1,
        "Marlow Bakery": 20,
        "Barlow Bakery": 15,
        "Bolt": 50,
        "Colt": 1,
        "???": 3,
        "🙂": 1,
    }
    assert resolve(spark, {**tx_counts, None: 2, "": 2, " ": 2}) == {
        name: name for name in tx_counts
    }


@pytest.mark.parametrize("times", [1, 3])
def test_prefix_and_typo_matching_uses_relative_frequency(spark, times):
    merged = {"Ldil": "Lidl", "POS*Lidl": "Lidl", "Harbor Fuel": "Harbour Fuel"}
    canonical_counts = {
        "UBER *TRIP": 1,
        "BOLT *TRIP": 9,
        "Lidl": 50,
        "Harbour Fuel": 3,
        "Marlow Bakery": 2,
        "Barlow Bakery": 2,
    }
    tx_counts = {
        name: times * count
        for name, count in (dict.fromkeys(merged, 1) | canonical_counts).items()
    }
    assert resolve(spark, tx_counts) == merged | {
        name: name for name in canonical_counts
    }


def test_merchant_totals_reconcile_with_transactions(spark, small_snapshot):
    transactions_df = read_transactions(spark, small_snapshot)
    result = resolve_merchants(transactions_df).toPandas()
    merchants = result[result.match_kind == "canonical"]
    expected_count, expected_total = (
        transactions_df.filter("trim(merchant) <> ''")
        .agg(F.count("*"), F.sum("amount"))
        .first()
    )

    assert result.merchant.is_unique
    assert set(result.canonical_merchant) == set(merchants.merchant)
    assert (merchants.merchant_tx_count.sum(), merchants.merchant_total.sum()) == (
        expected_count,
        expected_total,
    )
    assert merchants.spelling_count.sum() == len(result) > len(merchants)


def test_leaderboard_aggregates_name_variants_before_ranking(spark, tmp_path):
    merchant_names = (
        ["Harbour Fuel"] * 3
        + ["HARBOUR FUEL", "Harbor Fuel"]
        + ["Corner Shop"] * 4
        + [" ", None]
    )
    rows = [{"merchant": name, "user_id": i} for i, name in enumerate(merchant_names)]
    leaderboard_df = resolved_merchant_leaderboard(
        spark, write_snapshot(tmp_path, raw_transactions=rows)
    )
    assert values(leaderboard_df, "rank", "merchant", "total_amount", "user_count") == [
        (1, "Harbour Fuel", 50, 5),
        (2, "Corner Shop", 40, 4),
        (3, " ", 10, 1),
    ]
