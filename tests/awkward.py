"""Synthetic snapshot data covering edge cases allowed by the table contracts. Corrupted text is intentional."""

import json
import math
import random
from datetime import date, timedelta
from txlake.config import CATEGORIES

HOT_USER = 7
LARGEST_AMOUNT = 9_999_999_999.99

# The last amount is exactly 2.5 sample standard deviations above the mean; with doubles it rounds slightly higher.
AMOUNTS_AT_THRESHOLD = (10.13, 10.23, 10.23, 10.23, 10.33, 10.33, 10.33, 10.33, 10.83)

USERS = (HOT_USER,) * 6 + (-3, 0, 2**62, *range(10, 19))
MERCHANTS = ("Hub",) * 5 + (
    None,
    "",
    " ",
    "  ",
    "hub",
    "Hub ",
    "Żółw",
    "Żółw",
    "🙂 Café",
    "x" * 2500,
    "A|B",
)
INVALID_CATEGORIES = (
    None,
    "",
    "Food",
    "food ",
    "\tFOOD",
    "fооd",
    "a rather long category",
    "🙂",
    "～",
    "null",
)
CURRENCIES = ("PLN",) * 8 + ("pln", " PLN ", "", "EUR", "ßx")
BAD_AMOUNTS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -5.0,
    0.004,
    -0.004,
    -0.005,
    1e10,
    9999999999.995,
    1e300,
)
EDGE_AMOUNTS = (0.005, 1.005, 2.675, 1e7, 9_999_999_999.994)
BAD_DATES = (
    *(None, "", "2024-02-30", "0000-01-01"),
    *("2024-2-3", " 2024-02-26", "2024-02-26\n", "2024-02-26T00:00", "٢٠٢٤-02-26"),
)


def _random_amount(rng: random.Random) -> float:
    return rng.choice([10.0, 10.0, 19.99, round(rng.lognormvariate(3, 1.3) + 0.01, 2)])


def _random_feed_row(rng: random.Random, run_date: date, tx_id: str | None) -> dict:
    return {
        "tx_id": tx_id,
        "user_id": rng.choice(USERS),
        "amount": (
            rng.choice(EDGE_AMOUNTS[:3]) if rng.random() < 0.1 else _random_amount(rng)
        ),
        "currency": rng.choice(CURRENCIES),
        "merchant": rng.choice(MERCHANTS),
        "category": rng.choice(["food"] * 6 + list(CATEGORIES)),
        "tx_date": str(
            run_date + timedelta(days=rng.choice([0] * 8 + [-42, -7, -1, 1]))
        ),
    }
