"""Business rule configuration for the daily batch job."""

from dataclasses import dataclass
from datetime import time, timedelta
from decimal import Decimal

# Spending categories accepted by validation.
CATEGORIES = (
    "food",
    "transport",
    "entertainment",
    "shopping",
    "utilities",
    "healthcare",
)

# Default currency, thresholds and schedule. Times of day are UTC.
HOME_CURRENCY = "PLN"
MAX_REJECT_RATE = Decimal("0.10")
Z_THRESHOLD = 2.5
ALERT_THRESHOLD = 10
TOP_RANKS = 10
RUN_TIME = time(6, 0)
LOAD_SLA = timedelta(hours=2)


@dataclass(frozen=True)
class Policy:
    """Settings that a job applies to each batch.

    Attributes:
        categories: Categories accepted by validation (exact match).
        currency: Default for inputs without a currency column. Also printed in reports.
        max_reject_rate: A batch whose reject rate is strictly above this fails the quality gate.
        z_threshold: Amounts whose z-score within their category is strictly above this are flagged.
        alert_threshold: A daily count of flagged transactions strictly above this raises an alert.
        run_time: Time of day used to timestamp a run's output. Jobs never read the system clock,
            so rerunning a date produces the same rows.
    """

    categories: tuple[str, ...] = CATEGORIES
    currency: str = HOME_CURRENCY
    max_reject_rate: Decimal = MAX_REJECT_RATE
    z_threshold: float = Z_THRESHOLD
    alert_threshold: int = ALERT_THRESHOLD
    run_time: time = RUN_TIME


DEFAULT_POLICY = Policy()
