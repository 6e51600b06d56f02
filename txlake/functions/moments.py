"""Mean, standard deviation and z-score computed from exact sums."""

from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Column names for a group's count, sum and sum of squares.

    The sums are decimals, so they can be merged across partitions, days and micro-batches without
    rounding error. Equal amounts have a standard deviation of exactly zero, and a z-score equal to
    a threshold is never flagged because of floating-point error. Every ``value`` argument is a
    column name or a SQL expression.
    """

    count: str = "tx_count"
    total: str = "total_amount"
    squares: str = "sum_squares"

    @classmethod
    def prefixed(cls, prefix: str) -> "Moments":
        """Return prefixed column names for a second set of moments in the same DataFrame."""
        return cls(f"{prefix}_count", f"{prefix}_total", f"{prefix}_squares")

    @property
    def names(self) -> tuple[str, str, str]:
        """The count, sum and sum-of-squares column names."""
        return astuple(self)

    def of(self, value: str) -> list[Column]:
        """Return the count, sum and sum-of-squares aggregates of a decimal value, ignoring nulls."""
        return [
            F.expr(f"count({value}) AS {self.count}"),
            F.expr(f"sum({value}) AS {self.total}"),
            F.expr(f"sum(({value}) * ({value})) AS {self.squares}"),
        ]

    def mean(self) -> Column:
        """Return the unrounded mean."""
        return F.expr(self._mean)

    def deviation(self) -> Column:
        """Return the sample standard deviation, or null for fewer than two values."""
        return F.expr(self._deviation)

    def z_score(self, value: str) -> Column:
        """Return the value's z-score, or null if the standard deviation is zero or null."""
        return F.expr(self._z_score(value))

    def exceeds(self, value: str, threshold: float) -> Column:
        """Return whether the value's z-score is strictly above ``threshold``. Never null."""
        return F.expr(self._exceeds(value, threshold))

    def limit(self, threshold: float) -> Column:
        """Return the largest amount, to the cent, whose z-score is at most ``threshold``; null if none can exceed it.

        Computing this cutoff once per group reduces the check to a single comparison per row.
        """
        rounded_cutoff = f"CAST({self._mean} + {threshold} * nullif({self._deviation}, 0) AS DECIMAL(16, 2))"
        return F.expr(
            f"{rounded_cutoff} - if({self._exceeds(rounded_cutoff, threshold)}, 0.01, 0.00)"
        )

    @property
    def _exact_count(self) -> str:
        return f"CAST({self.count} AS DECIMAL(18, 0))"

    @property
    def _mean(self) -> str:
        return f"try_divide(double({self.total}), {self.count})"

    @property
    def _spread(self) -> str:
        """Exact SQL expression for ``n * (n - 1) * variance``; null if it overflows 38 digits."""
        return f"(try_multiply({self.count}, {self.squares}) - try_multiply({self.total}, {self.total}))"

    @property
    def _deviation(self) -> str:
        n = f"double({self.count})"
        scaled_variance = f"coalesce(double({self._spread}), abs({n} * {self.squares} - pow({self.total}, 2)))"
        return f"sqrt(try_divide({scaled_variance}, {n} * ({n} - 1)))"

    def _excess(self, value: str) -> str:
        """Return an exact SQL expression for ``n * (value - mean)``."""
        return f"({self._exact_count} * ({value}) - {self.total})"

    def _z_score(self, value: str) -> str:
        return f"try_divide(double({self._excess(value)}), {self.count} * {self._deviation})"

    def _exceeds(self, value: str, threshold: float) -> str:
        """Build ``z > threshold`` exactly by squaring and cross-multiplying; fall back to doubles on overflow."""
        if threshold < 0:
            raise ValueError(f"a z-score threshold cannot be negative: {threshold}")
        threshold_sq = Fraction(str(threshold)) ** 2
        scaled_diff = self._excess(value)
        n = self._exact_count
        left = f"try_multiply(try_multiply({scaled_diff}, {scaled_diff}), try_multiply({n} - 1, {threshold_sq.denominator}))"
        right = f"try_multiply(nullif({self._spread}, 0), try_multiply({n}, {threshold_sq.numerator}))"
        return f"if({scaled_diff} > 0, coalesce({left} > {right}, {self._z_score(value)} > {threshold}, false), false)"


AMOUNT_MOMENTS = Moments()
