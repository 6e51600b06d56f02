"""Exact decimal arithmetic for monetary amounts. Results are rounded once, half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from txlake.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(22, 2)
SHARE_TYPE = DecimalType(6, 4)
RATE_TYPE = DecimalType(18, 4)

# The smallest value that rounds to 0.01, and the smallest that overflows AMOUNT_TYPE when rounded to cents.
HALF_CENT = 0.005
_AMOUNT_OVERFLOW_THRESHOLD = 9_999_999_999.995


def fits_amount_type(column: str) -> Column:
    """Return whether an input value fits ``AMOUNT_TYPE`` after rounding. False for null and NaN."""
    # Spark orders NaN above every number, so NaN fails this comparison too.
    return F.col(column).isNotNull() & (F.abs(column) < _AMOUNT_OVERFLOW_THRESHOLD)


def to_amount(column: str) -> Column:
    """Round a double to cents by its decimal representation, so 2.675 gives 2.68. Null if it does not fit.

    A cast gives the same result by converting each value to a string, at ten times the cost. It is
    enough to compare against the double nearest to the half cent, since that double prints as the half cent.
    """
    whole_cents = f"floor(abs({column}) * 100)"
    rounded_cents = (
        f"{whole_cents} + int(abs({column}) >= ({whole_cents} + 0.5D) / 100)"
    )
    return F.when(
        fits_amount_type(column),
        F.expr(f"if({column} < 0, -1, 1) * ({rounded_cents}) * 0.01").cast(AMOUNT_TYPE),
    )


def mean_amount(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean rounded to cents, or null if the count is zero.

    Spark's ``avg`` of decimals is already rounded to six places, so rounding it again can be off
    by a cent. Dividing the sum by the count keeps enough decimal places to round safely.
    """
    return ratio(total, count, AMOUNT_TYPE)


def ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    result_type: DecimalType = SHARE_TYPE,
) -> Column:
    """Divide totals or counts and round to ``result_type``, returning null if ``denominator`` is zero."""
    return F.try_divide(as_column(numerator).cast(TOTAL_TYPE), denominator).try_cast(
        result_type
    )
