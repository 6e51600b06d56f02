"""Date and timestamp expressions that are independent of the session time zone."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from txlake.functions.columns import ColumnOrName

SECONDS_PER_DAY = 86_400


def parse_iso_date(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string to a date, returning null if it is invalid.

    A plain cast would also accept padded strings, ``2024-1-5``, timestamps and the year 0.
    """
    format_check = (
        f"octet_length({column}) = 10 AND substr({column}, 5, 1) = '-' AND substr({column}, 8, 1) = '-'"
        f" AND substr({column}, 10) BETWEEN '0' AND '9' AND {column} >= '0001'"
    )
    return F.expr(f"if({format_check}, try_cast({column} AS DATE), NULL)")


def at_time(day: ColumnOrName, time_of_day: time) -> Column:
    """Combine ``day`` and ``time_of_day`` into a timestamp. A naive time is treated as UTC."""
    epoch_day_dt = datetime.combine(
        date(1970, 1, 1), time_of_day, time_of_day.tzinfo or UTC
    )
    return F.timestamp_seconds(
        F.unix_date(day).cast("long") * SECONDS_PER_DAY + int(epoch_day_dt.timestamp())
    )


def add_duration(instant: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Interval arithmetic would follow the session time zone's DST rules."""
    return F.timestamp_micros(F.unix_micros(instant) + duration // timedelta.resolution)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build a predicate that matches any of ``dates`` and supports partition pruning.

    Unlike ``isin``, this also works for the very early dates that upstream systems use as placeholders.
    """
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"{column} IN ({literals})" if literals else "false")


def map_date_to_number(column: str, numbers_by_date: Mapping[date, int]) -> Column:
    """Look up a date column in ``numbers_by_date``, returning null for unmapped dates."""
    map_entries = ", ".join(
        f"DATE '{day.isoformat()}', {number}" for day, number in numbers_by_date.items()
    )
    return F.expr(
        f"try_element_at(CAST(map({map_entries}) AS MAP<DATE, BIGINT>), {column})"
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(day, "month")


def daily_window(*keys: ColumnOrName) -> WindowSpec:
    """Return a window ordered by ``tx_date`` whose ``rangeBetween`` offsets are calendar days.

    Use it on one row per key and date, so that even a hot key's partition is bounded by the number of days.
    """
    return Window.partitionBy(*keys).orderBy(F.unix_date("tx_date"))
