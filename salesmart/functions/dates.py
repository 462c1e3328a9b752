"""Date and time functions for timezone-naive timestamps (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
_SATURDAY = 5
_EPOCH = date(1970, 1, 1)


def wall_clock(value: date) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_instant(time: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to a ``timestamp``, interpreting it as UTC."""
    return F.timestamp_seconds(
        (as_column(time) - wall_clock(_EPOCH)).cast("decimal(20,6)")
    )


def from_utc_instant(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    seconds = F.unix_micros(instant).cast("decimal(19,0)") / 1_000_000
    return wall_clock(_EPOCH) + F.make_dt_interval(secs=seconds)


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def day_key(time: ColumnOrName) -> Column:
    """Format a timestamp as a ``yyyyMMdd`` string."""
    return F.replace(day_of(time).cast("string"), F.lit("-"), F.lit(""))


def month_key(time: ColumnOrName) -> Column:
    """Format a timestamp as a ``yyyy-MM`` string."""
    return F.substring_index(day_of(time).cast("string"), "-", 2)


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(time), "month")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def calendar_parts(time: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension attributes of a timestamp.

    ``week_number`` is the ISO week, but ``year`` is the calendar year. ``is_weekend`` is 0 for a
    null timestamp.
    """
    day = day_of(time)
    return {
        "day": F.dayofmonth(day),
        "month": F.month(day),
        "year": F.year(day),
        "quarter": F.quarter(day),
        "week_number": F.weekofyear(day),
        "is_weekend": F.when(F.weekday(day) >= _SATURDAY, 1).otherwise(0),
    }
