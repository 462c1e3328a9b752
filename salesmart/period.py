"""Calendar date ranges used to select orders for loads and slices."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.dates import wall_clock

_PERIOD_PATTERN = re.compile(r"(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?")


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` through ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"A period cannot end on {self.last}, before its start {self.first}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        """Create a period covering a single day."""
        return cls(day, day)

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a year, month or day in ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` format."""
        match = _PERIOD_PATTERN.fullmatch(text)
        if not match:
            raise ValueError(f"Expected yyyy, yyyy-MM or yyyy-MM-dd, got {text!r}")
        year, month, day = (
            None if part is None else int(part) for part in match.groups()
        )
        if month is None:
            return cls(date(year, 1, 1), date(year, 12, 31))
        if day is None:
            return cls(
                date(year, month, 1),
                date(year, month, calendar.monthrange(year, month)[1]),
            )
        return cls.day(date(year, month, day))

    @property
    def end(self) -> date:
        """The exclusive end date, one day after ``last``."""
        return self.last + timedelta(days=1)

    @property
    def months(self) -> frozenset[str]:
        """The months that overlap the period, as ``yyyy-MM``."""
        first, last = (12 * day.year + day.month - 1 for day in (self.first, self.last))
        return frozenset(
            f"{n // 12:04d}-{n % 12 + 1:02d}" for n in range(first, last + 1)
        )

    def contains(self, time_col: str) -> Column:
        """Build a range predicate for timestamps in the period, suitable for predicate pushdown."""
        return (F.col(time_col) >= wall_clock(self.first)) & (
            F.col(time_col) < wall_clock(self.end)
        )
