"""Inclusive date ranges, the unit in which the data marts are loaded."""

from __future__ import annotations

import calendar
from collections.abc import Collection, Set
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive.

    A period derived from fact data also stores the distinct fact dates in ``in_use``. Lookups are
    built only for those dates, so a mistyped year adds one day rather than thousands of years.
    """

    first: date
    last: date
    in_use: frozenset[date] | None = field(default=None, compare=False, repr=False)

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"the period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def day(cls, day: date) -> Period:
        """Return a single-day period."""
        return cls(day, day)

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month containing ``day``."""
        _, days_in_month = calendar.monthrange(day.year, day.month)
        return cls(day.replace(day=1), day.replace(day=days_in_month))

    @classmethod
    def month_before(cls, day: date) -> Period:
        """Return the calendar month before the one containing ``day``."""
        return cls.month_of(day.replace(day=1) - ONE_DAY)

    @classmethod
    def spanning(cls, df: DataFrame, column: str) -> Period:
        """Scan a date column and return the shortest period covering its non-null values."""
        return cls.around(collect_distinct_days(df.dropna(subset=[column]), column))

    @classmethod
    def around(cls, days: Collection[date]) -> Period:
        """Return the shortest period covering ``days``, defaulting to today if there are none."""
        return (
            cls(min(days), max(days), frozenset(days))
            if days
            else cls.day(date.today())
        )

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    def days(self) -> list[date]:
        """Return all dates in the period in ascending order."""
        return [
            self.first + n * ONE_DAY for n in range((self.last - self.first).days + 1)
        ]

    def month_ends(self) -> list[date]:
        """Return the month-end dates in the period."""
        return [day for day in self.days() if day == Period.month_of(day).last]

    def holds(self, column: str) -> Column:
        """Return a predicate that is true when a date column falls within the period."""
        return expr(f"{column} BETWEEN DATE'{self.first}' AND DATE'{self.last}'")

    def overlaps(self, start_column: str, end_column: str) -> Column:
        """Return a predicate that is true when the range between two columns overlaps the period."""
        return expr(
            f"{start_column} <= DATE'{self.last}' AND {end_column} >= DATE'{self.first}'"
        )


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates, sorted. The result size is bounded by the calendar."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def group_consecutive_days(days: Set[date]) -> list[Period]:
    """Group dates into maximal periods of consecutive days, in ascending order."""
    start_dates = sorted(day for day in days if day - ONE_DAY not in days)
    end_dates = sorted(day for day in days if day + ONE_DAY not in days)
    return [
        Period(start, end) for start, end in zip(start_dates, end_dates, strict=True)
    ]
