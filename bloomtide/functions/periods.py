"""Date ranges for job runs, and date expressions for grouping and partitioning."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Key = TypeVar("Key")


@dataclass(frozen=True, order=True)
class Period:
    """A date range, inclusive of both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period from {self.first} to {self.last} ends before it starts"
            )

    @classmethod
    def rest_of_month(cls, run_date: date) -> Period:
        """Return the period a monthly run covers: ``run_date`` through the end of that month."""
        _, days_in_month = calendar.monthrange(run_date.year, run_date.month)
        return cls(run_date, run_date.replace(day=days_in_month))

    @classmethod
    def until_yesterday(cls, start_date: date, run_date: date) -> Period:
        return cls(start_date, run_date - timedelta(days=1))

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def month(self) -> str:
        return f"{self.first:%Y-%m}"

    @property
    def first_ymd(self) -> str:
        return f"{self.first:%Y%m%d}"

    @property
    def last_ymd(self) -> str:
        return f"{self.last:%Y%m%d}"

    def days(self) -> Column:
        """Return an array column of every date in the period."""
        return F.sequence(F.lit(self.first), F.lit(self.last))


def shift_month(year_month: str, months: int) -> str:
    """Add ``months`` to a ``yyyy-MM`` string."""
    year, month = map(int, year_month.split("-"))
    year, month = divmod(year * 12 + month - 1 + months, 12)
    return f"{year:04}-{month + 1:02}"


def month_starts(first_month: date, last_month: date) -> tuple[date, ...]:
    """Return the first day of every month from ``first_month`` through ``last_month``."""
    month_diff = (
        (last_month.year - first_month.year) * 12 + last_month.month - first_month.month
    )
    if month_diff < 0:
        raise ValueError(
            f"the last month {last_month:%Y-%m} lies before the first, {first_month:%Y-%m}"
        )
    year_months = (
        shift_month(f"{first_month:%Y-%m}", offset) for offset in range(month_diff + 1)
    )
    return tuple(date.fromisoformat(f"{year_month}-01") for year_month in year_months)


def batch_by_size(
    period_sizes: Iterable[tuple[Key, int]], max_batch_size: int
) -> Iterator[list[Key]]:
    """Group consecutive periods into batches up to ``max_batch_size``; an oversized period gets its own batch."""
    batch: list[Key] = []
    batch_size = 0
    for period, size in period_sizes:
        if batch and batch_size + size > max_batch_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(period)
        batch_size += size
    if batch:
        yield batch


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``, avoiding a conversion through the session time zone."""
    return F.substring_index(F.col(date_col).cast("string"), "-", 2)


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number for window range frames over calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)
