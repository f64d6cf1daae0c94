"""Single source of truth for reporting periods such as "the last 30 days" or "last quarter"."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

from stocktide.functions.numeric import ColumnOrName, column

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` through ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"the period {self} ends before it begins")

    def __str__(self) -> str:
        return f"{self.first}/{self.last}"

    @classmethod
    def fromisoformat(cls, text: str) -> "Period":
        """Parse an ISO date interval such as ``2025-07-01/2025-09-30``."""
        first, _, last = text.partition("/")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @property
    def end(self) -> date:
        """The exclusive end date, one day after ``last``."""
        return self.last + ONE_DAY

    @property
    def length(self) -> int:
        """The number of days in the period."""
        return (self.end - self.first).days

    def days(self) -> list[date]:
        """Return all dates in the period."""
        return [self.first + timedelta(days=offset) for offset in range(self.length)]

    def holds(self, day: ColumnOrName) -> Column:
        """Check whether a date column is within the period. The bounds are literals, so scans can skip files."""
        return column(day).between(self.first, self.last)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def months_between(first: date, last: date) -> int:
    """Return the number of calendar months from ``first`` to ``last``, ignoring the day of the month."""
    return (last.year - first.year) * 12 + last.month - first.month


def months(day: date, first_offset: int, last_offset: int) -> Period:
    """Return a period of full calendar months, given inclusive offsets from the month containing ``day``."""
    return Period(
        month_start(day, first_offset), month_start(day, last_offset + 1) - ONE_DAY
    )


def this_month(day: date) -> Period:
    """Return the full month containing ``day``, including its remaining days."""
    return months(day, 0, 0)


def quarter(day: date, offset: int = 0) -> Period:
    """Return the calendar quarter containing ``day``, shifted by ``offset`` quarters."""
    month_offset = 3 * offset - (day.month - 1) % 3
    return months(day, month_offset, month_offset + 2)


def trailing_days(day: date, count: int) -> Period:
    """Return the period covering ``day`` and the preceding ``count`` days (``count + 1`` dates in total)."""
    return Period(day - timedelta(days=count), day)


def full_weeks_before(day: date, count: int) -> Period:
    """Return the last ``count`` Monday-to-Sunday weeks that ended before ``day``."""
    monday = day - timedelta(days=day.weekday())
    return Period(monday - timedelta(weeks=count), monday - ONE_DAY)


def month_elapsed_fraction(day: date) -> float:
    """Return the fraction of the month elapsed at the end of ``day``."""
    return day.day / this_month(day).length
