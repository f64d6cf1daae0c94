"""Date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.functions.numeric import ColumnOrName, column


def trunc_month(day: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(column(day).cast("date"), "month")


def trunc_quarter(day: ColumnOrName) -> Column:
    """Truncate to the first day of the calendar quarter."""
    return F.trunc(day, "quarter")


def trunc_week(day: ColumnOrName) -> Column:
    """Truncate to the start of the week (Monday)."""
    return F.trunc(column(day).cast("date"), "week")


def months_since(origin: date, day: ColumnOrName) -> Column:
    """Return the calendar month offset of ``day`` from ``origin``, negative for earlier months."""
    return F.year(day) * 12 + F.month(day) - (origin.year * 12 + origin.month)


def weeks_since(monday: date, day: ColumnOrName) -> Column:
    """Return the number of weeks from ``monday`` to ``day``, rounded down and negative for earlier dates."""
    return F.floor(F.datediff(day, F.lit(monday)) / 7).cast("int")


def iso_year(day: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, which is the year of the week's Thursday."""
    return F.year(F.date_add(trunc_week(day), 3))


def month_name(day: ColumnOrName) -> Column:
    """Format a date as month name and year, such as ``November 2025``."""
    return F.date_format(day, "MMMM yyyy")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a timestamp without time zone."""
    return F.lit(day).cast("timestamp_ntz")


def trunc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    day = column(timestamp).cast("date").cast("timestamp_ntz")
    return day + F.make_dt_interval(hours=F.hour(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision."""
    return (column(end) - column(start)).cast("decimal(18,6)")
