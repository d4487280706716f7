"""Calendar arithmetic on dates and timezone-naive timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, dayofmonth, month, trunc, year

from starmart.functions import ColumnLike, as_column


def day_of(timestamp: ColumnLike) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_key(timestamp: ColumnLike) -> Column:
    """Return the month as a ``yyyyMM`` integer key."""
    return year(timestamp) * 100 + month(timestamp)


def date_key(timestamp: ColumnLike) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return month_key(timestamp) * 100 + dayofmonth(timestamp)


def month_columns(timestamp: ColumnLike) -> dict[str, Column]:
    """Return the ``year`` and ``month`` partition columns."""
    return {"year": year(timestamp), "month": month(timestamp)}


def month_start(timestamp: ColumnLike) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(timestamp), "month")


def week_start(timestamp: ColumnLike) -> Column:
    """Return the first day of the week (Monday)."""
    return trunc(day_of(timestamp), "week")


def month_offset(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the month boundaries from ``start`` to ``end``: 31 January to 1 February is 1."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(day_of(end), day_of(start))
