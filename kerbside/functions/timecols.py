"""Time and date column expressions of the register's rules.

All of them are native Spark expressions, so they stay inside whole-stage
code generation. The session time zone is UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_seconds(ts: Column) -> Column:
    """An event time in UTC, truncated to whole seconds."""
    return F.date_trunc("second", ts.cast("timestamp"))


def event_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(ts)


def plus_days(ts: Column, days: int) -> Column:
    """Add whole days, keeping the time of day (a payment deadline)."""
    return ts + F.make_dt_interval(days=F.lit(days))


def plus_hours(ts: Column, hours: int) -> Column:
    """Add whole hours (a session's expiry)."""
    return ts + F.make_dt_interval(hours=F.lit(hours))


def permit_expiry(day: Column) -> Column:
    """A permit started on ``day`` ends on 1 February of the following year."""
    return F.make_date(F.year(day) + 1, F.lit(2), F.lit(1))


def years_after(day: Column, years: int) -> Column:
    """The same month and day ``years`` later; 29 February rolls to 1 March.

    ``add_months`` would clamp to 28 February, so the day offset is added to
    the first of the target month instead.
    """
    first_of_month = F.trunc(day, "month")
    return F.date_add(F.add_months(first_of_month, 12 * years), F.dayofmonth(day) - 1)


def midnight_of(instant: dt.datetime) -> dt.datetime:
    return dt.datetime(instant.year, instant.month, instant.day)


def month_bounds(instant: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the month of ``instant`` and of the month after it."""
    start = dt.datetime(instant.year, instant.month, 1)
    end = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, end


def in_range(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """Half-open ``[start, end)`` test, written as a range so Parquet filters push down."""
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def as_timestamp(day: Column) -> Column:
    """A date as the timestamp of its UTC midnight."""
    return day.cast("timestamp")


def month_start(ts: Column) -> Column:
    """The first day of the UTC month of ``ts``, as a date."""
    return F.trunc(ts.cast("date"), "month")
