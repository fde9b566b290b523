"""Run dates, rolling cutoffs and calendar buckets.

Cutoffs are computed once per run on the driver and enter plans as typed
``timestamp_ntz`` literals, so Catalyst can fold them and push the comparison
into the Parquet scan.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_datetime(value: datetime | date | str) -> datetime:
    """Accept a datetime, a date (midnight) or an ISO string."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value))


def minus_months(value: datetime, months: int) -> datetime:
    """Subtract calendar months, clamping the day to the end of the month.

    30 November 2021 minus 9 months is 28 February 2021.
    """
    total = value.year * 12 + (value.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(value.day, calendar.monthrange(year, month)[1])
    return value.replace(year=year, month=month, day=day)


def minus_days(value: datetime, days: int) -> datetime:
    return value - timedelta(days=days)


def midnight(value: datetime) -> datetime:
    return datetime(value.year, value.month, value.day)


def ts_lit(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal for comparisons with wall-clock columns."""
    text = to_datetime(value).isoformat(sep=" ")
    return F.lit(text).cast(T.TimestampNTZType())


def date_lit(value: date | str) -> Column:
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(str(value)).cast(T.DateType())


def week_start(col: Column | str) -> Column:
    """The Monday on or before the column's calendar date, as a date."""
    return F.trunc(F.to_date(col), "week")


def hour_start(col: Column | str) -> Column:
    """A wall-clock timestamp truncated to the hour, kept as
    ``timestamp_ntz`` (``date_trunc`` would pass through the session zone)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def utc_date_of_epoch(seconds: Column | str) -> Column:
    """The UTC calendar date of epoch seconds, whatever the session zone."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(c / 86400).cast("int"))


def month_start(col: Column | str) -> Column:
    return F.trunc(F.to_date(col), "month")


def monday_on_or_after(day: date) -> date:
    return day + timedelta(days=(7 - day.weekday()) % 7)


def week_range_bounds(start: date, end: date) -> tuple[datetime, datetime]:
    """Timestamp bounds equivalent to ``week_start(ts) BETWEEN start AND end``.

    A row's week lies in the range exactly when its time is at or after the
    first Monday on or after ``start`` and before the Monday that follows the
    week holding ``end``. The bounds let the scan skip data by ``created_at``.
    """
    first = monday_on_or_after(start)
    last_week = end - timedelta(days=end.weekday())
    stop = last_week + timedelta(days=7)
    return datetime(first.year, first.month, first.day), datetime(stop.year, stop.month, stop.day)


def year_bounds(year: int) -> tuple[datetime, datetime]:
    return datetime(year, 1, 1), datetime(year + 1, 1, 1)
