"""Time helpers: trip minutes, month keys and month windows.

Event times are wall-clock ``timestamp_ntz``; system times (load time,
validity) are UTC instants.  Literals are built from text so the result
does not depend on the Python process's or the session's time zone, and
they fold to constants that reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, truncated toward zero (119 s -> 1, -90 s -> -1)."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def year_month(c: Column | str) -> Column:
    """Timestamp or date to its ``yyyy-MM`` key."""
    return F.date_format(_col(c), "yyyy-MM")


def lagged_month(c: Column | str, lag: int = 2) -> Column:
    """``yyyy-MM`` of the month ``lag`` months before the date in ``c``."""
    return F.date_format(F.add_months(F.trunc(_col(c), "MM"), -lag), "yyyy-MM")


def lagged_month_start(c: Column | str, lag: int = 2) -> Column:
    """First day of the month ``lag`` months before the date in ``c``."""
    return F.add_months(F.trunc(_col(c), "MM"), -lag)


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A wall-clock ``timestamp_ntz`` literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def instant(value: str | dt.datetime) -> Column:
    """A UTC instant as a ``timestamp`` literal.

    Naive values and text without an offset are read as UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    text = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00:00")
    return F.lit(text).cast("timestamp")


def month_of(as_of: str | dt.date, lag: int = 0) -> str:
    """``yyyy-MM`` of the month ``lag`` months before ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10]) if len(as_of) > 7 else dt.date.fromisoformat(as_of + "-01")
    index = as_of.year * 12 + (as_of.month - 1) - lag
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def next_month(month: str, step: int = 1) -> str:
    year, mon = int(month[:4]), int(month[5:7])
    index = year * 12 + (mon - 1) + step
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open window ``[first instant, next month's first instant)`` of a month."""
    start = dt.datetime.fromisoformat(month + "-01")
    end = dt.datetime.fromisoformat(next_month(month) + "-01")
    return start, end


def months_between(start: str | dt.date, end: str | dt.date) -> list[str]:
    """``yyyy-MM`` of every month that ``[start, end)`` touches."""
    month, last = month_of(str(start)), dt.datetime.fromisoformat(str(end)) - dt.timedelta(microseconds=1)
    months = []
    while month <= month_of(last):
        months.append(month)
        month = next_month(month)
    return months
