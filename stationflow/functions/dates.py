"""Date predicates and run timestamp helpers."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, dayofyear, expr, lit

_LEAP_YEAR = 2000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching stored audit timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal unaffected by the system or session time zone."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal unaffected by time zone or calendar conversion."""
    return lit(day.isoformat()).cast("date")


def calendar_day(
    month: int | None = None, day: int | None = None, run_date: date | None = None
) -> tuple[int, int]:
    """Return a validated ``(month, day)``, taking defaults from ``run_date``, or today if unset."""
    default_date = run_date or date.today()
    month = default_date.month if month is None else month
    day = default_date.day if day is None else day
    try:
        date(_LEAP_YEAR, month, day)
    except ValueError:
        raise ValueError(f"month {month}, day {day} is not a calendar day") from None
    return month, day


def on_calendar_day(column: str, month: int, day: int) -> Column:
    """Match dates with the given month and day in any year."""
    return (F.month(column) == month) & (dayofmonth(column) == day)


def in_years(column: str, years: Collection[int]) -> Column:
    """Match dates in the given years, using date ranges to allow Parquet predicate pushdown."""
    start_years = sorted({year for year in years if year - 1 not in years})
    end_years = sorted({year for year in years if year + 1 not in years})
    ranges = (
        f"`{column}` BETWEEN make_date({start:d}, 1, 1) AND make_date({end:d}, 12, 31)"
        for start, end in zip(start_years, end_years)
    )
    return expr(" OR ".join(ranges) or "false")


def year_angle(column: str) -> Column:
    """Return the day of year as an angle in radians, for seasonal sine and cosine features."""
    return dayofyear(column) * (2 * math.pi) / 365.25
