"""Date helpers for working days, weeks and two-month periods."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates, ISO date strings, or `--MM-DD` strings for holidays that recur every year.
Holidays = Sequence[dt.date | str]

# The default claims year and its holidays.
CLAIMS_YEAR = 2016
HOLIDAYS = ("2016-01-01", "2016-08-10", "2016-11-25", "2016-12-25")
YEARLY_HOLIDAYS = ("--01-01", "--08-10", "--11-25", "--12-25")

WORKING_DAYS_PER_WEEK = 5
PAYMENT_WEEK_END = "Wed"

_LEAP_YEAR = 2000


def as_date(value: dt.date | str) -> dt.date:
    """Parse an ISO date string, as stored in settings files, or return a date unchanged."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def split_holidays(holidays: Holidays) -> tuple[set[dt.date], set[tuple[int, int]]]:
    """Split holidays into one-off dates and recurring ``(month, day)`` pairs."""
    recurring = {day for day in holidays if str(day).startswith("--")}
    recurring_dates = (as_date(f"{_LEAP_YEAR}{day[1:]}") for day in recurring)
    one_off = {as_date(day) for day in holidays if day not in recurring}
    return one_off, {(day.month, day.day) for day in recurring_dates}


def has_holiday_in(year: int, holidays: Holidays) -> bool:
    """Check whether any of the holidays falls in the given year."""
    one_off, recurring = split_holidays(holidays)
    invalid_days = set() if calendar.isleap(year) else {(2, 29)}
    return bool(recurring - invalid_days) or any(day.year == year for day in one_off)


def quarter_ends(year: int) -> list[dt.date]:
    """Return the last day of each quarter."""
    return [dt.date(year, *end) for end in ((3, 31), (6, 30), (9, 30), (12, 31))]


def is_holiday(
    date_col: str = "treatment_date", holidays: Holidays = HOLIDAYS
) -> Column:
    """Check whether the date is one of the holidays."""
    one_off, recurring = split_holidays(holidays)
    is_one_off = F.col(date_col).isin(sorted(one_off))
    if not recurring:
        return is_one_off
    month_days = sorted(100 * month + day for month, day in recurring)
    return is_one_off | (100 * F.month(date_col) + F.day(date_col)).isin(month_days)


def is_off_day(
    date_col: str = "treatment_date", holidays: Holidays = HOLIDAYS
) -> Column:
    """Check whether the date is a Saturday, a Sunday or a holiday."""
    return (F.weekday(date_col) >= WORKING_DAYS_PER_WEEK) | is_holiday(
        date_col, holidays
    )


def in_year(year: int, date_col: str = "treatment_date") -> Column:
    """Check whether the date falls in the given year. Supports Parquet predicate pushdown."""
    return F.col(date_col).between(dt.date(year, 1, 1), dt.date(year, 12, 31))


def period_of_month(month_no: Column) -> Column:
    """Return the two-month period index, from 0 (January-February) to 5 (November-December)."""
    return F.floor((month_no - 1) / 2).cast("int")


def week_ending(weekday: str, date_col: str = "treatment_date") -> Column:
    """Return the first ``weekday`` (``"Mon"`` to ``"Sun"``) on or after the date."""
    return F.next_day(F.date_sub(date_col, 1), weekday)
