"""Date expressions that return null for invalid input and are independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketlake.functions.numbers import integer_divide

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(
        integer_divide(midnight_micros, _MICROS_PER_DAY).cast("int")
    )


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date in the years 1 to 9999, or return null if any part is null or the date is invalid."""
    month_start = F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, day - 1),
    )


def parse_date(text: Column, pattern: str) -> Column:
    """Parse a date strictly by ``pattern`` (``yyyy``, ``MM``, ``dd`` and separators), returning null if invalid."""
    regex = re.sub("[yMd]", "[0-9]", re.escape(pattern))
    year, month, day = (
        F.substring(text, pattern.index(field) + 1, len(field)).try_cast("int")
        for field in ("yyyy", "MM", "dd")
    )
    return F.when(text.rlike(rf"\A{regex}\z"), try_make_date(year, month, day))


def in_years(day: Column, start_year: int, end_year: int | None = None) -> Column:
    """Check whether ``day`` is in the inclusive year range, using date comparisons to allow data skipping."""
    on_or_after_start = day >= F.lit(date(start_year, 1, 1))
    return (
        on_or_after_start
        if end_year is None
        else on_or_after_start & (day <= F.lit(date(end_year, 12, 31)))
    )


def weekday_on_or_after(day: Column, weekday: str) -> Column:
    """Return the first ``weekday`` (such as ``Thu``) on or after ``day``."""
    return F.next_day(F.date_sub(day, 1), weekday)
