"""Calendar expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    cos,
    date_format,
    datediff,
    dayofyear,
    element_at,
    explode,
    expr,
    floor,
    lit,
    lpad,
    make_date,
    sequence,
    weekday,
    year,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SATURDAY = DAY_NAMES.index("Saturday")


def explode_date_range(start_date: date | Column, end_date: date | Column) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))


def day_number(day: str | Column, start_date: str | Column) -> Column:
    """Return the day number of `day`, counting `start_date` as day 1."""
    return datediff(day, start_date) + 1


def is_in_dates(day: str, dates: Iterable[date]) -> Column:
    """Build the equivalent of `isin` as one SQL expression, which is faster for hundreds of dates."""
    literals = ", ".join(f"DATE '{value}'" for value in sorted(set(dates)))
    return expr(f"{day} IN ({literals})") if literals else lit(False)


def is_weekend(day: str | Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(day) >= SATURDAY


def month_name(month_no: str | Column, pattern: str = "MMMM") -> Column:
    """Return the English name of month 1 to 12; the pattern `MMM` abbreviates to three letters."""
    return date_format(make_date(lit(2000), month_no, lit(1)), pattern)


def day_name(weekday_no: Column) -> Column:
    """Return the English name of weekday 1 (Monday) to 7."""
    return element_at(lit(list(DAY_NAMES)), weekday_no)


def week_label(day: str | Column) -> Column:
    """Return a label like `2026-W09`. Week 01 starts on the year's first Monday, unlike ISO weeks."""
    week = floor((dayofyear(day) + 6 - weekday(day)) / 7)
    return concat(
        year(day).cast("string"), lit("-W"), lpad(week.cast("string"), 2, "0")
    )


def annual_temperature_cycle(day: str | Column) -> Column:
    """Return the seasonal baseline temperature: 10 degrees on average, 13 colder at New Year."""
    return 10 - 13 * cos(2 * math.pi * dayofyear(day) / 365)
