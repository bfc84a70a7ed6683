"""Calendar keys.

The year is always the calendar year and the week the ISO-8601 week of the
same date, so early January can sit in week 52 or 53 of its calendar year and
late December in week 1.  All of these are native expressions that stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.schemas import DAY

# Week labels as delivered: four-digit year, one- or two-digit month and day.
WEEK_LABEL_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


# Keys whose distinct values are bounded by the calendar, not by the data.
CALENDAR_KEYS = frozenset({"year", "month", "week", "peak_month", "day_id"})


def bounded_side(df: DataFrame, keys: list[str]) -> DataFrame:
    """Broadcast-hint ``df`` when it holds one row per calendar key.

    A table grouped only by calendar keys has at most a few rows per year of
    history, a proven bound whatever the size of the facts, so shipping it
    to every task is safe and avoids shuffling the other side on a key with
    a handful of values (which would send, say, all stores of a year to one
    task).  Any other table is returned unchanged.
    """
    if keys and all(k in CALENDAR_KEYS for k in keys):
        return F.broadcast(df)
    return df


def iso_week(day: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53 (weeks start on Monday)."""
    return F.weekofyear(day).cast("int")


def with_calendar(df: DataFrame, day: str = DAY, year: bool = True, month: bool = False,
                  week: bool = False) -> DataFrame:
    """Add calendar year, month and ISO week columns derived from ``day``."""
    cols = {}
    if year:
        cols["year"] = F.year(day).cast("int")
    if month:
        cols["month"] = F.month(day).cast("int")
    if week:
        cols["week"] = iso_week(day)
    return df.withColumns(cols)


def days_since_epoch(day: Column | str) -> Column:
    """Days since 1970-01-01 as a double, the model's time axis."""
    return F.unix_date(F.col(day) if isinstance(day, str) else day).cast("double")


def week_end_sunday(day: Column | str) -> Column:
    """The Sunday that ends the ISO week holding ``day`` (a Sunday maps to itself)."""
    col = F.col(day) if isinstance(day, str) else day
    return F.next_day(F.date_sub(col, 1), "Sun")


def parse_week_label(text: Column | str) -> Column:
    """Parse a delivered week label, or null when it is not a real date.

    Surrounding blanks are ignored; the text must be year-month-day with a
    four-digit year, and impossible dates such as 2024-09-31 give null.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(WEEK_LABEL_PATTERN), F.try_to_date(trimmed, "yyyy-M-d"))
