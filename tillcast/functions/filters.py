"""Row predicates used across the analyses, as Column expressions.

They keep one calendar year, department, month or store (``equals``), any of
several values (``one_of``) or a half-open date range (``date_range``).
Written as plain Column predicates they reach the parquet scan as pushed
filters; a year is best given as a date range so Parquet statistics can
skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def equals(**values) -> Column:
    """Conjunction of column == value, e.g. ``equals(year=2016, dpt_num_department=73)``."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def one_of(column: str, values) -> Column:
    """column IN values."""
    return F.col(column).isin(list(values))


def date_range(column: str, start: dt.date | str | None = None,
               end: dt.date | str | None = None) -> Column:
    """start <= column < end; either end may be left open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end).cast("date"))
    return cond


def calendar_year(column: str, year: int) -> Column:
    """The dates of one calendar year, written as a range for row-group skipping."""
    return date_range(column, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))


def defined(column: str) -> Column:
    """column IS NOT NULL, e.g. to drop undefined shares."""
    return F.col(column).isNotNull()
