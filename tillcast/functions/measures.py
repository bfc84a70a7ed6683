"""Measure expressions: money sums, null-safe ratios and fit statistics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.schemas import TURNOVER

# Amounts are summed in three whole-number parts: millions, units and millionths.
PARTS = 1_000_000
# From here on, units are far below a double's precision and only millions count.
HUGE = 1e20


def money_sum(col: str | Column = TURNOVER) -> Column:
    """Sum where null, NaN and infinite amounts count as 0 and an all-null group sums to 0.

    Each part is a sum of whole numbers, which add up alike in any order, so
    equal totals are equal on every run and ties can be found by comparison.
    The parts leave room for trillions of rows of any size; what is smaller
    than half a millionth of a currency unit is rounded off.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    amount = F.when(F.abs(c) < F.lit(math.inf), c)
    millions = F.rint(amount / PARTS)
    rest = F.when(F.abs(amount) < HUGE, amount - millions * PARTS)
    units = F.floor(rest)
    millionths = F.rint((rest - units) * PARTS).cast("long")
    carried, millionths = _carry(_total(millionths))
    carried, units = _carry(_total(units) + carried)
    return (_total(millions) + carried) * PARTS + units + millionths / PARTS


def _total(part: Column) -> Column:
    return F.coalesce(F.sum(part), F.lit(0))


def _carry(total: Column) -> tuple[Column, Column]:
    """The whole multiples of PARTS in ``total``, and the rest."""
    rest = F.pmod(total, F.lit(PARTS))
    return F.rint((total - rest) / PARTS).cast("long"), rest


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null (never an error or infinity)."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, F.try_divide(n, d))


def r2_expr(sse: Column, sst: Column) -> Column:
    """Coefficient of determination 1 - SSE/SST.

    When the actuals do not vary (SST = 0) it is 1 for an exact fit and 0
    otherwise; it can be negative and is not a squared correlation.
    """
    return (
        F.when(sst != 0, F.lit(1.0) - sse / sst)
        .when(sse == 0, F.lit(1.0))
        .when(sst.isNotNull(), F.lit(0.0))
    )
