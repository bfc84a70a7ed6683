"""Column expressions shared by the operators: calendar keys and measures."""

from tillcast.functions.calendar import (
    bounded_side,
    days_since_epoch,
    iso_week,
    parse_week_label,
    week_end_sunday,
    with_calendar,
)
from tillcast.functions.filters import calendar_year, date_range, defined, equals, one_of
from tillcast.functions.measures import money_sum, r2_expr, safe_ratio

__all__ = [
    "bounded_side",
    "calendar_year",
    "date_range",
    "defined",
    "equals",
    "one_of",
    "days_since_epoch",
    "iso_week",
    "money_sum",
    "parse_week_label",
    "r2_expr",
    "safe_ratio",
    "week_end_sunday",
    "with_calendar",
]
