"""Date expressions. Ranges are inclusive at both ends, and a null end date means open-ended."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from levyline.functions.columns import ColumnOrName, column

# The default as-of date for audits. It is fixed rather than taken from the system clock,
# so that reruns are reproducible.
DEFAULT_AS_OF = date(2026, 6, 21)


def in_date_range(day: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    day = column(day)
    start = column(start)
    end = column(end)
    return (start <= day) & (end.isNull() | (day <= end))


def in_trailing_year(day: ColumnOrName, end_date: date) -> Column:
    """Check whether `day` falls in the 365-day window ending on `end_date`."""
    return column(day).between(F.date_sub(F.lit(end_date), 364), F.lit(end_date))


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of the month starts from `start` to `end`. Requires `start <= end`."""
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))


def year_and_month(day: ColumnOrName) -> list[Column]:
    """Return the `yr` and `mo` columns that identify a filing period."""
    return [F.year(day).alias("yr"), F.month(day).alias("mo")]


def month_label(day: ColumnOrName) -> Column:
    """Format a date like 2025-07. This is slow, so group by `month_start` and label the groups."""
    return F.date_format(day, "yyyy-MM")


def quarter_label(day: ColumnOrName) -> Column:
    """Format a date like 2025-Q3."""
    return F.date_format(day, "yyyy-'Q'Q")
