"""Exact decimal arithmetic. Ties always round away from zero (HALF_UP)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from levyline.functions.columns import ColumnOrName, column, coalesce_zero
from levyline.schema import MONEY

CENT = Decimal("0.01")


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to whole cents. Reducing a decimal's scale rounds it, so a cast is sufficient."""
    return column(amount).cast(MONEY)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a whole-cent amount to an integer number of cents."""
    return (column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return round_to_cents(column(cents) * F.lit(CENT))


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum whole-cent amounts over the matching rows, returning 0 if there are none.

    A decimal sum exceeds 64 bits of precision and then allocates on every row. Summing integer
    cents is just as exact and takes half the time.
    """
    return from_cents(coalesce_zero(F.sum(_null_unless(to_cents(amount), where))))


def sum_and_round(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum like `sum_money`, but allow fractional cents. Only the final sum is rounded."""
    return round_to_cents(coalesce_zero(F.sum(_null_unless(column(amount), where))))


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the exact integer quotient, or null if the denominator is zero."""
    return F.call_function("div", numerator, F.nullif(denominator, F.lit(0)))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int) -> Column:
    """Divide and round exactly once to `scale` decimal places; null if the denominator is zero.

    Spark's `/` rounds wide decimals to six places, and double rounding can be off by one.
    Truncating the quotient one digit past `scale` does not affect the final rounding.
    """
    digits = scale + 1
    truncated = integer_divide(column(numerator) * 10**digits, denominator)
    return (truncated * F.lit(Decimal(1).scaleb(-digits))).cast(DecimalType(18, scale))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, to one decimal place."""
    return ratio(column(part) * 100, total, 1)


def _null_unless(value: Column, where: Column | None) -> Column:
    return value if where is None else F.when(where, value)
