"""Exact money arithmetic.

Amounts arrive as doubles that hold whole cents. Summing doubles depends on
row order, so every total is computed on ``decimal(18,2)`` cent values and
only the result is turned back into a double. Rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions._util import as_col

CENTS = "decimal(18,2)"


def cents(c) -> Column:
    """The amount as an exact two-decimal value."""
    return as_col(c).cast(CENTS)


def money_sum(c) -> Column:
    """Exact sum of amounts (NULLs skipped), as a decimal; NULL when all are NULL."""
    return F.sum(cents(c))


def to_money(c) -> Column:
    """A decimal amount back to a double."""
    return as_col(c).cast("double")


def round_half_away(c, scale: int = 2) -> Column:
    """Round a decimal to ``scale`` places, halves away from zero."""
    return F.round(as_col(c), scale)


def exact_mean(total, count, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero, as a double.

    ``total`` is a decimal of at most two places. It is divided in whole units
    of the last place, so the result is rounded once, whatever the count.
    """
    unit = F.lit(10**scale).cast("decimal(5,0)")
    units = F.abs(as_col(total)).cast("decimal(30,2)") * unit
    twice = units.cast("decimal(35,0)") * F.lit(2).cast("decimal(1,0)")
    n = as_col(count).cast("decimal(20,0)")
    rounded = F.call_function("div", twice + n, n * F.lit(2).cast("decimal(1,0)")).cast("decimal(20,0)") / unit
    return F.when(as_col(total) < 0, -rounded).otherwise(rounded).cast("double")


def round_money(c) -> Column:
    """Round a double to cents, halves away from zero."""
    return F.round(cents_exact(c), 2).cast("double")


def cents_exact(c) -> Column:
    """A double as a decimal holding its shortest decimal form, to round to cents afterwards."""
    return as_col(c).cast("decimal(38,18)")


def line_amount(quantity, unit_price) -> Column:
    """Quantity times unit price, computed exactly on cent values."""
    return (as_col(quantity).cast("decimal(10,0)") * cents(unit_price)).cast("decimal(28,2)")
