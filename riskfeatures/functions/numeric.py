"""Exact arithmetic helpers: money sums, whole numbers and rounded ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(38,4)"


def money(c: Column) -> Column:
    """Money result type of every summed amount."""
    return c.cast(MONEY_SUM)


def whole_number(amount: Column) -> Column:
    """Nearest whole number, halves away from zero (decimal rounding, never truncation)."""
    return F.round(amount, 0)


def ratio_rounded(numerator: Column, denominator: Column, digits: int) -> Column:
    """``numerator / denominator`` of integer counts rounded half away from zero, as a double.

    Computed in integer arithmetic so a ratio such as 23/40 = 0.575 rounds to 0.58 exactly,
    whatever binary form the quotient would have as a double.  NULL on a zero or NULL
    denominator.
    """
    scale = 10**digits
    n = numerator.cast("long")
    d = denominator.cast("long")
    magnitude = (F.abs(n) * F.lit(2 * scale) + d).cast("long")
    # Both operands are exact integers below 2**52, so the floor of their double quotient is exact.
    rounded = F.floor(magnitude / (d * 2)).cast("long")
    signed = F.when(n < 0, -rounded).otherwise(rounded)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))
