"""Exact money arithmetic and the half-up rounding of the alert records.

Amounts carry two decimals. Summing doubles depends on the order of the
rows, which differs between partitions and engines; summing whole cents as
``long`` does not. Means and shares are formed from the exact sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """Whole cents of an amount; a null amount counts as 0."""
    return F.round(F.coalesce(amount, F.lit(0.0)) * 100).cast("long")


def from_cents(total_cents: Column) -> Column:
    """Exact cent total back to a double amount."""
    return total_cents.cast("double") / F.lit(100.0)


def round2(x: Column) -> Column:
    """Half-up rounding to 2 decimals: ``floor(x * 100 + 0.5) / 100``.

    This is not ``round(x, 2)``: the binary value of 1.005 lies below the
    tie, so it gives 1.0, and -0.125 gives -0.12.
    """
    return F.floor(x * 100 + F.lit(0.5)).cast("double") / F.lit(100.0)


def percent_half_up(part: Column, whole: Column) -> Column:
    """``floor(part / whole * 10000 + 0.5) / 100``; null when ``whole`` is 0."""
    return F.floor(F.try_divide(part, whole) * 10000 + F.lit(0.5)).cast("double") / F.lit(100.0)
