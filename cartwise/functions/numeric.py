"""Numeric helpers: rounding, safe ratios and casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c) -> Column:
    return _col(c).cast("double")


def round_half_even(c, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals: scale, round, unscale.

    This is the rounding of NumPy-style reports (0.125 becomes 0.12).
    """
    scale = float(10**digits)
    return F.rint(to_double(c) * F.lit(scale)) / F.lit(scale)


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(to_double(numerator), to_double(denominator))
