"""Exact decimal rounding for ratios of whole numbers.

Shares, ratios and averages are rounded half away from zero on the exact
ratio, never on an already rounded binary double, so results do not depend on
floating-point summation order. With n and m whole numbers and m != 0,

    half_up(n, m, d) = sign(n * m) * ((2 * |n| * 10^d + |m|) div (2 * |m|)) / 10^d

evaluated in decimals, then returned as the nearest double. Operands are
20-digit decimals, so the floor is exact for denominators below 10^18 and
numerators below 10^15, far above any star, fork or byte count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(20,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(numerator, denominator, places: int) -> Column:
    """numerator / denominator rounded half away from zero to `places` digits.

    NULL when the denominator is 0 or NULL, as with SQL's nullif guard.
    """
    n = _col(numerator).cast(_WIDE)
    m = _col(denominator).cast(_WIDE)
    scale = F.lit(10 ** places).cast(_WIDE)
    magnitude = (F.lit(2).cast(_WIDE) * F.abs(n) * scale + F.abs(m)).cast(_WIDE)
    quotient = F.floor(magnitude / (F.lit(2).cast(_WIDE) * F.abs(m)).cast(_WIDE))
    signed = F.when((n < 0) != (m < 0), -quotient).otherwise(quotient)
    value = signed.cast("double") / F.lit(float(10 ** places))
    return F.when(m.isNull() | (m == 0), F.lit(None).cast("double")).otherwise(value)


def hundredths(pct) -> Column:
    """A two-place value such as a stored share, as a whole number of hundredths."""
    return F.round(_col(pct) * F.lit(100)).cast("long")


def from_hundredths(h) -> Column:
    """Whole hundredths back to the two-place double."""
    return _col(h).cast("double") / F.lit(100.0)
