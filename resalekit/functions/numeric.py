"""Rounding and guarded arithmetic for the summary measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` places; never negative zero.

    For values that are not exact decimal ratios: means of doubles and observed
    values such as medians. ``F.round`` rounds a double's shortest decimal text, so
    1.005 (stored as 1.00499...) would become 1.01; this form scales, adds one half
    and floors the stored value. Ratios of decimal inputs use ``round_ratio``, which
    is exact.
    """
    scale = float(10**digits)
    return F.signum(col) * F.floor(F.abs(col) * scale + 0.5) / scale + F.lit(0.0)


def round_exact_mean(decimal_mean: Column, digits: int) -> Column:
    """Round an exact decimal mean half away from zero and return a double.

    Means of decimal columns are exact in Spark, so a true tie such as 67.25 to one
    place rounds up to 67.3 no matter how the rows were summed.
    """
    return F.round(decimal_mean, digits).cast("double") + F.lit(0.0)


def _scaled(col: Column, decimals: int) -> Column:
    """A value with at most ``decimals`` places as an exact whole number of units.

    NULL for a value too large for exact arithmetic.
    """
    return F.round(col * float(10**decimals)).try_cast("decimal(24,0)")


def round_ratio(
    numerator: Column, denominator: Column, digits: int, factor: int = 1, decimals: int = 4
) -> Column:
    """``numerator / denominator * factor`` rounded half away from zero, exactly.

    Both inputs are turned into whole numbers of 10^-decimals units and the
    rounding is done in whole decimals, so a true tie such as 107/40 = 2.675
    rounds to 2.68 whatever its nearest double is. NULL when either input is NULL
    or the denominator is 0. Exact for inputs with at most ``decimals`` places and up to
    24 digits; larger ones are rounded as doubles.
    """
    a = _scaled(numerator, decimals) * F.lit(factor * 10**digits)
    b = _scaled(denominator, decimals)
    # floor((2|a| + |b|) / 2|b|) in exact arithmetic: subtract the remainder, then
    # divide an exact multiple.
    n = F.abs(a) * 2 + F.abs(b)
    m = F.abs(b) * 2
    units = F.try_divide(n - F.when(m != 0, n % m), m).cast("double")
    exact = F.signum(a) * F.signum(b) * units / float(10**digits) + F.lit(0.0)
    rough = round_half_away(F.try_divide(numerator, denominator) * factor, digits)
    return F.when(denominator != 0, F.when(a.isNull() | b.isNull() | (b == 0), rough).otherwise(exact))


def percent_change(current: Column, previous: Column, digits: int = 2) -> Column:
    """``(current - previous) / previous * 100`` rounded exactly; NULL when previous is NULL or 0."""
    return round_ratio(current - previous, previous, digits, factor=100)
