"""Reproducible arithmetic: exact ratios, decimal sums, distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km used for straight-line trip distances.
EARTH_RADIUS_KM = 6371.0088

# Decimal type for exact sums of readings, so that the order of addition
# across partitions can never move a total across a bucket cut.
EXACT_SUM_TYPE = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio_1dp(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded to one decimal, halves away from zero.

    Both inputs are integers, so the rounding is done in integer arithmetic
    and a mean of exactly 15.25 gives 15.3 on every engine:
    ``sign * ((20|n| + d) div 2d) / 10`` for ``d > 0``.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    mag = F.lit(20) * F.abs(n) + d
    two_d = F.lit(2) * d
    # Integer division: the numerator is made an exact multiple first, so the
    # quotient is a whole number and rounding only removes float noise.
    q = F.round((mag - F.pmod(mag, two_d)) / two_d).cast("long")
    return F.when(d > 0, F.signum(n) * q / F.lit(10.0))


def exact_sum(c: Column | str) -> Column:
    """Sum of non-NULL doubles in decimal, returned as double."""
    return F.sum(_col(c).try_cast(EXACT_SUM_TYPE)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of non-NULL doubles from an exact decimal sum; NULL if none.

    The division is done on doubles: a decimal quotient would keep only six
    places and could lift a mean over a bucket's cut.
    """
    x = _col(c).try_cast(EXACT_SUM_TYPE)
    return F.sum(x).cast("double") / F.count(x)


def haversine_km(lat1: Column | str, lng1: Column | str,
                 lat2: Column | str, lng2: Column | str) -> Column:
    """Great-circle distance in km between two points in decimal degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as double, NULL when whole is 0."""
    w = _col(whole)
    return F.when(w != 0, F.lit(100.0) * _col(part) / w)
