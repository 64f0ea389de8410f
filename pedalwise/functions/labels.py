"""Labels that classify trips, hours and days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day by start hour, inclusive hour ranges; every other hour
# (0-5 and 23 of the same date) is 'overnight'.
DAYPARTS = (("morning", 6, 11), ("afternoon", 12, 17), ("evening", 18, 22))
OVERNIGHT = "overnight"
DAYPART_LABELS = ("morning", "afternoon", "evening", "overnight")

# Rider types the service accepts.
RIDER_TYPES = ("member", "casual")

# Temperature cuts in degrees C: below 5 cold, below 18 mild, else warm.
TEMP_CUTS = (5.0, 18.0)
# Precipitation cut in mm: exactly 0 none, below 2.5 light, else heavy.
PRECIP_CUT = 2.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def daypart(hour: Column | str) -> Column:
    """Part of the day of an hour of day (0-23)."""
    h = _col(hour)
    expr = None
    for label, lo, hi in DAYPARTS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OVERNIGHT))


def temp_bucket(avg_temp: Column | str, cuts: tuple[float, float] = TEMP_CUTS) -> Column:
    """'cold', 'mild' or 'warm'.

    A NULL temperature falls through to 'warm', as in the published marts:
    days without weather are labelled warm. Kept on purpose so that the
    marts stay comparable with earlier builds.
    """
    t = _col(avg_temp)
    return F.when(t < cuts[0], "cold").when(t < cuts[1], "mild").otherwise("warm")


def precip_bucket(total: Column | str, cut: float = PRECIP_CUT) -> Column:
    """'none', 'light' or 'heavy'; a NULL total falls through to 'heavy'."""
    p = _col(total)
    return F.when(p == 0, "none").when(p < cut, "light").otherwise("heavy")


def trip_temp_bucket(temp: Column | str, cuts: tuple[float, float] = TEMP_CUTS) -> Column:
    """Per-trip temperature class with an explicit 'unknown' for NULL."""
    t = _col(temp)
    return F.when(t.isNull(), "unknown").when(t < cuts[0], "cold").when(
        t < cuts[1], "mild").otherwise("warm")


def weather_state(precip: Column | str) -> Column:
    """'wet' above 0 mm, 'dry' at 0 mm, 'unknown' without a value."""
    p = _col(precip)
    return F.when(p > 0, "wet").when(p == 0, "dry").otherwise("unknown")
