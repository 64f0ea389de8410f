"""Calendar and clock arithmetic on local ``timestamp_ntz`` values.

All arithmetic is zone free: ``date_trunc`` and casts through zoned
timestamps would move wall-clock times across daylight-saving changes, so
hours are built with ``make_timestamp_ntz`` and differences are taken after
flooring both ends to the unit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time. Built from its
    parts: ``timestampdiff`` moves times that the session's zone skips."""
    t = _col(ts)
    minutes = epoch_hours(t) * 60 + F.minute(t)
    return minutes * (60 * _MICROS_PER_SECOND) + (F.date_part(F.lit("SECOND"), t) * _MICROS_PER_SECOND).cast("long")


def epoch_hours(ts: Column | str) -> Column:
    """Whole clock hours since the epoch, also before 1970."""
    t = _col(ts)
    return F.unix_date(t.cast("date")).cast("long") * 24 + F.hour(t)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, fractions floored (also before 1970).
    Whole parts only: decimal fractions would cost far more than all the rest."""
    t = _col(ts)
    return (epoch_hours(t) * 60 + F.minute(t)) * 60 + F.second(t)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` with both floored to whole seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


def hour_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Number of clock-hour boundaries crossed from ``start`` to ``end``.

    Both ends are floored to the hour first, so 10:59 to 11:00 crosses one
    boundary although only a minute passes.
    """
    return epoch_hours(end) - epoch_hours(start)


def hour_start(ts: Column | str) -> Column:
    """The wall-clock time truncated to its hour, as ``timestamp_ntz``."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or time."""
    return F.trunc(_col(d).cast("date"), "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date (ISO week start)."""
    day = _col(d).cast("date")
    return F.date_sub(day, F.weekday(day))


def iso_day_of_week(ts: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(_col(ts)) + F.lit(1)


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_col(ts)) >= F.lit(5)


def day_name(ts: Column | str) -> Column:
    """Three-letter English weekday name, 'Mon' to 'Sun'."""
    return F.dayname(_col(ts))
