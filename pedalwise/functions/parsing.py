"""Typing of raw text values.

Raw tables hold every value as text. These helpers turn text into typed
columns with JVM-side expressions only, so parsing stays inside whole-stage
code generation. A value that does not have the accepted form becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted local time texts: an ISO date, optionally followed by a space or
# 'T', hours and minutes, optional seconds and an optional fraction.
LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"

# Accepted calendar date text.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# Accepted decimal number text: optional sign, digits with an optional
# fractional part (or a bare fraction).
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_time(c: Column | str) -> Column:
    """Local wall-clock time text to ``timestamp_ntz``, NULL when invalid.

    Outer spaces are ignored. The text must have the ISO form above and name
    a real time (no 2025-02-30, no hour 24). ``try_cast`` alone is too
    lenient (it reads a bare year or one-digit months), so the form is
    checked first. ``timestamp_ntz`` keeps the wall-clock value, so daylight
    saving never shifts it.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(LOCAL_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """ISO ``YYYY-MM-DD`` text to ``date``, NULL when not a real date."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def parse_decimal(c: Column | str) -> Column:
    """Decimal number text to ``double``, NULL for empty or other text."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def clean_label(c: Column | str) -> Column:
    """Rider-type normalisation: outer spaces removed, lower-cased."""
    return F.lower(F.trim(_col(c)))


def clean_name(c: Column | str) -> Column:
    """Station or holiday name without outer spaces; blank becomes ''."""
    return F.trim(_col(c))
