"""Derived columns: calendar days, canonical pattern sets, and histogram edge presets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Histogram edges of the phase-log reports (bucket b is [edge b, edge b+1), the last one closed).
PATTERN_COUNT_EDGES = [float(i) for i in range(0, 23)]
JOB_COUNT_EDGES = [0.0, 10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 80.0, 90.0, 100.0, 1000.0, 100000.0]
DURATION_EDGES = [0.0, 1.0, 1.0e2, 1.0e3, 5.0e3, 1.0e4, 2.5e4, 5.0e4, 7.5e4, 1.0e5, 5.0e5, 1.0e6, 1.0e7,
                  1.0e8, 2.0e9, 2.0e10]

# Pattern ids with a meaning in the shares reports; -1 marks idle time.
PATTERN_IDS = list(range(22))


def utc_day(micros: str | Column) -> Column:
    """UTC calendar date of an epoch-microsecond column, independent of the session time zone."""
    c = F.col(micros) if isinstance(micros, str) else micros
    days = (c - F.pmod(c, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(micros: str | Column) -> Column:
    c = F.col(micros) if isinstance(micros, str) else micros
    return (F.pmod(c, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def pattern_set(patterns: str = "patterns") -> Column:
    """Distinct ids in ascending numeric order joined by ',' with no spaces: [7,13,7] gives '7,13'."""
    return F.array_join(F.array_sort(F.array_distinct(F.col(patterns))), ",")


def pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def trimmed(c: Column) -> Column:
    """``c`` without white space at either end: spaces, tabs and line breaks."""
    return F.trim(c, F.lit(" \t\n\x0b\x0c\r"))
