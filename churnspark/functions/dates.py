"""Calendar helpers on ``timestamp_ntz`` columns (no time-zone conversion)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, as int.

    Not ``datediff``, which counts midnights: 23:00 to 01:00 the next day is
    0 here, and 90 days and 23 hours is 90.
    """
    return F.timestamp_diff("DAY", start, end).cast("int")


def month_of(ts: Column) -> Column:
    """Month 1 to 12."""
    return F.month(ts)


def weekday_of(ts: Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(ts)
