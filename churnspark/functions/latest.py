"""Latest non-null value of a column within a group, ordered by time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_non_null(value: Column, ts: Column) -> Column:
    """Aggregate: ``value`` from the latest line where it is non-null.

    Among lines at the same time the larger value wins, which makes the result
    independent of row order. Null when every value is null. The struct
    ``(ts, value)`` is the whole ordering, so this is an ordinary mergeable
    ``max`` with partial aggregation.
    """
    return F.max(F.when(value.isNotNull(), F.struct(ts.alias("t"), value.alias("v"))))[
        "v"
    ]
