"""Risk bands: first match of ``p < t1``, ``p < t2``, ``p < t3``, else top."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnspark.columns import BANDS, DEFAULT_THRESHOLDS


def check_thresholds(thresholds: Sequence[float]) -> tuple[float, float, float]:
    """Validate three band boundaries in [0, 1]; they need not ascend."""
    values = tuple(float(t) for t in thresholds)
    if len(values) != 3:
        raise ValueError(f"expected three risk thresholds, got {len(values)}")
    for t in values:
        if not 0.0 <= t <= 1.0:
            raise ValueError(f"risk threshold {t} is outside [0, 1]")
    return values[0], values[1], values[2]


def risk_band(p: Column, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> Column:
    """Band label of probability ``p``; a value equal to a boundary goes up.

    A null probability gives a null band.
    """
    t1, t2, t3 = check_thresholds(thresholds)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < F.lit(t1), F.lit(BANDS[0]))
        .when(p < F.lit(t2), F.lit(BANDS[1]))
        .when(p < F.lit(t3), F.lit(BANDS[2]))
        .otherwise(F.lit(BANDS[3]))
    )
