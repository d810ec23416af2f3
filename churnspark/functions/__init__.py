"""Column expressions used by the churn jobs; all are built-in Spark SQL."""

from churnspark.functions.bands import check_thresholds, risk_band
from churnspark.functions.dates import month_of, weekday_of, whole_days
from churnspark.functions.latest import latest_non_null

__all__ = [
    "check_thresholds",
    "risk_band",
    "month_of",
    "weekday_of",
    "whole_days",
    "latest_non_null",
]
