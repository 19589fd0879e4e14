"""Status rules of the health summary.

A null input (an empty fact table) makes every comparison false, so the
rules fall through to ``OK``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "OK"
WARNING = "WARNING"
FAILED = "FAILED"
PIPELINE_STATUSES = (OK, WARNING, FAILED)

# Freshness thresholds in hours since the newest event.
WARN_HOURS = 2.0
FAIL_HOURS = 12.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def freshness_status(
    lag_hours: Column | str = "freshness_lag_hours",
    warn_hours: float = WARN_HOURS,
    fail_hours: float = FAIL_HOURS,
) -> Column:
    lag = _col(lag_hours)
    return (
        F.when(lag > F.lit(fail_hours), F.lit(FAILED))
        .when(lag > F.lit(warn_hours), F.lit(WARNING))
        .otherwise(F.lit(OK))
    )


def anomaly_status(major_count: Column | str = "major_earthquake_count") -> Column:
    return F.when(_col(major_count) > 0, F.lit(WARNING)).otherwise(F.lit(OK))


def quality_status(
    invalid_magnitude: Column | str = "invalid_magnitude_count",
    invalid_depth: Column | str = "invalid_depth_count",
) -> Column:
    bad = (_col(invalid_magnitude) > 0) | (_col(invalid_depth) > 0)
    return F.when(bad, F.lit(WARNING)).otherwise(F.lit(OK))


def pipeline_status(
    lag_hours: Column | str = "freshness_lag_hours",
    major_count: Column | str = "major_earthquake_count",
    invalid_counts: Sequence[Column | str] = ("invalid_magnitude_count", "invalid_depth_count"),
    warn_hours: float = WARN_HOURS,
    fail_hours: float = FAIL_HOURS,
) -> Column:
    """The worst of the freshness, anomaly and quality statuses.

    Only freshness can give ``FAILED``.  ``invalid_counts`` may be one
    combined count or several separate ones.
    """
    if isinstance(invalid_counts, (str, Column)):
        invalid_counts = [invalid_counts]
    lag = _col(lag_hours)
    warn = (lag > F.lit(warn_hours)) | (_col(major_count) > 0)
    for c in invalid_counts:
        warn = warn | (_col(c) > 0)
    return (
        F.when(lag > F.lit(fail_hours), F.lit(FAILED))
        .when(warn, F.lit(WARNING))
        .otherwise(F.lit(OK))
    )
