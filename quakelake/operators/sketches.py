"""Approximate distinct counts per group with HyperLogLog++.

Each task builds one small sketch per group (a few kilobytes at 1 %
relative standard deviation) and only the sketches are shuffled, so a group
holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group: str, value: str, relative_error: float = 0.01) -> DataFrame:
    """``group, approx_distinct``: an estimate of the number of distinct
    non-null ``value``s per group, with relative standard deviation
    ``relative_error``.  Small groups are counted exactly (linear counting)."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(value, rsd=relative_error).cast("double").alias("approx_distinct")
    )
