"""The one-row health summary of the fact table and its parts.

All measures come from one global aggregate: a single scan with partial
aggregation on every task and a one-row final step.  The conditional counts
are ``sum(case ... then 1 else 0)`` so that an empty table gives null, not 0.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.functions import status
from quakelake.functions.classify import HIGH_MAGNITUDE, MAJOR_MAGNITUDE
from quakelake.functions.timeparts import hours_between, instant_literal, local_date, utc_midnight
from quakelake.schemas import SUMMARY_COLUMNS


def _flag_count(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def coverage_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("event_date").alias("distinct_days_covered"),
        F.count_distinct("ingestion_date").alias("distinct_ingestion_dates"),
    ]


def magnitude_measures() -> list[Column]:
    return [
        F.round(F.min("magnitude"), 1).alias("min_magnitude"),
        F.round(F.max("magnitude"), 1).alias("max_magnitude"),
        F.round(F.avg("magnitude"), 2).alias("avg_magnitude"),
    ]


def severity_measures() -> list[Column]:
    return [
        _flag_count(F.col("magnitude") >= F.lit(HIGH_MAGNITUDE)).alias("high_magnitude_count"),
        _flag_count(F.col("magnitude") >= F.lit(MAJOR_MAGNITUDE)).alias("major_earthquake_count"),
    ]


def invalid_measures() -> list[Column]:
    return [
        _flag_count(~F.col("magnitude_valid")).alias("invalid_magnitude_count"),
        _flag_count(~F.col("depth_valid")).alias("invalid_depth_count"),
        _flag_count(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("unparseable_coord_count"),
    ]


def freshness_measures(as_of: Column) -> list[Column]:
    latest = F.max("event_datetime")
    return [
        as_of.alias("run_time"),
        latest.alias("latest_event_datetime"),
        F.round(hours_between(as_of, latest), 2).alias("freshness_lag_hours"),
        F.max("ingestion_time").alias("latest_ingestion_time"),
    ]


def coverage_stats(facts: DataFrame) -> DataFrame:
    return facts.agg(*coverage_measures())


def magnitude_stats(facts: DataFrame) -> DataFrame:
    return facts.agg(*magnitude_measures())


def severity_counts(facts: DataFrame) -> DataFrame:
    return facts.agg(*severity_measures())


def invalid_counts(facts: DataFrame) -> DataFrame:
    return facts.agg(*invalid_measures())


def freshness_lag(facts: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    return facts.agg(*freshness_measures(instant_literal(as_of)))


def quality_summary(
    facts: DataFrame,
    as_of: datetime | str | None = None,
    warn_hours: float = status.WARN_HOURS,
    fail_hours: float = status.FAIL_HOURS,
) -> DataFrame:
    """Volume, magnitude range, severity, invalid values, freshness and the
    four statuses of the fact table, as exactly one row.

    ``as_of`` replaces the wall clock; ``None`` uses the query's current
    timestamp.  An empty table gives zero counts, null measures and ``OK``.
    """
    as_of_col = instant_literal(as_of)
    measures = (
        coverage_measures()
        + magnitude_measures()
        + severity_measures()
        + invalid_measures()
        + freshness_measures(as_of_col)
    )
    stats = facts.agg(*measures)
    return stats.select(
        *[c for c in SUMMARY_COLUMNS if c in stats.columns],
        status.freshness_status(warn_hours=warn_hours, fail_hours=fail_hours).alias("freshness_status"),
        status.anomaly_status().alias("anomaly_status"),
        status.quality_status().alias("quality_status"),
        status.pipeline_status(warn_hours=warn_hours, fail_hours=fail_hours).alias("pipeline_status"),
    ).select(*SUMMARY_COLUMNS)


def quality_history(facts: DataFrame) -> DataFrame:
    """The health summary as a run at the end of each UTC day would have given
    it, from the first to the last day of ingestion.  Facts are reduced to one
    row per day first; only these are added up."""
    daily = facts.where("ingestion_time is not null").groupBy(local_date(F.col("ingestion_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("total_records"), severity_measures()[1], *invalid_measures()[:2],
        F.max("event_datetime").alias("newest"),
    )
    span = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    days = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = ("total_records", "major_earthquake_count", "invalid_magnitude_count", "invalid_depth_count")
    run_time = utc_midnight(F.date_add("day", 1))
    summed = days.join(daily, "day", "left").select(
        run_time.alias("run_time"),
        *[F.sum(c).over(so_far).alias(c) for c in counts],
        F.round(hours_between(run_time, F.max("newest").over(so_far)), 2).alias("freshness_lag_hours"),
    )
    return summed.select(
        "*",
        status.freshness_status().alias("freshness_status"),
        status.anomaly_status().alias("anomaly_status"),
        status.quality_status().alias("quality_status"),
        status.pipeline_status().alias("pipeline_status"),
    )


def status_report(summary: DataFrame) -> DataFrame:
    """The operator's status line taken from a summary row."""
    return summary.select(
        "run_time",
        "total_records",
        "max_magnitude",
        "freshness_lag_hours",
        "pipeline_status",
        "freshness_status",
        "anomaly_status",
        "quality_status",
    )


def configured_status(
    facts: DataFrame,
    as_of: datetime | str | None = None,
    warn_hours: float = status.WARN_HOURS,
    fail_hours: float = status.FAIL_HOURS,
) -> DataFrame:
    """Overall status with configurable freshness thresholds and one combined
    invalid-value count (invalid magnitudes plus invalid depths)."""
    as_of_col = instant_literal(as_of)
    stats = facts.agg(
        F.round(hours_between(as_of_col, F.max("event_datetime")), 2).alias("freshness_lag_hours"),
        *severity_measures()[1:],
        (
            _flag_count(F.col("magnitude_valid") == F.lit(False)) + _flag_count(F.col("depth_valid") == F.lit(False))
        ).alias("invalid_count"),
    )
    return stats.select(
        "freshness_lag_hours",
        "major_earthquake_count",
        "invalid_count",
        status.pipeline_status(
            invalid_counts=["invalid_count"], warn_hours=warn_hours, fail_hours=fail_hours
        ).alias("pipeline_status"),
    )
