"""Health jobs over the landed fact, staging and raw tables: summary
measures, statuses, the runbook query and the data-quality checks.

Jobs that need a run time use the instants below; they never read the wall
clock.  ``*_SQL`` constants state the same results in DuckDB SQL over the
landed tables (timestamps as zone-free UTC) and serve as reference answers
in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakelake.operators import checks, summary
from quakelake.plans.layers import recent_strong_events as strongest_recent
from quakelake.plans.warehouse import SUMMARY_TABLE
from quakelake.jobs.inputs import load, workspace

# Run time of the health report on the landed fact table.
REPORT_AS_OF = "2026-05-06T06:00:00Z"
# Run time against which staged events count as dated in the future.
FUTURE_AS_OF = "2026-05-01T00:00:00Z"
# Run time of the raw table's source-freshness check.
SOURCE_AS_OF = "2026-05-21T06:00:00Z"
# Relaxed thresholds of the configurable status (hours).
RELAXED_WARN_HOURS = 6.0
RELAXED_FAIL_HOURS = 24.0


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "quake_facts")


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "staged_quakes")


FACTS_SQL = """
WITH facts AS (SELECT * REPLACE (event_datetime AT TIME ZONE 'UTC' AS event_datetime,
                                 event_hour AT TIME ZONE 'UTC' AS event_hour,
                                 ingestion_time AT TIME ZONE 'UTC' AS ingestion_time) FROM quake_facts)
"""


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.quality_summary(_facts(spark, data_dir), REPORT_AS_OF)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the summary table with the one-row health summary of the fact
    table at the report time, and returns the stored table."""
    warehouse, _ = workspace(spark, "quality_summary")
    return warehouse.replace(SUMMARY_TABLE, _summary(spark, data_dir))


def coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct event days and distinct ingestion days of the fact table."""
    return summary.coverage_stats(_facts(spark, data_dir))


def magnitude_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded minimum, maximum and mean magnitude of the fact table."""
    return summary.magnitude_stats(_facts(spark, data_dir))


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of magnitude 6 or more and 7 or more."""
    return summary.severity_counts(_facts(spark, data_dir))


def invalid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with invalid magnitude, invalid depth or unsplittable coordinates."""
    return summary.invalid_counts(_facts(spark, data_dir))


def freshness_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from the newest fact event to the report time."""
    return summary.freshness_lag(_facts(spark, data_dir), REPORT_AS_OF)


def freshness_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness lag at the report time and its grade."""
    return _summary(spark, data_dir).select("freshness_lag_hours", "freshness_status")


def anomaly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of major quakes and the anomaly grade."""
    return _summary(spark, data_dir).select("major_earthquake_count", "anomaly_status")


def quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid magnitude and depth counts and the quality grade."""
    return _summary(spark, data_dir).select(
        "invalid_magnitude_count", "invalid_depth_count", "quality_status"
    )


def overall_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worst of the three grades at the report time."""
    return _summary(spark, data_dir).select("freshness_lag_hours", "major_earthquake_count", "pipeline_status")


def overall_status_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall status with relaxed freshness thresholds (6 and 24 hours)."""
    return summary.configured_status(_facts(spark, data_dir), REPORT_AS_OF, RELAXED_WARN_HOURS, RELAXED_FAIL_HOURS)


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator's status line at the report time."""
    return summary.status_report(_summary(spark, data_dir))


def recent_strong_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recent quakes of magnitude 6 or more."""
    return strongest_recent(_facts(spark, data_dir))


RECENT_STRONG_EVENTS_SQL = (
    FACTS_SQL
    + """SELECT event_datetime, wilayah, magnitude, magnitude_category FROM facts
WHERE magnitude >= 6 ORDER BY event_datetime DESC, event_id LIMIT 10"""
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quake identities held by more than one row of staging or facts."""
    return checks.duplicated_values(_staged(spark, data_dir), "event_id", "staged_quakes").unionByName(
        checks.duplicated_values(_facts(spark, data_dir), "event_id", "quake_facts")
    )


CHECK_UNIQUE_SQL = """
SELECT 'staged_quakes' AS table_name, event_id AS value, count(*) AS occurrences FROM staged_quakes
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'quake_facts', event_id, count(*) FROM quake_facts
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

REQUIRED_COLUMNS = ("event_id", "event_datetime", "magnitude")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of staging or facts with a null required column."""
    return checks.null_rows(_staged(spark, data_dir), REQUIRED_COLUMNS, "staged_quakes").unionByName(
        checks.null_rows(_facts(spark, data_dir), REQUIRED_COLUMNS, "quake_facts")
    )


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, event_id FROM {t} WHERE {c} IS NULL"
    for t in ("staged_quakes", "quake_facts")
    for c in REQUIRED_COLUMNS
)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of staging outside their allowed lists."""
    return checks.unexpected_values(
        _staged(spark, data_dir),
        {"magnitude_category": checks.MAGNITUDE_CATEGORIES, "depth_category": checks.DEPTH_CATEGORIES},
    )


CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'magnitude_category' AS column_name, magnitude_category AS value, count(*) AS occurrences
FROM staged_quakes
WHERE magnitude_category NOT IN ('micro', 'minor', 'light', 'moderate', 'strong', 'major', 'great')
GROUP BY magnitude_category
UNION ALL
SELECT 'depth_category', depth_category, count(*) FROM staged_quakes
WHERE depth_category NOT IN ('shallow', 'intermediate', 'deep')
GROUP BY depth_category
"""


def check_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged quakes located outside the national bounding box."""
    return checks.outside_bounding_box(_staged(spark, data_dir))


CHECK_BOUNDING_BOX_SQL = """
SELECT event_id, latitude, longitude FROM staged_quakes
WHERE latitude < -11 OR latitude > 6 OR longitude < 95 OR longitude > 141
"""


def check_magnitude_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged quakes whose magnitude is zero or negative."""
    return checks.magnitude_not_positive(_staged(spark, data_dir))


CHECK_MAGNITUDE_POSITIVE_SQL = "SELECT event_id, magnitude FROM staged_quakes WHERE magnitude <= 0"


def check_no_future_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged quakes dated more than one hour after 1 May 2026 00:00 UTC."""
    return checks.future_events(_staged(spark, data_dir), FUTURE_AS_OF)


CHECK_NO_FUTURE_EVENTS_SQL = """
SELECT event_id, event_datetime AT TIME ZONE 'UTC' AS event_datetime FROM staged_quakes
WHERE event_datetime > TIMESTAMPTZ '2026-05-01 00:00:00+00' + INTERVAL 1 HOUR
"""


def check_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the raw table's newest ingestion, graded."""
    return checks.source_freshness(load(spark, data_dir, "raw_quakes"), SOURCE_AS_OF)


CHECK_SOURCE_FRESHNESS_SQL = """
WITH m AS (SELECT max(ingestion_time) AT TIME ZONE 'UTC' AS max_loaded_at FROM raw_quakes),
a AS (SELECT max_loaded_at, epoch(TIMESTAMP '2026-05-21 06:00:00' - max_loaded_at) / 3600.0 AS age_hours FROM m)
SELECT *, CASE WHEN age_hours > 12 THEN 'error' WHEN age_hours > 2 THEN 'warn' ELSE 'pass' END AS status FROM a
"""


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fifteen declared checks over staging, facts and the summary at
    the report time, one row per check."""
    staged, facts = _staged(spark, data_dir), _facts(spark, data_dir)
    return checks.check_suite(staged, facts, summary.quality_summary(facts, REPORT_AS_OF), REPORT_AS_OF)


def sla_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the status gate on the report-time summary.  A run
    applies it with ``checks.enforce_gate``, which raises ``GateFailed`` on a
    verdict that did not pass; this job reports the verdict row itself."""
    return checks.sla_verdict(_summary(spark, data_dir))


