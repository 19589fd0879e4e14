"""Jobs over the landed raw, staging and fact tables: enrichment columns,
full and incremental builds of staging and facts, and keyed merges.

``*_SQL`` constants state the same results in DuckDB SQL over the landed
tables (timestamps as zone-free UTC) and serve as reference answers in the
tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions import classify, parsing
from quakelake.operators.merge import after_high_water
from quakelake.plans import pipeline
from quakelake.plans.layers import event_facts, staged_events
from quakelake.plans.warehouse import FACT_TABLE, STAGING_TABLE
from quakelake.jobs.inputs import load, workspace

# DuckDB: a decimal number read from text, else null.
_NUMBER = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


# DuckDB: the fact columns computed from staging rows in a relation ``stg``.
FACTS_FROM_STG_SQL = """
SELECT event_id, event_datetime, CAST(event_datetime AS DATE) AS event_date,
       date_trunc('hour', event_datetime) AS event_hour, coordinates, latitude, longitude,
       magnitude, magnitude_category, magnitude >= 6.0 AS is_high_magnitude, magnitude >= 7.0 AS is_major_earthquake,
       depth_km, depth_category, wilayah, dirasakan, magnitude_valid, depth_valid,
       ingestion_time, ingestion_date, source_file
FROM stg
"""

RAW_UTC_SQL = """
raw AS (SELECT * REPLACE (datetime AT TIME ZONE 'UTC' AS datetime,
                          ingestion_time AT TIME ZONE 'UTC' AS ingestion_time) FROM raw_quakes)
"""
STAGED_UTC_SQL = """
staged AS (SELECT * REPLACE (event_datetime AT TIME ZONE 'UTC' AS event_datetime,
                             ingestion_time AT TIME ZONE 'UTC' AS ingestion_time) FROM staged_quakes)
"""
FACTS_UTC_SQL = """
facts AS (SELECT * REPLACE (event_datetime AT TIME ZONE 'UTC' AS event_datetime,
                            event_hour AT TIME ZONE 'UTC' AS event_hour,
                            ingestion_time AT TIME ZONE 'UTC' AS ingestion_time) FROM quake_facts)
"""


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_quakes")


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "staged_quakes")


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "quake_facts")


def coordinate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude of each raw quake, each a number or null."""
    return _raw(spark, data_dir).select(
        "event_id",
        parsing.latitude("coordinates").alias("latitude"),
        parsing.longitude("coordinates").alias("longitude"),
    )


def magnitude_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The magnitude class of each raw quake."""
    return _raw(spark, data_dir).select("event_id", classify.magnitude_category().alias("magnitude_category"))


def depth_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The depth class of each raw quake."""
    return _raw(spark, data_dir).select("event_id", classify.depth_category().alias("depth_category"))


def validity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw quake's magnitude and depth lie in range."""
    return _raw(spark, data_dir).select(
        "event_id",
        classify.magnitude_valid().alias("magnitude_valid"),
        classify.depth_valid().alias("depth_valid"),
    )


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar date and hour of each staged quake."""
    return _staged(spark, data_dir).select(
        "event_id",
        classify.event_date("event_datetime", "UTC").alias("event_date"),
        classify.event_hour("event_datetime", "UTC").alias("event_hour"),
    )


TIME_BUCKETS_SQL = (
    "WITH " + STAGED_UTC_SQL + ", stg AS (SELECT * FROM staged), facts AS (" + FACTS_FROM_STG_SQL + ") "
    "SELECT event_id, event_date, event_hour FROM facts"
)


def severity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """High (magnitude 6 or more) and major (7 or more) flags of staged quakes."""
    return _staged(spark, data_dir).select(
        "event_id",
        classify.is_high_magnitude().alias("is_high_magnitude"),
        classify.is_major_earthquake().alias("is_major_earthquake"),
    )


SEVERITY_FLAGS_SQL = (
    "WITH " + STAGED_UTC_SQL + ", stg AS (SELECT * FROM staged), facts AS (" + FACTS_FROM_STG_SQL + ") "
    "SELECT event_id, is_high_magnitude, is_major_earthquake FROM facts"
)


def staged_events_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the staging table in full from the raw table."""
    warehouse, _ = workspace(spark, "staged_events_rebuild")
    return warehouse.replace(STAGING_TABLE, staged_events(_raw(spark, data_dir)))


def staged_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advances the landed staging table with raw rows ingested after its
    newest ingestion time."""
    warehouse, _ = workspace(spark, "staged_events_incremental")
    pipeline.seed(warehouse, staged=_staged(spark, data_dir))
    return pipeline.advance_staging(warehouse, _raw(spark, data_dir))


def event_facts_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the fact table in full from the staging table."""
    warehouse, _ = workspace(spark, "event_facts_rebuild")
    return warehouse.replace(FACT_TABLE, event_facts(_staged(spark, data_dir)))


EVENT_FACTS_REBUILD_SQL = "WITH " + STAGED_UTC_SQL + ", stg AS (SELECT * FROM staged) " + FACTS_FROM_STG_SQL


def _facts_advanced_by(high_water: str) -> str:
    return (
        "WITH "
        + STAGED_UTC_SQL
        + ", "
        + FACTS_UTC_SQL
        + f""", stg AS (SELECT * FROM staged WHERE (SELECT max({high_water}) FROM facts) IS NULL
                      OR {high_water} > (SELECT max({high_water}) FROM facts)),
delta AS ("""
        + FACTS_FROM_STG_SQL
        + """)
SELECT * FROM facts WHERE event_id NOT IN (SELECT event_id FROM delta)
UNION ALL SELECT * FROM delta"""
    )


def event_facts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advances the landed fact table with staged quakes that occurred after
    its newest event time."""
    warehouse, _ = workspace(spark, "event_facts_incremental")
    pipeline.seed(warehouse, facts=_facts(spark, data_dir))
    return pipeline.advance_facts(warehouse, _staged(spark, data_dir), "event_datetime")


EVENT_FACTS_INCREMENTAL_SQL = _facts_advanced_by("event_datetime")


def event_facts_by_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advances the landed fact table by ingestion time, so late-reported
    quakes and revisions reach it."""
    warehouse, _ = workspace(spark, "event_facts_by_ingestion")
    pipeline.seed(warehouse, facts=_facts(spark, data_dir))
    return pipeline.advance_facts(warehouse, _staged(spark, data_dir), "ingestion_time")


EVENT_FACTS_BY_INGESTION_SQL = _facts_advanced_by("ingestion_time")


def ingestion_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows ingested strictly after the newest staged row."""
    return after_high_water(_raw(spark, data_dir), _staged(spark, data_dir), "ingestion_time")


INGESTION_HIGH_WATER_SQL = (
    "WITH "
    + RAW_UTC_SQL
    + ", "
    + STAGED_UTC_SQL
    + """SELECT * FROM raw WHERE (SELECT max(ingestion_time) FROM staged) IS NULL
          OR ingestion_time > (SELECT max(ingestion_time) FROM staged)"""
)


def event_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose event time is strictly after the newest fact."""
    return after_high_water(_staged(spark, data_dir), _facts(spark, data_dir), "event_datetime")


EVENT_HIGH_WATER_SQL = (
    "WITH "
    + STAGED_UTC_SQL
    + ", "
    + FACTS_UTC_SQL
    + """SELECT * FROM staged WHERE (SELECT max(event_datetime) FROM facts) IS NULL
          OR event_datetime > (SELECT max(event_datetime) FROM facts)"""
)


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges every staged quake, as a fact row, into the landed fact table by key."""
    warehouse, _ = workspace(spark, "incremental_merge")
    pipeline.seed(warehouse, facts=_facts(spark, data_dir))
    return warehouse.merge(FACT_TABLE, event_facts(_staged(spark, data_dir)))


INCREMENTAL_MERGE_SQL = (
    "WITH "
    + STAGED_UTC_SQL
    + ", "
    + FACTS_UTC_SQL
    + ", stg AS (SELECT * FROM staged), delta AS ("
    + FACTS_FROM_STG_SQL
    + """)
SELECT * FROM facts WHERE event_id NOT IN (SELECT event_id FROM delta)
UNION ALL SELECT * FROM delta"""
)


# Event time from which staged rows are merged when the fact table's columns change.
SCHEMA_CHANGE_FROM = "2026-05-06T00:00:00Z"


def merged_into_older_schema(spark: SparkSession, data_dir: str, facts: DataFrame) -> DataFrame:
    """Merges the newest staged quakes into a fact table whose columns are those of an
    older release: missing columns are added, dropped ones go and types follow."""
    warehouse, _ = workspace(spark, "schema_sync")
    warehouse.replace(FACT_TABLE, facts)
    newest = _staged(spark, data_dir).where(F.col("event_datetime") >= F.lit(SCHEMA_CHANGE_FROM).cast("timestamp"))
    return warehouse.merge(FACT_TABLE, event_facts(newest))
