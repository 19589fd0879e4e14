"""Jobs that follow quakes and the feed's health over time, check tables
against each other and compact the bronze history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.jobs.inputs import load, workspace
from quakelake.operators import checks, quakes, summary
from quakelake.plans.layers import raw_from_poll_records, raw_from_snapshot_records
from quakelake.plans.warehouse import (
    CATALOGUE_TABLE,
    HISTORY_TABLE,
    QUERY_RESULTS_TABLE,
    VERSIONS_TABLE,
    VIOLATIONS_TABLE,
)
from quakelake.sources import bronze, feed


# Great-circle distance in DuckDB between (a.lat, a.lon) and (b.lat, b.lon).
KM_SQL = """(2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))))"""


def relocated_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quakes whose epicentre the feed moved, with what replaced each."""
    return quakes.relocated_quakes(load(spark, data_dir, "raw_quakes"))


RELOCATED_QUAKES_SQL = f"""
WITH r AS (SELECT event_id, datetime, coordinates, ingestion_time, regexp_extract(source_file, 'network=([^/]*)', 1) AS network,
                  TRY_CAST(split_part(coordinates, ',', 1) AS DOUBLE) AS lat, TRY_CAST(split_part(coordinates, ',', 2) AS DOUBLE) AS lon
           FROM raw_quakes)
SELECT a.event_id AS old_event_id, b.event_id AS new_event_id, a.network, a.datetime AT TIME ZONE 'UTC' AS event_datetime,
       a.coordinates AS old_coordinates, b.coordinates AS new_coordinates, {KM_SQL} AS moved_km
FROM r a JOIN r b ON a.network = b.network AND a.datetime = b.datetime AND a.network <> ''
 AND (a.lat <> b.lat OR a.lon <> b.lon) AND {KM_SQL} <= 100 AND (b.ingestion_time, b.event_id) > (a.ingestion_time, a.event_id)
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY b.ingestion_time DESC, b.event_id DESC) = 1
"""


def quake_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the fact table with each physical quake once and returns it."""
    warehouse, _ = workspace(spark, "quake_catalogue")
    return warehouse.replace(CATALOGUE_TABLE, quakes.quake_catalogue(load(spark, data_dir, "quake_facts")))


def aftershock_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """What followed each quake of magnitude 6 or more within 100 km and 30 days."""
    return quakes.aftershock_activity(load(spark, data_dir, "quake_facts"))


AFTERSHOCK_ACTIVITY_SQL = f"""
WITH q AS (SELECT event_id, event_datetime AT TIME ZONE 'UTC' AS t, magnitude, latitude AS lat, longitude AS lon
           FROM quake_facts WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.event_id, a.t AS event_datetime, a.magnitude, count(b.event_id) AS follower_count,
       max(b.magnitude) AS largest_magnitude, min(b.t) AS first_follower, max(b.t) AS last_follower
FROM q a LEFT JOIN q b ON b.t > a.t AND b.t <= a.t + INTERVAL 720 HOUR AND {KM_SQL} <= 100
WHERE a.magnitude >= 6 GROUP BY a.event_id, a.t, a.magnitude
"""


def felt_intensity_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how strongly each place felt quakes."""
    return quakes.felt_by_place(load(spark, data_dir, "quake_facts"))


def quake_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every version of each quake that snapshots and polls listed, and
    returns the table.  At one instant snapshots come before polls."""
    warehouse, _ = workspace(spark, "quake_version_history")
    snapshots = bronze.snapshot_records(load(spark, data_dir, "bronze_snapshots"))
    polls = feed.successful_polls(load(spark, data_dir, "feed_polls"))
    columns = ["event_id", *quakes.VERSIONED, F.col("ingestion_time").alias("listed_at")]
    no_path, no_poll = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    stored = raw_from_snapshot_records(snapshots).select(
        *columns, F.struct(F.lit(0).alias("kind"), F.col("source_file").alias("path"), no_poll.alias("poll"), "pos").alias("place")
    )
    polled = raw_from_poll_records(feed.poll_records(polls), no_path).select(
        *columns, F.struct(F.lit(1).alias("kind"), no_path.alias("path"), F.col("poll_id").alias("poll"), "pos").alias("place")
    )
    return warehouse.replace(VERSIONS_TABLE, quakes.version_history(stored.unionByName(polled)))


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges one health summary per day into the history table and returns it;
    a rerun replaces a day's row."""
    warehouse, _ = workspace(spark, "quality_history")
    return warehouse.merge(HISTORY_TABLE, summary.quality_history(load(spark, data_dir, "quake_facts")))


QUALITY_HISTORY_SQL = """
WITH f AS (SELECT *, ingestion_time AT TIME ZONE 'UTC' AS loaded, event_datetime AT TIME ZONE 'UTC' AS t FROM quake_facts),
runs AS (SELECT unnest(generate_series(date_trunc('day', min(loaded)), max(loaded), INTERVAL 1 DAY)) + INTERVAL 1 DAY AS run_time FROM f),
s AS (SELECT run_time, count(*) AS total_records, count(*) FILTER (magnitude >= 7) AS major_earthquake_count,
             count(*) FILTER (NOT magnitude_valid) AS invalid_magnitude_count, count(*) FILTER (NOT depth_valid) AS invalid_depth_count,
             round(epoch(run_time - max(t)) / 3600.0, 2) AS freshness_lag_hours
      FROM runs JOIN f ON loaded < run_time GROUP BY run_time),
g AS (SELECT *, CASE WHEN freshness_lag_hours > 12 THEN 'FAILED' WHEN freshness_lag_hours > 2 THEN 'WARNING' ELSE 'OK' END AS freshness_status,
             CASE WHEN major_earthquake_count > 0 THEN 'WARNING' ELSE 'OK' END AS anomaly_status,
             CASE WHEN invalid_magnitude_count + invalid_depth_count > 0 THEN 'WARNING' ELSE 'OK' END AS quality_status FROM s)
SELECT *, CASE WHEN freshness_status = 'FAILED' THEN 'FAILED'
               WHEN 'WARNING' IN (freshness_status, anomaly_status, quality_status) THEN 'WARNING' ELSE 'OK' END AS pipeline_status FROM g
"""


def cross_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quakes that the fact table lacks, holds outdated or holds alone.  Also
    writes each check's failure count and whether it passed."""
    warehouse, _ = workspace(spark, "cross_table_checks")
    queries = checks.lost_or_outdated(load(spark, data_dir, "raw_quakes"), load(spark, data_dir, "quake_facts"))
    violations = warehouse.replace(VIOLATIONS_TABLE, checks.violating_rows(queries))
    warehouse.replace(QUERY_RESULTS_TABLE, checks.query_results(list(queries), violations))
    return violations


CROSS_TABLE_CHECKS_SQL = """
SELECT 'missing_fact' AS check_name, event_id FROM raw_quakes
WHERE datetime <= (SELECT max(event_datetime) FROM quake_facts) AND event_id NOT IN (SELECT event_id FROM quake_facts)
UNION ALL
SELECT 'outdated_fact', f.event_id FROM quake_facts f JOIN raw_quakes r USING (event_id)
WHERE f.magnitude IS DISTINCT FROM r.magnitude OR f.depth_km IS DISTINCT FROM r.depth_km
   OR f.wilayah IS DISTINCT FROM r.wilayah OR f.dirasakan IS DISTINCT FROM r.dirasakan
UNION ALL
SELECT 'orphaned_fact', event_id FROM quake_facts WHERE event_id NOT IN (SELECT event_id FROM raw_quakes)
"""


def bronze_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies the JSON snapshots to Parquet by date and returns the copy."""
    _, folder = workspace(spark, "bronze_to_parquet")
    return bronze.compact_snapshots(load(spark, data_dir, "bronze_snapshots"), folder)
