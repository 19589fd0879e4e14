"""Jobs over the landed feed polls (table ``feed_polls``): unwrapping
payloads, writing bronze snapshots, live and streaming ingest, the hourly
run and a day-by-day catch-up.

``*_SQL`` constants state the same results in DuckDB SQL over the landed
tables (timestamps as zone-free UTC) and serve as reference answers in the
tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.operators.checks import GateFailed
from quakelake.operators.feed_health import poll_health, report_delay, same_instant_identities, unbroken_coverage as coverage_spans
from quakelake.operators.sketches import distinct_per_group
from quakelake.plans import pipeline
from quakelake.sources import bronze
from quakelake.sources.feed import successful_polls, unwrap_payloads, with_records
from quakelake.streaming.alerts import alert_stream
from quakelake.streaming.ingest import ingest_stream, seed_stream_table
from quakelake.jobs.inputs import load, workspace
from quakelake.jobs.layer_jobs import FACTS_FROM_STG_SQL, FACTS_UTC_SQL, STAGED_UTC_SQL
from quakelake.session import use_utc

# Run time of the hourly run over the landed polls.
HOURLY_AS_OF = "2026-07-01T01:00:00Z"
# Relative error allowed for the per-feed distinct quake estimate.
DISTINCT_RELATIVE_ERROR = 0.01


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feed_polls")


def payload_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed record of each successful poll, each poll once."""
    return unwrap_payloads(_polls(spark, data_dir))


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each feed's last successful poll of each UTC day as that day's
    bronze snapshot and returns what was written."""
    _, bronze_root = workspace(spark, "snapshot_write")
    snapshots = bronze.daily_snapshots(_polls(spark, data_dir))
    bronze.write_snapshots(snapshots, bronze_root)
    return snapshots.select("network", "ingestion_date", "poll_id", "ingestion_time", "source_url", "record_count")


# DuckDB: the successful polls, each once, with their record counts.
OK_POLLS_SQL = """
WITH ok AS (
  SELECT DISTINCT poll_id, network, polled_at AT TIME ZONE 'UTC' AS polled_at, source_url, body
  FROM feed_polls WHERE http_status = 200
), counted AS (
  SELECT *, CAST(polled_at AS DATE) AS ingestion_date,
         CAST(coalesce(json_array_length(CAST(body AS JSON), '$.Infogempa.gempa'), 0) AS BIGINT) AS record_count
  FROM ok
)
"""

SNAPSHOT_WRITE_SQL = (
    OK_POLLS_SQL
    + """SELECT network, ingestion_date, poll_id, polled_at AS ingestion_time, source_url, record_count
FROM (SELECT *, row_number() OVER (PARTITION BY network, ingestion_date ORDER BY polled_at DESC, poll_id DESC) AS rn
      FROM counted) WHERE rn = 1"""
)


def snapshot_write_keep_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every successful poll as its own bronze snapshot."""
    _, bronze_root = workspace(spark, "snapshot_write_keep_all")
    snapshots = bronze.daily_snapshots(_polls(spark, data_dir), keep_all=True)
    bronze.write_snapshots(snapshots, bronze_root, keep_all=True)
    return snapshots.select("poll_id", "network", "ingestion_date", "ingestion_time", "record_count")


SNAPSHOT_WRITE_KEEP_ALL_SQL = (
    OK_POLLS_SQL + "SELECT poll_id, network, ingestion_date, polled_at AS ingestion_time, record_count FROM counted"
)


def distinct_events_seen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, an estimate of how many distinct quakes its successful polls
    published."""
    use_utc(spark)
    rows = pipeline.polled_raw_rows(_polls(spark, data_dir))
    return distinct_per_group(rows, "network", "event_id", DISTINCT_RELATIVE_ERROR).withColumnRenamed(
        "approx_distinct", "approx_distinct_events"
    )


# DuckDB: every polled record as a raw row with its apply order.
POLLED_RAW_SQL = r"""
WITH ok AS (
  SELECT poll_id, network, polled_at, CAST(body AS JSON) AS j FROM feed_polls WHERE http_status = 200
), rec AS (
  SELECT poll_id, network, polled_at,
         unnest(json_extract(j, '$.Infogempa.gempa[*]')) AS r,
         unnest(range(CAST(coalesce(json_array_length(j, '$.Infogempa.gempa'), 0) AS BIGINT))) AS pos
  FROM ok
), polled AS (
  SELECT
    left(sha256((r->>'DateTime') || (r->>'Coordinates')), 16) AS event_id,
    CAST(r->>'DateTime' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS datetime,
    r->>'Coordinates' AS coordinates,
    CAST(r->>'Magnitude' AS DOUBLE) AS magnitude,
    CASE WHEN regexp_matches(trim(replace(r->>'Kedalaman', ' km', '')),
                             '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN TRY_CAST(trim(replace(r->>'Kedalaman', ' km', '')) AS DOUBLE) END AS depth_km,
    CASE WHEN json_type(r, '$.Wilayah') IS NULL THEN '' ELSE r->>'Wilayah' END AS wilayah,
    CASE WHEN json_type(r, '$.Dirasakan') IS NULL THEN '' ELSE r->>'Dirasakan' END AS dirasakan,
    polled_at AT TIME ZONE 'UTC' AS ingestion_time,
    CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS ingestion_date,
    'network=' || network || '/ingestion_date=' || CAST(CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS source_file,
    poll_id, pos
  FROM rec
), batch AS (
  SELECT * EXCLUDE (rn, poll_id, pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time DESC, poll_id DESC, pos DESC) AS rn
    FROM polled) WHERE rn = 1
), target AS (
  SELECT * REPLACE (datetime AT TIME ZONE 'UTC' AS datetime, ingestion_time AT TIME ZONE 'UTC' AS ingestion_time)
  FROM raw_quakes
), ingested AS (
  SELECT * FROM target WHERE event_id NOT IN (SELECT event_id FROM batch)
  UNION ALL SELECT * FROM batch
)
"""


def live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every landed poll into the landed raw table: daily snapshots,
    then an upsert by quake identity."""
    warehouse, bronze_root = workspace(spark, "live_ingest")
    pipeline.seed(warehouse, raw=load(spark, data_dir, "raw_quakes"))
    return pipeline.ingest_polls(_polls(spark, data_dir), warehouse, bronze_root)


LIVE_INGEST_SQL = POLLED_RAW_SQL + "SELECT * FROM ingested"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the landed polls as a stream and upserts each micro-batch into
    the landed raw table; equals ``live_ingest`` except for ``source_file``
    naming, which follows the same rule."""
    warehouse, _ = workspace(spark, "stream_ingest")
    seed_stream_table(warehouse, load(spark, data_dir, "raw_quakes"))
    checkpoint = f"{warehouse.root}/_checkpoints/stream_ingest"
    # A glob, so the stream reads the landed file and any poll file landed beside it.
    return ingest_stream(spark, f"{data_dir.rstrip('/')}/feed_polls*.parquet", warehouse, checkpoint)


STREAM_INGEST_SQL = LIVE_INGEST_SQL


def strong_quake_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watches the landed polls as a stream and returns one alert per quake of
    magnitude 6 or more, from the first poll that listed it as strong."""
    warehouse, _ = workspace(spark, "strong_quake_alerts")
    return alert_stream(spark, f"{data_dir.rstrip('/')}/feed_polls*.parquet", warehouse, f"{warehouse.root}/_checkpoints/alerts")


STRONG_QUAKE_ALERTS_SQL = (
    POLLED_RAW_SQL
    + """SELECT network, datetime AS event_datetime, event_id, magnitude, wilayah, ingestion_time AS alerted_at
FROM (SELECT p.*, o.network, row_number() OVER (PARTITION BY o.network, datetime ORDER BY ingestion_time, p.poll_id, pos) AS rn
      FROM polled p JOIN (SELECT DISTINCT poll_id, network FROM feed_polls) o USING (poll_id) WHERE magnitude >= 6)
WHERE rn = 1"""
)


def hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full run over the landed polls and tables at 1 July 2026 01:00
    UTC: ingest, advance staging and facts, summary, checks and gate.
    Returns the summary row, also when the gate stopped the run."""
    warehouse, bronze_root = workspace(spark, "hourly_run")
    pipeline.seed(
        warehouse,
        raw=load(spark, data_dir, "raw_quakes"),
        staged=load(spark, data_dir, "staged_quakes"),
        facts=load(spark, data_dir, "quake_facts"),
    )
    try:
        return pipeline.hourly_run(_polls(spark, data_dir), warehouse, bronze_root, HOURLY_AS_OF).summary
    except GateFailed as stopped:
        # The gate stopped the run after every table was written; the
        # report is the summary the run left behind.
        return stopped.result.summary


def incremental_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ingest, staging and facts once per UTC day of landed polls over
    the landed tables; returns the final facts."""
    warehouse, bronze_root = workspace(spark, "incremental_catchup")
    pipeline.seed(
        warehouse,
        raw=load(spark, data_dir, "raw_quakes"),
        staged=load(spark, data_dir, "staged_quakes"),
        facts=load(spark, data_dir, "quake_facts"),
    )
    return pipeline.incremental_catchup(_polls(spark, data_dir), warehouse, bronze_root)


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: polls, successes, failures, duplicate landings, empty polls
    and the newest successful poll."""
    return poll_health(_polls(spark, data_dir))


FEED_POLL_HEALTH_SQL = """
WITH p AS (
  SELECT network, poll_id, polled_at AT TIME ZONE 'UTC' AS polled_at, http_status = 200 AS ok,
         CASE WHEN http_status = 200
              THEN coalesce(json_array_length(CAST(body AS JSON), '$.Infogempa.gempa'), 0) END AS records
  FROM feed_polls
)
SELECT network,
       count(DISTINCT poll_id) AS polls,
       count(DISTINCT CASE WHEN ok THEN poll_id END) AS successful_polls,
       count(DISTINCT CASE WHEN NOT ok THEN poll_id END) AS failed_polls,
       count(*) - count(DISTINCT poll_id) AS duplicate_landings,
       count(DISTINCT CASE WHEN records = 0 THEN poll_id END) AS empty_polls,
       max(CASE WHEN ok THEN polled_at END) AS last_success_at
FROM p GROUP BY network
"""


def same_instant_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quakes the feeds listed under several identities for one instant and
    one coordinates text."""
    use_utc(spark)
    return same_instant_identities(pipeline.polled_raw_rows(_polls(spark, data_dir)))


SAME_INSTANT_QUAKES_SQL = (
    POLLED_RAW_SQL
    + """, keys AS (SELECT DISTINCT datetime, coordinates, event_id FROM polled)
SELECT datetime AS event_datetime, coordinates, count(*) AS identities,
       min(event_id) AS first_event_id, max(event_id) AS last_event_id
FROM keys GROUP BY datetime, coordinates HAVING count(*) > 1"""
)


def feed_report_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the delay between a quake's event time and the first poll
    that listed it: count, median, 90th percentile, maximum and late quakes."""
    use_utc(spark)
    return report_delay(pipeline.polled_raw_rows(_polls(spark, data_dir)))


def unbroken_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans for which stored snapshots and polls together hold every quake
    that a feed listed."""
    stored = bronze.parse_envelopes(load(spark, data_dir, "bronze_snapshots")).select(
        F.regexp_extract("snapshot_path", "network=([^/]*)", 1).alias("network"), F.col("ingestion_time").alias("listed_at"), "records"
    )
    polled = with_records(successful_polls(_polls(spark, data_dir))).select("network", F.col("polled_at").alias("listed_at"), "records")
    return coverage_spans(stored.unionByName(polled))


UNBROKEN_COVERAGE_SQL = """
WITH held AS (
  SELECT regexp_extract(snapshot_path, 'network=([^/]*)', 1) AS network, CAST(content->>'$.ingestion_time' AS TIMESTAMPTZ) AS listed_at,
         CAST(content->'$.records' AS JSON[]) AS records FROM bronze_snapshots
  UNION ALL SELECT network, polled_at, CAST(body->'$.Infogempa.gempa' AS JSON[]) FROM feed_polls WHERE http_status = 200),
listings AS (SELECT network, listed_at, list(DISTINCT CAST(record->>'$.DateTime' AS TIMESTAMPTZ)) AS instants
             FROM (SELECT network, listed_at, unnest(records) AS record FROM held) GROUP BY ALL),
marked AS (SELECT *, CASE WHEN list_has_any(instants, lag(instants) OVER (PARTITION BY network ORDER BY listed_at)) THEN 0 ELSE 1 END AS starts
           FROM listings),
spans AS (SELECT *, sum(starts) OVER (PARTITION BY network ORDER BY listed_at) AS span FROM marked)
SELECT network, min(listed_at) AT TIME ZONE 'UTC' AS span_start, max(listed_at) AT TIME ZONE 'UTC' AS span_end,
       count(DISTINCT listed_at) AS listings, count(DISTINCT instant) AS quakes
FROM (SELECT network, listed_at, span, unnest(instants) AS instant FROM spans) GROUP BY network, span
"""
