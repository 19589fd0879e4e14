"""Jobs over the landed bronze snapshots (table ``bronze_snapshots``).

Each job takes a session and a data folder and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over the landed
tables (timestamps as zone-free UTC) and serve as reference answers in the
tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions import parsing
from quakelake.operators.merge import newest_wins
from quakelake.operators import ranking
from quakelake.plans import pipeline
from quakelake.plans.layers import raw_from_snapshot_records
from quakelake.plans.warehouse import RAW_TABLE
from quakelake.schemas import RAW_COLUMNS
from quakelake.sources import bronze
from quakelake.jobs.inputs import load, workspace
from quakelake.jobs.layer_jobs import FACTS_FROM_STG_SQL

# Date range of the monthly range scan.
RANGE_SCAN_FROM = "2026-03-01"
RANGE_SCAN_TO = "2026-03-31"
# Start of the replays that begin mid-May (no end bound).
REPLAY_FROM = "2026-05-15"


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bronze_snapshots")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze.snapshot_records(_snapshots(spark, data_dir))


# DuckDB: one row per record of every envelope with its 0-based position.
BRONZE_RECORDS_SQL = """
WITH env AS (
  SELECT snapshot_path, ingestion_date, CAST(content AS JSON) AS j FROM bronze_snapshots
), rec AS (
  SELECT snapshot_path, ingestion_date,
         CAST(j->>'ingestion_time' AS TIMESTAMPTZ) AS ingestion_time,
         unnest(json_extract(j, '$.records[*]')) AS r,
         unnest(range(CAST(json_array_length(j, '$.records') AS BIGINT))) AS pos
  FROM env
)
"""

# DuckDB: the ten raw columns of each record, plus its position.
RAW_RECORDS_SQL = (
    BRONZE_RECORDS_SQL
    + r""", raw AS (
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
    ingestion_time AT TIME ZONE 'UTC' AS ingestion_time,
    ingestion_date,
    snapshot_path AS source_file,
    CAST(pos AS INTEGER) AS pos
  FROM rec
)
"""
)

RAW_QUAKES_UTC_SQL = """
SELECT event_id, datetime AT TIME ZONE 'UTC' AS datetime, coordinates, magnitude, depth_km,
       wilayah, dirasakan, ingestion_time AT TIME ZONE 'UTC' AS ingestion_time, ingestion_date, source_file
FROM raw_quakes
"""


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every snapshot, with its position and the
    envelope's ingestion time as an instant."""
    return _records(spark, data_dir)


def snapshot_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of March 2026 with their declared record counts."""
    chosen = bronze.in_date_range(_snapshots(spark, data_dir), RANGE_SCAN_FROM, RANGE_SCAN_TO)
    return bronze.declared_record_count(chosen)


SNAPSHOT_RANGE_SCAN_SQL = """
SELECT snapshot_path, ingestion_date, CAST(CAST(content AS JSON)->>'record_count' AS BIGINT) AS record_count
FROM bronze_snapshots
WHERE ingestion_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
"""


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot with its declared record count and its rank in path order."""
    return bronze.snapshot_inventory(_snapshots(spark, data_dir))


SNAPSHOT_INVENTORY_SQL = """
SELECT snapshot_path, ingestion_date, CAST(CAST(content AS JSON)->>'record_count' AS BIGINT) AS record_count,
       row_number() OVER (ORDER BY CAST(snapshot_path AS BLOB)) AS path_rank
FROM bronze_snapshots
"""


def replay_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshots a replay from 15 May 2026 would load, in load order."""
    return bronze.replay_plan(_snapshots(spark, data_dir), REPLAY_FROM, None)


REPLAY_PLAN_SQL = """
SELECT row_number() OVER (ORDER BY ingestion_date, CAST(snapshot_path AS BLOB)) AS load_order,
       ingestion_date, snapshot_path, CAST(CAST(content AS JSON)->>'record_count' AS BIGINT) AS record_count
FROM bronze_snapshots
WHERE ingestion_date >= DATE '2026-05-15'
"""


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze record as typed raw columns plus its position."""
    return raw_from_snapshot_records(_records(spark, data_dir))


RAW_EVENTS_SQL = RAW_RECORDS_SQL + "SELECT * FROM raw"


def lineage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze record's source file, position, poll time and partition date."""
    return _records(spark, data_dir).select(
        F.col("snapshot_path").alias("source_file"), "pos", "ingestion_time", "ingestion_date"
    )


LINEAGE_COLUMNS_SQL = (
    BRONZE_RECORDS_SQL
    + """SELECT snapshot_path AS source_file, CAST(pos AS INTEGER) AS pos,
       ingestion_time AT TIME ZONE 'UTC' AS ingestion_time, ingestion_date FROM rec"""
)


def event_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze record's quake identity from its unparsed texts."""
    r = F.col("record")
    return _records(spark, data_dir).select(
        "snapshot_path",
        "pos",
        parsing.event_key(parsing.required_text(r, "DateTime"), parsing.required_text(r, "Coordinates")).alias(
            "event_id"
        ),
    )


EVENT_KEY_SQL = (
    BRONZE_RECORDS_SQL
    + """SELECT snapshot_path, CAST(pos AS INTEGER) AS pos,
       left(sha256((r->>'DateTime') || (r->>'Coordinates')), 16) AS event_id FROM rec"""
)


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze record's DateTime text and the instant it denotes."""
    text = parsing.required_text(F.col("record"), "DateTime")
    return _records(spark, data_dir).select(
        "snapshot_path",
        "pos",
        text.alias("date_time_text"),
        parsing.parse_event_time(text).alias("event_datetime"),
    )


EVENT_TIME_PARSE_SQL = (
    BRONZE_RECORDS_SQL
    + """SELECT snapshot_path, CAST(pos AS INTEGER) AS pos, r->>'DateTime' AS date_time_text,
       CAST(r->>'DateTime' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_datetime FROM rec"""
)


def magnitude_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze record's magnitude, read strictly."""
    return _records(spark, data_dir).select(
        "snapshot_path", "pos", parsing.parse_magnitude(F.col("record")["Magnitude"]).alias("magnitude")
    )


MAGNITUDE_PARSE_SQL = (
    BRONZE_RECORDS_SQL
    + """SELECT snapshot_path, CAST(pos AS INTEGER) AS pos, CAST(r->>'Magnitude' AS DOUBLE) AS magnitude FROM rec"""
)


def depth_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze record's depth in kilometres, null where unreadable."""
    return _records(spark, data_dir).select(
        "snapshot_path", "pos", parsing.parse_depth(F.col("record")["Kedalaman"]).alias("depth_km")
    )


DEPTH_PARSE_SQL = RAW_RECORDS_SQL + "SELECT source_file AS snapshot_path, pos, depth_km FROM raw"


def text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze record's region and felt-report texts."""
    r = F.col("record")
    return _records(spark, data_dir).select(
        "snapshot_path",
        "pos",
        parsing.text_or_empty(r, "Wilayah").alias("wilayah"),
        parsing.text_or_empty(r, "Dirasakan").alias("dirasakan"),
    )


TEXT_DEFAULTS_SQL = RAW_RECORDS_SQL + "SELECT source_file AS snapshot_path, pos, wilayah, dirasakan FROM raw"


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently ingested version of each quake among all bronze
    records; ties go to the larger snapshot path, then the later position."""
    rows = raw_events(spark, data_dir)
    return ranking.latest_per_key(rows, "event_id", ["ingestion_time", "source_file", "pos"]).select(*RAW_COLUMNS)


LATEST_PER_KEY_SQL = (
    RAW_RECORDS_SQL
    + """SELECT * EXCLUDE (rn, pos) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY ingestion_time DESC, CAST(source_file AS BLOB) DESC, pos DESC) AS rn
  FROM raw) WHERE rn = 1"""
)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays every snapshot into the raw table: records processed before
    deduplication, and rows in the raw table afterwards."""
    warehouse, _ = workspace(spark, "load_counts")
    pipeline.seed(warehouse, raw=load(spark, data_dir, "raw_quakes"))
    result = pipeline.backfill_replay(_snapshots(spark, data_dir), warehouse)
    return result.table.agg(
        F.lit(result.rows_processed).cast("bigint").alias("rows_processed"),
        F.count(F.lit(1)).alias("table_rows"),
    )


LOAD_COUNTS_SQL = (
    RAW_RECORDS_SQL
    + """SELECT (SELECT count(*) FROM raw) AS rows_processed,
       (SELECT count(DISTINCT event_id) FROM (SELECT event_id FROM raw UNION ALL SELECT event_id FROM raw_quakes))
         AS table_rows"""
)


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the records of the newest bronze day into the raw table; the
    last record per key (by snapshot path, then position) wins."""
    warehouse, _ = workspace(spark, "keyed_upsert")
    snapshots = _snapshots(spark, data_dir)
    newest = snapshots.where(F.col("ingestion_date") == snapshots.select(F.max("ingestion_date")).scalar())
    rows = raw_from_snapshot_records(bronze.snapshot_records(newest))
    batch = ranking.latest_per_key(rows, "event_id", ["source_file", "pos"]).select(*RAW_COLUMNS)
    pipeline.seed(warehouse, raw=load(spark, data_dir, "raw_quakes"))
    return warehouse.merge(RAW_TABLE, batch)


KEYED_UPSERT_SQL = (
    RAW_RECORDS_SQL
    + """, batch AS (
  SELECT * EXCLUDE (rn, pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY CAST(source_file AS BLOB) DESC, pos DESC) AS rn
    FROM raw WHERE ingestion_date = (SELECT max(ingestion_date) FROM bronze_snapshots)) WHERE rn = 1
), target AS ("""
    + RAW_QUAKES_UTC_SQL
    + """)
SELECT * FROM target WHERE event_id NOT IN (SELECT event_id FROM batch)
UNION ALL SELECT * FROM batch"""
)


def newest_wins_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays every snapshot, letting a record replace a raw row only when it
    was ingested no earlier than that row."""
    warehouse, _ = workspace(spark, "newest_wins_upsert")
    rows = raw_events(spark, data_dir)
    merged = newest_wins(
        load(spark, data_dir, "raw_quakes"), rows, "ingestion_time", ["source_file", "pos"], RAW_COLUMNS
    )
    return warehouse.replace(RAW_TABLE, merged)


NEWEST_WINS_UPSERT_SQL = (
    RAW_RECORDS_SQL
    + """, target AS ("""
    + RAW_QUAKES_UTC_SQL
    + """), cand AS (
  SELECT *, 0 AS src, NULL::BLOB AS path_order, NULL::INTEGER AS pos FROM target
  UNION ALL
  SELECT * EXCLUDE (pos), 1 AS src, CAST(source_file AS BLOB) AS path_order, pos FROM raw
)
SELECT * EXCLUDE (rn, src, path_order, pos) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
      ORDER BY ingestion_time DESC, src DESC, path_order DESC NULLS LAST, pos DESC NULLS LAST) AS rn
  FROM cand) WHERE rn = 1"""
)

# DuckDB: replaying snapshots of a date range over raw_quakes.
REPLAY_ALL_SQL = (
    RAW_RECORDS_SQL
    + """, batch AS (
  SELECT * EXCLUDE (rn, pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
        ORDER BY ingestion_date DESC, CAST(source_file AS BLOB) DESC, pos DESC) AS rn
    FROM raw WHERE ingestion_date >= {date_from}) WHERE rn = 1
), target AS ("""
    + RAW_QUAKES_UTC_SQL
    + """), replayed AS (
SELECT * FROM target WHERE event_id NOT IN (SELECT event_id FROM batch)
UNION ALL SELECT * FROM batch
)
"""
)

BACKFILL_REPLAY_SQL = REPLAY_ALL_SQL.format(date_from="DATE '0001-01-01'") + "SELECT * FROM replayed"


def backfill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays every bronze snapshot into the raw table in one job."""
    warehouse, _ = workspace(spark, "backfill_replay")
    pipeline.seed(warehouse, raw=load(spark, data_dir, "raw_quakes"))
    return pipeline.backfill_replay(_snapshots(spark, data_dir), warehouse).table


def replay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What replaying every snapshot would add to the raw table, change in it or set
    back to an older version; writes nothing."""
    return pipeline.replay_impact(_snapshots(spark, data_dir), load(spark, data_dir, "raw_quakes"))


REPLAY_IMPACT_SQL = (
    REPLAY_ALL_SQL.format(date_from="DATE '0001-01-01'")
    + """, compared AS (
  SELECT b.event_id, t.event_id IS NULL AS added,
         list_filter([CASE WHEN t.magnitude IS DISTINCT FROM b.magnitude THEN 'magnitude' END,
                      CASE WHEN t.depth_km IS DISTINCT FROM b.depth_km THEN 'depth_km' END,
                      CASE WHEN t.wilayah IS DISTINCT FROM b.wilayah THEN 'wilayah' END,
                      CASE WHEN t.dirasakan IS DISTINCT FROM b.dirasakan THEN 'dirasakan' END], lambda x: x IS NOT NULL) AS differing,
         t.ingestion_time AS old_ingestion_time, b.ingestion_time AS new_ingestion_time
  FROM batch b LEFT JOIN target t USING (event_id)
)
SELECT event_id, CASE WHEN added THEN 'added' WHEN old_ingestion_time > new_ingestion_time THEN 'reverted' ELSE 'updated' END AS change,
       CASE WHEN added THEN [] ELSE differing END AS changed_columns, old_ingestion_time, new_ingestion_time
FROM compared WHERE added OR len(differing) > 0"""
)


def day_by_day_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays bronze one ingestion date at a time into the raw table."""
    warehouse, _ = workspace(spark, "day_by_day_replay")
    pipeline.seed(warehouse, raw=load(spark, data_dir, "raw_quakes"))
    return pipeline.day_by_day_replay(_snapshots(spark, data_dir), warehouse)


DAY_BY_DAY_REPLAY_SQL = BACKFILL_REPLAY_SQL


def backfill_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays snapshots from 15 May 2026 into the raw table, then rebuilds
    staging and facts in full; returns the facts."""
    warehouse, _ = workspace(spark, "backfill_refresh")
    pipeline.seed(warehouse, raw=load(spark, data_dir, "raw_quakes"))
    return pipeline.backfill_refresh(_snapshots(spark, data_dir), warehouse, REPLAY_FROM, None)


def full_rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds every layer from bronze alone; returns the facts."""
    warehouse, _ = workspace(spark, "full_rebuild_from_bronze")
    return pipeline.full_rebuild(_snapshots(spark, data_dir), warehouse)


