"""Composite jobs: live ingest, replay, incremental and full refresh of the
layers, and the hourly run with checks and the status gate.

Every step is a Spark job over whole tables; the Python code only decides
the order of steps.  Loops run over dates (a calendar-bounded list), never
over data rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions.timeparts import local_date
from quakelake.operators.checks import GateFailed, check_suite, enforce_gate, sla_verdict
from quakelake.operators.ranking import latest_per_key
from quakelake.operators.summary import quality_summary
from quakelake.plans.layers import (
    event_facts,
    raw_from_poll_records,
    raw_from_snapshot_records,
    staged_events,
)
from quakelake.plans.warehouse import (
    CHECK_RESULTS_TABLE,
    FACT_TABLE,
    QUARANTINE_TABLE,
    RAW_TABLE,
    STAGING_TABLE,
    SUMMARY_TABLE,
    TableSpec,
    Warehouse,
)
from quakelake.schemas import RAW_COLUMNS
from quakelake.sources.bronze import (
    in_date_range,
    snapshot_folder,
    snapshot_records,
    snapshots_of,
    write_snapshots,
)
from quakelake.sources.feed import poll_records, successful_polls, with_records, with_sound_records

# Order in which replayed snapshot records are applied: oldest partition
# first, then path, then position in the envelope.
REPLAY_ORDER = ("ingestion_date", "source_file", "pos")
# Order in which polled records are applied.
POLL_ORDER = ("polled_at", "poll_id", "pos")


def seed(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    staged: DataFrame | None = None,
    facts: DataFrame | None = None,
) -> None:
    """Writes existing layer tables into the warehouse as the starting state."""
    for spec, df in ((RAW_TABLE, raw), (STAGING_TABLE, staged), (FACT_TABLE, facts)):
        if df is not None:
            warehouse.replace(spec, df)


def parsed_polls(polls: DataFrame, quarantine: bool = False) -> DataFrame:
    """Successful polls with their record arrays parsed and their UTC day.  With
    ``quarantine`` unreadable records are kept apart instead of failing the job."""
    ok = successful_polls(
        polls.select("poll_id", "network", "polled_at", "source_url", "http_status", "body"), dedupe=False
    )
    return (with_sound_records if quarantine else with_records)(ok.drop("http_status"))


def raw_rows_of(parsed: DataFrame) -> DataFrame:
    """Raw rows of every record of parsed polls, with the columns that order
    them.  A poll landed twice yields identical rows with equal order keys,
    so the upsert counts it once without a separate shuffle."""
    return raw_from_poll_records(poll_records(parsed), snapshot_folder())


def polled_raw_rows(polls: DataFrame) -> DataFrame:
    """Raw rows of every record of every successful poll (see ``raw_rows_of``)."""
    return raw_rows_of(parsed_polls(polls))


def ingest_polls(polls: DataFrame, warehouse: Warehouse, bronze_root: str, quarantine: bool = False) -> DataFrame:
    """Live ingest of landed polls: writes each feed's daily snapshot from its
    last successful poll of the day, then upserts every polled record into
    the raw table by quake identity.  Records apply in order of
    ``polled_at``, ``poll_id`` and position; the last one per key wins
    whatever the age of the row it replaces.  Failed polls change nothing.

    A body or record that can't be read fails the job before anything is
    written.  With ``quarantine`` it is set aside in the quarantine table instead,
    with its text and what is wrong, and everything else loads; snapshots then hold
    the sound records only, so they replay.

    Bodies are parsed once: the parsed batch is kept on the executors for
    both the snapshot write and the upsert (a lost block is re-parsed from
    the landed polls).  The two don't depend on each other and run side by side, as
    most of the snapshots' time goes into making folders.  Returns the stored raw
    table once both are done; a failure of either fails the ingest."""
    parsed = parsed_polls(polls, quarantine).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine:
            set_aside(parsed, warehouse)
        # A poll whose body could not be read counts as failed: it replaces no snapshot.
        read = parsed.where(~F.exists("rejects", lambda r: r["pos"].isNull())).drop("rejects") if quarantine else parsed
        batch = latest_per_key(raw_rows_of(read), "event_id", list(POLL_ORDER)).select(*RAW_COLUMNS)
        with ThreadPoolExecutor(1) as beside:
            snapshots = beside.submit(inheritable_thread_target(write_snapshots), snapshots_of(read), bronze_root)
            table = warehouse.merge(RAW_TABLE, batch)
            snapshots.result()
        return table
    finally:
        parsed.unpersist()


def set_aside(parsed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merges the rejects of inspected polls into the quarantine table, each poll
    once, and returns the table.  A rerun adds nothing twice."""
    rejects = parsed.select("poll_id", "network", "polled_at", F.explode("rejects").alias("reject")).select(
        "poll_id", "network", "polled_at", "reject.*"
    )
    place = F.concat_ws("/", F.col("poll_id").cast("string"), F.col("pos").cast("string"))
    return warehouse.merge(QUARANTINE_TABLE, rejects.withColumn("_reject", place).dropDuplicates(["_reject"]))


@dataclass
class ReplayResult:
    table: DataFrame
    snapshots: DataFrame

    @property
    def rows_processed(self) -> int:
        """The number of records in the replayed snapshots, counted when asked for."""
        return snapshot_records(self.snapshots).count()


def replay_batch(snapshots: DataFrame, date_from=None, date_to=None, count_as: str | None = None) -> DataFrame:
    """The raw rows a replay applies: for each key, the record that comes
    last in replay order among the snapshots in range.  ``count_as`` adds
    the number of records each key had."""
    rows = raw_from_snapshot_records(snapshot_records(in_date_range(snapshots, date_from, date_to)))
    extra = [count_as] if count_as else []
    return latest_per_key(rows, "event_id", list(REPLAY_ORDER), count_as=count_as).select(*RAW_COLUMNS, *extra)


def backfill_replay(
    snapshots: DataFrame,
    warehouse: Warehouse,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
) -> ReplayResult:
    """Replays snapshots in a date range into the raw table, keeping each
    envelope's own ingestion time.  One job, no per-day loop: the replay
    order is the ordering of ``latest_per_key``.  A record that cannot be
    converted fails the job before anything is published.  Returns the raw
    table and the number of records processed before deduplication."""
    table = warehouse.merge(RAW_TABLE, replay_batch(snapshots, date_from, date_to))
    return ReplayResult(table, in_date_range(snapshots, date_from, date_to))


#: What a replay changes about a quake, apart from when and where it was ingested.
COMPARED = ("magnitude", "depth_km", "wilayah", "dirasakan")


def replay_impact(
    snapshots: DataFrame, raw: DataFrame, date_from: date | str | None = None, date_to: date | str | None = None
) -> DataFrame:
    """What ``backfill_replay`` over the same range would do to ``raw``, writing
    nothing: a row for each quake that it adds or whose values it changes.  A quake is
    ``reverted`` where the row in ``raw`` was ingested later than the record that
    would replace it."""
    new = replay_batch(snapshots, date_from, date_to).select(
        "event_id", F.struct(*COMPARED).alias("new"), F.col("ingestion_time").alias("new_ingestion_time")
    )
    old = raw.select("event_id", F.struct(*COMPARED).alias("old"), F.col("ingestion_time").alias("old_ingestion_time"))
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]
    added = F.col("old").isNull()
    columns = F.when(added, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    change = F.when(added, "added").when(F.col("old_ingestion_time") > F.col("new_ingestion_time"), "reverted").otherwise("updated")
    compared = new.join(old, "event_id", "left").select(
        "event_id", change.alias("change"), columns.alias("changed_columns"), "old_ingestion_time", "new_ingestion_time"
    )
    return compared.where((F.col("change") == "added") | (F.size("changed_columns") > 0))


def day_by_day_replay(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replays bronze one ingestion date at a time, oldest first, each day a
    separate load that is written before the next starts (a failed day
    leaves earlier days loaded).  Equals ``backfill_replay`` over all days."""
    days = sorted(r[0] for r in snapshots.select("ingestion_date").distinct().collect())
    table = warehouse.read(RAW_TABLE)
    for day in days:
        table = backfill_replay(snapshots, warehouse, day, day).table
    return table


def advance_staging(warehouse: Warehouse, raw: DataFrame | None = None) -> DataFrame:
    """Incremental staging: raw rows ingested strictly after the newest
    staged row replace staging rows by key.  An empty or missing staging
    table is a first run.  Without ``raw`` the stored raw table is used, and
    only its months with newer rows are read."""
    return warehouse.merge(STAGING_TABLE, staged_events(_newer(warehouse, raw, RAW_TABLE, STAGING_TABLE, "ingestion_time")))


def advance_facts(
    warehouse: Warehouse, staged: DataFrame | None = None, high_water: str = "event_datetime", zone: str = "UTC"
) -> DataFrame:
    """Incremental facts: staged rows strictly after the fact table's newest
    ``high_water`` value (event time by default, so late events and
    revisions are left out; ``ingestion_time`` admits them) replace fact rows
    by key.  Only the touched ``event_date`` partitions are rewritten.
    ``zone`` sets the calendar of ``event_date`` and ``event_hour``; keep it
    the same for the life of a table.  Without ``staged`` the stored staging
    table is used, and only its months with newer rows are read."""
    return warehouse.merge(FACT_TABLE, event_facts(_newer(warehouse, staged, STAGING_TABLE, FACT_TABLE, high_water), zone))


def _newer(warehouse: Warehouse, rows: DataFrame | None, source: TableSpec, target: TableSpec, column: str) -> DataFrame:
    if rows is None:
        return warehouse.newer_rows(source, target, column)
    mark = warehouse.newest(target, column)
    return rows if mark is None else rows.where(F.col(column) > mark)


def rebuild_layers(warehouse: Warehouse, raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Rebuilds staging and facts in full from ``raw``; returns the facts."""
    staged = warehouse.replace(STAGING_TABLE, staged_events(raw))
    return warehouse.replace(FACT_TABLE, event_facts(staged, zone))


def backfill_refresh(
    snapshots: DataFrame,
    warehouse: Warehouse,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
) -> DataFrame:
    """Replay followed by a full rebuild of staging and facts, so replayed
    rows (which keep their old ingestion times) reach them."""
    raw = backfill_replay(snapshots, warehouse, date_from, date_to).table
    return rebuild_layers(warehouse, raw)


def full_rebuild(snapshots: DataFrame, warehouse: Warehouse, as_of: datetime | str | None = None) -> DataFrame:
    """Rebuilds raw, staging, facts and the summary from bronze alone,
    ignoring existing tables; returns the facts."""
    raw = warehouse.replace(RAW_TABLE, replay_batch(snapshots))
    facts = rebuild_layers(warehouse, raw)
    warehouse.replace(SUMMARY_TABLE, quality_summary(facts, as_of))
    return facts


def load_polls(polls: DataFrame, warehouse: Warehouse, bronze_root: str) -> DataFrame:
    """The loads of one run: ingest, advance staging, advance facts; returns the
    facts.  Where a run breaks off, running it again ends with the tables that an
    undisturbed run would have left."""
    ingest_polls(polls, warehouse, bronze_root)
    advance_staging(warehouse)
    return advance_facts(warehouse)


@dataclass
class RunResult:
    summary: DataFrame
    checks: DataFrame


def hourly_run(
    polls: DataFrame,
    warehouse: Warehouse,
    bronze_root: str,
    as_of: datetime | str | None = None,
    extra_checks: Mapping[str, Mapping[str, Column]] | None = None,
) -> RunResult:
    """One full run: ingest, advance staging and facts, replace the summary,
    run every check, then apply the gate.  Checks run after the tables are
    written and undo nothing; a FAILED status raises ``GateFailed``, whose
    ``result`` holds the written summary and check results."""
    facts = load_polls(polls, warehouse, bronze_root)
    staged = warehouse.read(STAGING_TABLE)
    summary = warehouse.replace(SUMMARY_TABLE, quality_summary(facts, as_of))
    checks = warehouse.replace(CHECK_RESULTS_TABLE, check_suite(staged, facts, summary, as_of, extra_checks))
    result = RunResult(summary, checks)
    try:
        enforce_gate(sla_verdict(summary))
    except GateFailed as failed:
        failed.result = result
        raise
    return result


def _day_bounds(day: date) -> tuple[datetime, datetime]:
    start = datetime.combine(day, time(0), tzinfo=timezone.utc)
    return start, start + timedelta(days=1)


def polls_of_day(polls: DataFrame, day: date) -> DataFrame:
    """Polls made on a UTC day, as a range on ``polled_at`` that the Parquet
    scan can push down."""
    start, end = _day_bounds(day)
    return polls.where((F.col("polled_at") >= F.lit(start)) & (F.col("polled_at") < F.lit(end)))


def incremental_catchup(polls: DataFrame, warehouse: Warehouse, bronze_root: str) -> DataFrame:
    """Runs the hourly chain once per UTC day of landed polls, oldest first:
    ingest that day, advance staging, advance facts.  Each day's tables are
    written before the next day starts.  Returns the final facts."""
    days = sorted(r[0] for r in polls.select(local_date(F.col("polled_at"))).distinct().collect())
    facts = warehouse.read(FACT_TABLE)
    for day in days:
        facts = load_polls(polls_of_day(polls, day), warehouse, bronze_root)
    return facts
