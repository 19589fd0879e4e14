"""Loads that break off while a table is being replaced, and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quakelake.jobs import bronze_jobs, feed_jobs, layer_jobs, quake_jobs
from quakelake.plans.warehouse import FACT_TABLE, RAW_TABLE, STAGING_TABLE, Warehouse
from quakelake.schemas import FACT_COLUMNS, RAW_COLUMNS, STAGING_COLUMNS


class Interrupted(Exception):
    pass


class Breaking(Warehouse):
    """Breaks off writing the named table: before anything, half way or at the end."""

    def __init__(self, spark, root, table, place):
        super().__init__(spark, root)
        self.table, self.place = table, place

    def _write(self, spec, df, path, dynamic, spread=True):
        if spec.name != self.table.name:
            return super()._write(spec, df, path, dynamic, spread)
        if self.place != "start":
            half = df.where(F.hash("event_id") % 2 == 0) if self.place == "middle" else df
            super()._write(spec, half, path, dynamic, spread)
        raise Interrupted


def stored(warehouse):
    return [sorted(map(tuple, warehouse.read(t).collect())) for t in (RAW_TABLE, STAGING_TABLE, FACT_TABLE)]


def test_a_table_without_notes_is_taken_over(spark, scratch, sf001):
    facts = spark.read.parquet(os.path.join(sf001, "quake_facts.parquet"))
    facts.write.partitionBy("event_date").parquet(f"{scratch}/{FACT_TABLE.name}")
    warehouse = Warehouse(spark, scratch)
    assert warehouse.read(FACT_TABLE).count() == facts.count()
    [newest] = facts.select(warehouse.newest(FACT_TABLE, "event_datetime") == F.max("event_datetime")).first()
    assert newest


def test_incremental_steps_open_only_newer_partitions(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    rows = spark.createDataFrame(
        [("a", "2026-01-10", "2026-01-11"), ("b", "2026-02-10", "2026-02-11"), ("c", "2026-03-10", "2026-03-11")],
        "event_id string, datetime string, ingestion_time string",
    ).select("event_id", *[F.col(c).cast("timestamp").alias(c) for c in ("datetime", "ingestion_time")])
    warehouse.replace(RAW_TABLE, rows)
    warehouse.replace(STAGING_TABLE, rows.where("event_id = 'b'").withColumnRenamed("datetime", "event_datetime"))
    newer = warehouse.newer_rows(RAW_TABLE, STAGING_TABLE, "ingestion_time")
    assert [r.event_id for r in newer.collect()] == ["c"]
    plan = newer._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_event_month" in plan and "2026-03-01" in plan and "2026-01-01" not in plan


@pytest.fixture(scope="module")
def empty_tables(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("feed_polls", "bronze_snapshots", "raw_quakes", "staged_quakes", "quake_facts"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


EMPTY = [
    *[(getattr(bronze_jobs, n), RAW_COLUMNS) for n in ("backfill_replay", "keyed_upsert", "newest_wins_upsert", "day_by_day_replay")],
    *[(getattr(layer_jobs, n), STAGING_COLUMNS) for n in ("staged_events_rebuild", "staged_events_incremental")],
    *[(getattr(layer_jobs, n), FACT_COLUMNS) for n in ("event_facts_rebuild", "event_facts_incremental", "incremental_merge")],
    *[(getattr(bronze_jobs, n), FACT_COLUMNS) for n in ("backfill_refresh", "full_rebuild_from_bronze")],
    *[(getattr(feed_jobs, n), RAW_COLUMNS) for n in ("live_ingest", "stream_ingest")],
    (feed_jobs.incremental_catchup, FACT_COLUMNS),
    (feed_jobs.strong_quake_alerts, ["network", "event_datetime", "event_id", "magnitude", "wilayah", "alerted_at"]),
    (quake_jobs.quality_history, None),
]


@pytest.mark.parametrize("job, columns", [pytest.param(j, c, id=j.__name__) for j, c in EMPTY])
def test_empty_tables_give_a_typed_empty_table(spark, empty_tables, job, columns):
    result = job(spark, empty_tables)
    assert result.collect() == []
    assert columns is None or result.columns == list(columns)


def test_empty_tables_give_the_counts_and_summary_of_nothing(spark, empty_tables):
    assert [tuple(r) for r in bronze_jobs.load_counts(spark, empty_tables).collect()] == [(0, 0)]
    [summary] = feed_jobs.hourly_run(spark, empty_tables).collect()
    assert (summary.total_records, summary.max_magnitude, summary.pipeline_status) == (0, None, "OK")
