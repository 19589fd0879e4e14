"""Multi-run behaviour: the incremental scenario, reruns, replays and the
partition-wise table store."""

from __future__ import annotations

import datetime as dt
import glob
import os
import threading

import pytest
from pyspark.sql import functions as F

from quakelake.operators.checks import GateFailed
from quakelake.plans import pipeline
from quakelake.plans.warehouse import FACT_TABLE, RAW_TABLE, STAGING_TABLE, TableSpec, Warehouse
from quakelake.sources import bronze

UTC = dt.timezone.utc
POLL_DDL = "poll_id bigint, network string, polled_at timestamp, source_url string, http_status int, body string"

# Made-up quakes, all on 1 June 2026 (UTC): E3 shares E1's time at other coordinates.
E1 = ("2026-06-01T17:00:00+07:00", "-7.50,110.30")
E2 = ("2026-06-01T16:00:00+07:00", "-8.00,111.00")
E3 = ("2026-06-01T17:00:00+07:00", "-9.00,112.00")
E4 = ("2026-06-01T18:00:00+07:00", "-6.00,106.00")


def magnitudes(df):
    from quakelake.functions.parsing import event_key

    keys = {
        r.k: name
        for name, e in (("E1", E1), ("E2", E2), ("E3", E3), ("E4", E4))
        for r in df.sparkSession.range(1).select(event_key(F.lit(e[0]), F.lit(e[1])).alias("k")).collect()
    }
    return {keys[r.event_id]: r.magnitude for r in df.collect()}


def run(wh, bronze_root, polls):
    raw = pipeline.ingest_polls(polls, wh, bronze_root)
    staged = pipeline.advance_staging(wh, raw)
    facts = pipeline.advance_facts(wh, staged)
    return raw, staged, facts


def test_replay_equals_day_by_day(spark, scratch, sf001):
    snaps = spark.read.parquet(os.path.join(sf001, "bronze_snapshots.parquet")).where(
        F.col("ingestion_date") >= F.lit("2026-05-10").cast("date")
    )
    one = Warehouse(spark, os.path.join(scratch, "one"))
    result = pipeline.backfill_replay(snaps, one)
    daily = pipeline.day_by_day_replay(snaps, Warehouse(spark, os.path.join(scratch, "daily")))
    assert sorted(map(tuple, result.table.collect())) == sorted(map(tuple, daily.collect()))
    records = bronze.snapshot_records(snaps).count()
    assert result.rows_processed == records
    assert result.table.count() == result.table.select("event_id").distinct().count()


def files_of_copies(monkeypatch):
    """Collects how many files each scratch copy of a merge has."""
    counts, discard = [], Warehouse._discard

    def counted(self, path):
        counts.append(len(glob.glob(f"{path}/part-*")))
        discard(self, path)

    monkeypatch.setattr(Warehouse, "_discard", counted)
    return counts


def test_merge_rewrites_only_touched_partitions(spark, scratch):
    spec = TableSpec("t", key="k", partition_column="d", columns=("k", "d", "v"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    first = spark.createDataFrame(
        [("a", dt.date(2026, 1, 1), 1), ("b", dt.date(2026, 1, 2), 2)], "k string, d date, v int"
    )
    wh.replace(spec, first)
    untouched = sorted(os.listdir(os.path.join(wh.path(spec), "d=2026-01-01")))
    delta = spark.createDataFrame([("b", dt.date(2026, 1, 2), 20), ("c", dt.date(2026, 1, 3), 3)], "k string, d date, v int")
    out = wh.merge(spec, delta)
    assert out.columns == ["k", "d", "v"]
    first_rows = sorted(map(tuple, out.collect()))
    assert first_rows == [
        ("a", dt.date(2026, 1, 1), 1),
        ("b", dt.date(2026, 1, 2), 20),
        ("c", dt.date(2026, 1, 3), 3),
    ]
    assert sorted(os.listdir(os.path.join(wh.path(spec), "d=2026-01-01"))) == untouched
    again = wh.merge(spec, delta)
    assert sorted(map(tuple, again.collect())) == first_rows


def test_merge_follows_a_schema_change(spark, scratch):
    spec = TableSpec("t", key="k", partition_column="d")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.replace(spec, spark.createDataFrame([("a", dt.date(2026, 1, 1), "1.5", True)], "k string, d date, v string, old boolean"))
    out = wh.merge(spec, spark.createDataFrame([("b", dt.date(2026, 1, 2), 2.0, "x")], "k string, d date, v double, new string"))
    assert sorted(out.columns) == ["d", "k", "new", "v"]
    assert sorted((r.k, r.v, r.new) for r in out.collect()) == [("a", 1.5, None), ("b", 2.0, "x")]


def test_layer_tables_hide_their_partition_column(spark, scratch, sf001):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    raw = spark.read.parquet(os.path.join(sf001, "raw_quakes.parquet"))
    pipeline.seed(wh, raw=raw)
    stored = wh.read(RAW_TABLE)
    assert stored.columns == raw.columns
    assert stored.count() == raw.count()
    assert wh.read(STAGING_TABLE) is None and wh.read(FACT_TABLE) is None


def test_merge_leaves_no_scratch_copy(spark, scratch):
    spec = TableSpec("t", key="k", partition_column="d")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.replace(spec, spark.createDataFrame([("a", dt.date(2026, 1, 1), 1)], "k string, d date, v int"))
    wh.merge(spec, spark.createDataFrame([("a", dt.date(2026, 1, 1), 2)], "k string, d date, v int"))
    left = os.path.join(scratch, "wh", "_scratch", "t")
    assert not os.path.isdir(left) or os.listdir(left) == []
    assert [tuple(r) for r in wh.read(spec).collect()] == [("a", 2, dt.date(2026, 1, 1))]


def test_merge_publishes_few_files(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    spec = TableSpec("counts", key="k", partition_column="part")
    rows = spark.range(4000).select(F.col("id").alias("k"), (F.col("id") % 5).cast("int").alias("part"), F.lit(0).alias("v"))
    warehouse.merge(spec, rows)
    table = warehouse.merge(spec, rows.withColumn("v", F.lit(1)).repartition(8))
    assert table.count() == 4000 and table.where("v = 1").count() == 4000
    assert len(table.inputFiles()) <= 10
