"""Following quakes over time, on small rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from quakelake.jobs import quake_jobs
from quakelake.jobs.inputs import load
from quakelake.operators import quakes
from quakelake.plans import pipeline
from quakelake.plans.warehouse import HISTORY_TABLE, Warehouse
from quakelake.sources import bronze


def at(hour: int) -> datetime:
    return datetime(2026, 3, 1, hour)


def test_catalogue_folds_chains_and_equal_coordinates(spark):
    rows = [
        ("a", at(1), "0,100", 0.0, 100.0, at(2), "network=x/f"),
        ("b", at(1), "0,100.8", 0.0, 100.8, at(4), "network=x/f"),  # 89 km from a
        ("c", at(1), "0,101.6", 0.0, 101.6, at(3), "network=x/f"),  # near b only
        ("d", at(1), "unknown", None, None, at(5), "network=x/f"),
        ("e", at(1), "unknown", None, None, at(5), "network=x/f"),
        ("f", at(1), "0,100", 0.0, 100.0, at(2), "network=y/f"),
        ("g", at(1), "0,100", 0.0, 100.0, at(2), None),
        ("h", at(2), "0,100", 0.0, 100.0, at(2), "network=x/f"),
    ]
    ddl = "event_id string, event_datetime timestamp, coordinates string, latitude double, longitude double, ingestion_time timestamp, source_file string"
    facts = spark.createDataFrame(rows, ddl)
    found = {r.event_id: (r.former_event_ids, r.first_ingestion_time) for r in quakes.quake_catalogue(facts).collect()}
    assert found == {
        "b": (["a", "c"], at(2)), "e": (["d"], at(5)), "f": ([], at(2)), "g": ([], at(2)), "h": ([], at(2)),
    }
    assert quakes.quake_catalogue(facts.where("false")).count() == 0


def test_felt_reports_by_place(spark):
    rows = [
        ("a", at(1), "III Kota Raja, II-IV  Teluk   Sari , V, Sari"),
        ("b", at(2), "IV Teluk Sari,II Teluk Sari,iv Kota Raja,XIII Kota Raja"),
        ("c", at(3), None),
        ("d", at(4), ""),
    ]
    facts = spark.createDataFrame(rows, "event_id string, event_datetime timestamp, dirasakan string")
    found = sorted(tuple(r) for r in quakes.felt_by_place(facts).collect())
    assert found == [("Kota Raja", 1, 3, "a", at(1)), ("Teluk Sari", 2, 4, "b", at(2))]


def test_versions_start_where_a_value_changes(spark):
    values = [(5.0, None), (5.0, None), (5.1, None), (5.1, 10.0), (5.0, None)]
    rows = [("q", m, d, "w", None, at(i), i) for i, (m, d) in enumerate(values)]
    ddl = "event_id string, magnitude double, depth_km double, wilayah string, dirasakan string, listed_at timestamp, place int"
    found = quakes.version_history(spark.createDataFrame(rows, ddl)).orderBy("version").collect()
    assert [(r.version, r.magnitude, r.depth_km, r.valid_from, r.valid_to, r.listings) for r in found] == [
        (1, 5.0, None, at(0), at(2), 2), (2, 5.1, None, at(2), at(3), 1), (3, 5.1, 10.0, at(3), at(4), 1), (4, 5.0, None, at(4), None, 1),
    ]


def test_parquet_snapshots_replay_like_the_originals(spark, sf001, scratch):
    snapshots = load(spark, sf001, "bronze_snapshots")
    for _ in range(2):
        copy = bronze.compact_snapshots(snapshots, f"{scratch}/copy")
    assert copy.count() == snapshots.count()
    assert len(copy.inputFiles()) == snapshots.select("ingestion_date").distinct().count()
    original, replayed = pipeline.replay_batch(snapshots), pipeline.replay_batch(copy)
    assert original.exceptAll(replayed).isEmpty() and replayed.exceptAll(original).isEmpty()


def test_history_rerun_replaces_rows(spark, sf001, scratch):
    history = quake_jobs.quality_history(spark, sf001)
    warehouse = Warehouse(spark, scratch)
    warehouse.merge(HISTORY_TABLE, history)
    again = warehouse.merge(HISTORY_TABLE, history.withColumn("total_records", F.col("total_records") + 1))
    assert again.count() == history.count()
    assert again.agg(F.max("total_records")).first()[0] == history.agg(F.max("total_records")).first()[0] + 1
