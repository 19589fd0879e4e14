"""Physical plans: no Python in the data path, filters reach the scans,
and the per-key and top-k steps reduce rows before shuffling."""

from __future__ import annotations

import pytest

from quakelake.jobs import bronze_jobs, feed_jobs, health_jobs, layer_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


READ_ONLY = [
    (bronze_jobs, "raw_events"),
    (bronze_jobs, "latest_per_key"),
    (bronze_jobs, "snapshot_inventory"),
    (layer_jobs, "coordinate_split"),
    (layer_jobs, "ingestion_high_water"),
    (health_jobs, "quality_summary"),
    (health_jobs, "check_suite"),
    (health_jobs, "recent_strong_events"),
    (feed_jobs, "payload_unwrap"),
    (feed_jobs, "distinct_events_seen_approx"),
]


def test_no_python_evaluation(spark, sf001):
    for module, name in READ_ONLY:
        plan = plan_of(getattr(module, name)(spark, sf001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan, name


def test_date_range_is_pushed_into_the_scan(spark, sf001):
    plan = plan_of(bronze_jobs.snapshot_range_scan(spark, sf001))
    assert "PushedFilters" in plan and "ingestion_date" in plan.split("PushedFilters")[1][:300]


def test_latest_per_key_aggregates_before_the_shuffle(spark, sf001):
    df = bronze_jobs.latest_per_key(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in text


def test_recent_strong_events_is_a_top_k(spark, sf001):
    df = health_jobs.recent_strong_events(spark, sf001)
    assert "TakeOrderedAndProject" in plan_of(df)
    assert df.count() <= 10


def test_scan_prunes_columns(spark, sf001):
    df = layer_jobs.severity_flags(spark, sf001)
    plan = plan_of(df)
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0] if "ReadSchema:" in plan else plan
    assert "wilayah" not in read_schema and "magnitude" in read_schema


def _store(spark, scratch):
    from quakelake.plans.warehouse import TableSpec, Warehouse

    return Warehouse(spark, f"{scratch}/store"), TableSpec("things", key="id", partition_column="day")


def test_merge_keeps_rows_without_a_partition_value(spark, scratch):
    store, things = _store(spark, scratch)
    ddl = "id string, day string, v int"
    store.replace(things, spark.createDataFrame([("a", None, 1), ("b", "x", 1)], ddl))
    after = store.merge(things, spark.createDataFrame([("c", None, 2)], ddl))
    assert {r.id for r in after.collect()} == {"a", "b", "c"}


def test_merge_with_new_columns_keeps_newer_rows(spark, scratch):
    store, things = _store(spark, scratch)
    store.replace(things, spark.createDataFrame([("a", "x", 5)], "id string, day string, v int"))
    older = spark.createDataFrame([("a", "x", 3, "new"), ("b", "x", 1, "new")], "id string, day string, v int, note string")
    assert {(r.id, r.v) for r in store.merge(things, older, order="v").collect()} == {("a", 5), ("b", 1)}


def test_failed_replace_leaves_the_table(spark, scratch):
    from pyspark.sql import functions as F

    from quakelake.plans.warehouse import TableSpec, Warehouse

    store, single = Warehouse(spark, f"{scratch}/store"), TableSpec("single")
    store.replace(single, spark.range(3))
    with pytest.raises(Exception, match="on purpose"):
        store.replace(single, spark.range(3).select(F.raise_error(F.lit("on purpose")).cast("long").alias("id")))
    assert Warehouse(spark, f"{scratch}/store").read(single).count() == 3
