"""Every job over the landed tables against its reference SQL in DuckDB, and
the jobs without one against brute-force answers."""

from __future__ import annotations

import hashlib
import json
import os

import pytest

from quakelake.jobs import bronze_jobs, feed_jobs, health_jobs, layer_jobs, quake_jobs, seismicity_jobs

import oracle

MODULES = [bronze_jobs, layer_jobs, health_jobs, feed_jobs, quake_jobs, seismicity_jobs]
# Replays one load per day; its equality with the one-shot replay is
# tested in test_pipeline.
LONG_LOOPS = {"day_by_day_replay"}


def jobs_with_sql():
    out = []
    for module in MODULES:
        for name in dir(module):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if callable(getattr(module, name)) and isinstance(sql, str) and name not in LONG_LOOPS:
                out.append(pytest.param(module, name, id=name))
    return out


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("module, name", jobs_with_sql())
def test_job_matches_reference_sql(spark, sf001, duck_sf001, module, name):
    result = getattr(module, name)(spark, sf001)
    problem = oracle.diff(result, duck_sf001, getattr(module, f"{name.upper()}_SQL"))
    assert problem is None, problem


ODD_JOBS = [
    (bronze_jobs, "raw_events"),
    (bronze_jobs, "latest_per_key"),
    (layer_jobs, "staged_events_rebuild"),
    (layer_jobs, "event_facts_incremental"),
    (health_jobs, "quality_summary"),
    (health_jobs, "check_suite"),
    (feed_jobs, "snapshot_write"),
    (feed_jobs, "live_ingest"),
    (feed_jobs, "unbroken_coverage"),
    (seismicity_jobs, "quake_clusters"),
    (seismicity_jobs, "unusual_activity"),
    (seismicity_jobs, "strong_quake_recurrence"),
]


@pytest.mark.parametrize("module, name", [pytest.param(m, n, id=n) for m, n in ODD_JOBS])
def test_job_on_odd_rows(spark, data_root, module, name):
    odd = os.path.join(data_root, "odd")
    result = getattr(module, name)(spark, odd)
    sql = getattr(module, f"{name.upper()}_SQL", None)
    if sql is None:
        assert result.count() > 0
        return
    problem = oracle.diff(result, oracle.duck(odd), sql)
    assert problem is None, problem


def successful_bodies(con):
    return con.sql("SELECT DISTINCT poll_id, network, body FROM feed_polls WHERE http_status = 200").fetchall()


def test_payload_unwrap_against_python(spark, sf001, duck_sf001):
    want = set()
    for poll_id, network, body in successful_bodies(duck_sf001):
        records = ((json.loads(body) if body else {}).get("Infogempa") or {}).get("gempa") or []
        for pos, rec in enumerate(records):
            want.add((poll_id, network, pos, json.dumps(rec, sort_keys=True)))
    got = feed_jobs.payload_unwrap(spark, sf001).collect()
    assert len(got) == len(want)
    assert {(r.poll_id, r.network, r.pos, json.dumps(r.record, sort_keys=True)) for r in got} == want


def test_distinct_events_estimate_within_five_percent(spark, sf001, duck_sf001):
    exact: dict[str, set] = {}
    for _, network, body in successful_bodies(duck_sf001):
        records = ((json.loads(body) if body else {}).get("Infogempa") or {}).get("gempa") or []
        for rec in records:
            key = hashlib.sha256((rec["DateTime"] + rec["Coordinates"]).encode()).hexdigest()[:16]
            exact.setdefault(network, set()).add(key)
    got = {r.network: r.approx_distinct_events for r in feed_jobs.distinct_events_seen_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for network, keys in exact.items():
        assert abs(got[network] - len(keys)) <= 0.05 * len(keys)


def test_summary_of_known_facts(spark):
    """Every measure and status of three made-up facts, worked out by hand."""
    import datetime as dt

    from quakelake.operators import summary

    def fact(key, day, hour, magnitude, latitude, valid, ingested):
        when = dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
        return (key, when, when.date(), magnitude, latitude, 100.0, valid, None, ingested, ingested.date())

    landed = dt.datetime(2026, 3, 3, 23, tzinfo=dt.timezone.utc)
    facts = spark.createDataFrame(
        [
            fact("a", 1, 4, 7.25, -3.0, True, landed - dt.timedelta(days=2)),
            fact("b", 3, 9, 6.0, None, True, landed),
            fact("c", 3, 12, 0.0, 2.0, False, landed),
        ],
        "event_id string, event_datetime timestamp, event_date date, magnitude double, latitude double, longitude double, "
        "magnitude_valid boolean, depth_valid boolean, ingestion_time timestamp, ingestion_date date",
    )
    [row] = summary.quality_summary(facts, "2026-03-03T15:30:00Z").collect()
    expected = {
        "total_records": 3,
        "distinct_days_covered": 2,
        "min_magnitude": 0.0,
        "avg_magnitude": 4.42,
        "high_magnitude_count": 2,
        "major_earthquake_count": 1,
        "freshness_lag_hours": 3.5,
        "invalid_magnitude_count": 1,
        "invalid_depth_count": 0,
        "unparseable_coord_count": 1,
        "distinct_ingestion_dates": 2,
        "freshness_status": "WARNING",
        "anomaly_status": "WARNING",
        "quality_status": "WARNING",
        "pipeline_status": "WARNING",
    }
    assert {k: row[k] for k in expected} == expected
    [late] = summary.quality_summary(facts, "2026-03-04T01:00:00Z").collect()
    assert (late.freshness_lag_hours, late.freshness_status, late.pipeline_status) == (13.0, "FAILED", "FAILED")


def test_staging_of_known_rows(spark):
    """Coordinates, classes and flags of made-up raw rows at the edges of their classes."""
    import datetime as dt

    from quakelake.plans.layers import staged_events

    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    values = [("a", "-3.5, 100.25", 2.9, 70.0), ("b", "unknown", 7.0, 69.9), ("c", ",128.4", 10.5, None), ("d", "1,2", 0.0, -1.0)]
    raw = spark.createDataFrame(
        [(key, t, place, magnitude, depth, "", "", t, t.date(), "f") for key, place, magnitude, depth in values],
        "event_id string, datetime timestamp, coordinates string, magnitude double, depth_km double, wilayah string, "
        "dirasakan string, ingestion_time timestamp, ingestion_date date, source_file string",
    )
    got = {
        r.event_id: (r.latitude, r.longitude, r.magnitude_category, r.depth_category, r.magnitude_valid, r.depth_valid)
        for r in staged_events(raw).collect()
    }
    assert got["a"][:2] == (-3.5, 100.25) and got["b"][:2] == (None, None) and got["c"][:2] == (None, 128.4)
    assert got["b"][2] == "major" and got["b"][3] == "shallow" and got["a"][3] == "intermediate"
    assert [got[k][4] for k in "abcd"] == [True, True, False, True]
    assert got["c"][5] is None and got["d"][5] is False


def test_report_delay_against_python(spark, sf001, duck_sf001):
    import datetime as dt
    import math

    first: dict[tuple[str, str], tuple] = {}
    rows = duck_sf001.sql(
        "SELECT network, polled_at, body FROM feed_polls WHERE http_status = 200"
    ).fetchall()
    for network, polled_at, body in rows:
        records = ((json.loads(body) if body else {}).get("Infogempa") or {}).get("gempa") or []
        for rec in records:
            key = hashlib.sha256((rec["DateTime"] + rec["Coordinates"]).encode()).hexdigest()[:16]
            when = dt.datetime.fromisoformat(rec["DateTime"])
            seen = first.get((network, key))
            first[(network, key)] = (min(seen[0], polled_at) if seen else polled_at, when)
    delays: dict[str, list[float]] = {}
    for (network, _), (listed, when) in first.items():
        delays.setdefault(network, []).append((listed - when).total_seconds() / 3600)
    got = {r.network: r for r in feed_jobs.feed_report_delay(spark, sf001).collect()}
    assert set(got) == set(delays)
    for network, values in delays.items():
        values.sort()
        row = got[network]
        assert row.quakes == len(values)
        assert row.max_delay_hours == pytest.approx(values[-1])
        assert row.late_quakes == sum(v > 24 for v in values)
        for p, value in ((0.5, row.median_delay_hours), (0.9, row.p90_delay_hours)):
            rank = values.index(min(values, key=lambda v: abs(v - value)))
            assert abs(rank + 1 - math.ceil(p * len(values))) <= 1
