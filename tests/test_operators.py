"""Keyed dedup, ranking, merges, the summary aggregate and the checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quakelake.operators import checks, merge, ranking, summary

UTC = dt.timezone.utc


def test_latest_per_key_picks_last_by_order_with_tiebreak(spark):
    rows = [("a", 1, "p1", 0, "old"), ("a", 2, "p1", 0, "x"), ("a", 2, "p2", 0, "new"), ("b", 5, "p", 1, "only")]
    df = spark.createDataFrame(rows, "k string, t int, path string, pos int, v string")
    got = {r.k: r.v for r in ranking.latest_per_key(df, "k", ["t", "path", "pos"]).collect()}
    assert got == {"a": "new", "b": "only"}
    assert ranking.latest_per_key(df, "k", ["t"]).columns == df.columns


def test_latest_per_key_with_one_hot_key(spark):
    # A third of the rows share one key; the winner must still be exact.
    rows = [("hot", i, f"v{i}") for i in range(3000)] + [(f"k{i}", i, "x") for i in range(6000)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(16)
    out = ranking.latest_per_key(df, "k", ["t"])
    assert out.count() == 6001
    assert out.where("k = 'hot'").first().v == "v2999"


def test_sequence_number_matches_a_sort(spark):
    values = [f"path/{random.Random(2).random():.6f}/{i}" for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = {r.p: r.n for r in ranking.sequence_number(df, ["p"], "n", partitions=7).collect()}
    assert got == {p: i + 1 for i, p in enumerate(sorted(values, key=lambda s: s.encode()))}


def test_upsert_replaces_whole_rows(spark):
    target = spark.createDataFrame([("a", 1.0, "t"), ("b", 2.0, "t")], "k string, m double, src string")
    batch = spark.createDataFrame([("b", 9.0, "n"), ("c", 3.0, "n")], "k string, m double, src string")
    got = sorted(tuple(r) for r in merge.upsert(target, batch, "k").collect())
    assert got == [("a", 1.0, "t"), ("b", 9.0, "n"), ("c", 3.0, "n")]
    again = sorted(tuple(r) for r in merge.upsert(merge.upsert(target, batch, "k"), batch, "k").collect())
    assert again == got
    assert sorted(tuple(r) for r in merge.upsert(None, batch, "k").collect()) == sorted(
        tuple(r) for r in batch.collect()
    )


def test_upsert_syncs_schema(spark):
    target = spark.createDataFrame([("a", "1.5", True)], "k string, m string, legacy boolean")
    batch = spark.createDataFrame([("b", 2.0, "new")], "k string, m double, extra string")
    out = merge.upsert(target, batch, "k")
    assert out.columns == ["k", "m", "extra"]
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1.5, None), ("b", 2.0, "new")]


def test_newest_wins(spark):
    t0, t1, t2 = (dt.datetime(2026, 1, d, tzinfo=UTC) for d in (1, 2, 3))
    target = spark.createDataFrame([("a", t2, "kept"), ("b", t1, "old")], "k string, ts timestamp, v string")
    recs = spark.createDataFrame(
        [("a", t0, "stale", "p", 0), ("b", t1, "tie1", "p", 0), ("b", t1, "tie2", "p", 1), ("c", t0, "new", "p", 0)],
        "k string, ts timestamp, v string, path string, pos int",
    )
    out = merge.newest_wins(target, recs, "ts", ["path", "pos"], ["k", "ts", "v"], key="k")
    assert {r.k: r.v for r in out.collect()} == {"a": "kept", "b": "tie2", "c": "new"}


def test_after_high_water(spark):
    src = spark.createDataFrame([(1,), (2,), (3,)], "t int")
    tgt = spark.createDataFrame([(2,)], "t int")
    assert sorted(r.t for r in merge.after_high_water(src, tgt, "t").collect()) == [3]
    empty = spark.createDataFrame([], "t int")
    assert sorted(r.t for r in merge.after_high_water(src, empty, "t").collect()) == [1, 2, 3]
    assert merge.after_high_water(src, None, "t").count() == 3


FACT_DDL = (
    "event_id string, event_datetime timestamp, event_date date, magnitude double, magnitude_valid boolean, "
    "depth_valid boolean, latitude double, longitude double, ingestion_time timestamp, ingestion_date date"
)


def fact(eid, when, mag, mvalid=True, dvalid=True, lat=-7.5, lon=110.3):
    return (eid, when, when.date(), mag, mvalid, dvalid, lat, lon, when, when.date())


def test_summary_of_the_sample(spark):
    a = dt.datetime(2026, 3, 31, 23, 0, tzinfo=UTC)
    b = dt.datetime(2026, 3, 31, 21, 30, tzinfo=UTC)
    facts = spark.createDataFrame([fact("A", a, 5.2), fact("B", b, 4.7)], FACT_DDL)
    row = summary.quality_summary(facts, "2026-04-01T06:00:00Z").first()
    assert (row.total_records, row.distinct_days_covered, row.distinct_ingestion_dates) == (2, 1, 1)
    assert (row.min_magnitude, row.max_magnitude, row.avg_magnitude) == (4.7, 5.2, 4.95)
    assert row.freshness_lag_hours == 7.0
    assert (row.high_magnitude_count, row.major_earthquake_count) == (0, 0)
    assert (row.freshness_status, row.anomaly_status, row.quality_status, row.pipeline_status) == (
        "WARNING",
        "OK",
        "OK",
        "WARNING",
    )


def test_summary_of_an_empty_table(spark):
    facts = spark.createDataFrame([], FACT_DDL)
    row = summary.quality_summary(facts, "2026-04-01T06:00:00Z").first()
    assert (row.total_records, row.distinct_days_covered, row.distinct_ingestion_dates) == (0, 0, 0)
    assert row.high_magnitude_count is None and row.invalid_depth_count is None
    assert row.freshness_lag_hours is None and row.latest_event_datetime is None
    assert {row.freshness_status, row.anomaly_status, row.quality_status, row.pipeline_status} == {"OK"}


def test_summary_counts_flags_not_nulls(spark):
    t = dt.datetime(2026, 3, 31, 23, 0, tzinfo=UTC)
    facts = spark.createDataFrame(
        [fact("A", t, 7.5), fact("B", t, 10.5, mvalid=False), fact("C", t, 2.0, dvalid=None, lat=None)], FACT_DDL
    )
    row = summary.quality_summary(facts, t).first()
    assert (row.high_magnitude_count, row.major_earthquake_count) == (2, 2)
    assert (row.invalid_magnitude_count, row.invalid_depth_count, row.unparseable_coord_count) == (1, 0, 1)
    assert (row.anomaly_status, row.quality_status, row.pipeline_status) == ("WARNING", "WARNING", "WARNING")


STAGED_DDL = (
    "event_id string, event_datetime timestamp, magnitude double, latitude double, longitude double, "
    "magnitude_category string, depth_category string"
)


def staged_rows(spark):
    t = dt.datetime(2026, 5, 1, 0, 0, tzinfo=UTC)
    return spark.createDataFrame(
        [
            ("ok", t, 5.0, -7.5, 110.3, "moderate", "shallow"),
            ("edge", t, 1.0, -11.0, 141.0, "micro", "deep"),
            ("north", t, 1.0, 6.01, None, "micro", "deep"),
            ("nulls", t, 1.0, None, None, "micro", "deep"),
            ("zero", t, 0.0, 0.0, 100.0, "micro", "Deep"),
            ("future", t + dt.timedelta(hours=1, seconds=1), 3.0, 0.0, 100.0, "Minor", "deep"),
            ("hour", t + dt.timedelta(hours=1), 3.0, 0.0, 100.0, "minor", "deep"),
            ("dup", t, None, 0.0, 100.0, "minor", "deep"),
            ("dup", None, 2.0, 0.0, 100.0, "minor", "deep"),
        ],
        STAGED_DDL,
    )


def test_row_checks_find_planted_rows(spark):
    df = staged_rows(spark)
    assert sorted(r.event_id for r in checks.outside_bounding_box(df).collect()) == ["north"]
    assert [r.event_id for r in checks.magnitude_not_positive(df).collect()] == ["zero"]
    assert [r.event_id for r in checks.future_events(df, "2026-05-01T00:00:00Z").collect()] == ["future"]
    assert [tuple(r) for r in checks.duplicated_values(df, "event_id", "s").collect()] == [("s", "dup", 2)]
    nulls = sorted(tuple(r) for r in checks.null_rows(df, ["event_id", "event_datetime", "magnitude"], "s").collect())
    assert nulls == [("s", "event_datetime", "dup"), ("s", "magnitude", "dup")]
    bad = sorted(
        tuple(r)
        for r in checks.unexpected_values(
            df, {"magnitude_category": checks.MAGNITUDE_CATEGORIES, "depth_category": checks.DEPTH_CATEGORIES}
        ).collect()
    )
    assert bad == [("depth_category", "Deep", 1), ("magnitude_category", "Minor", 1)]


def test_check_suite_counts_and_extra_predicates(spark):
    staged = staged_rows(spark)
    t = dt.datetime(2026, 5, 1, tzinfo=UTC)
    facts = spark.createDataFrame([fact("A", t, 5.0), fact("A", t, 5.0)], FACT_DDL)
    summ = summary.quality_summary(facts, "2026-05-01T00:00:00Z")
    extra = {"quake_facts": {"magnitude_below_six": F.col("magnitude") < 6}}
    got = {
        (r.table_name, r.check_name): (r.failures, r.passed)
        for r in checks.check_suite(staged, facts, summ, "2026-05-01T00:00:00Z", extra).collect()
    }
    assert got[("staged_quakes", "unique_event_id")] == (1, False)
    assert got[("staged_quakes", "not_null_magnitude")] == (1, False)
    assert got[("staged_quakes", "accepted_values_depth_category")] == (1, False)
    assert got[("staged_quakes", "coordinates_in_box")] == (1, False)
    assert got[("staged_quakes", "no_future_events")] == (1, False)
    assert got[("quake_facts", "unique_event_id")] == (1, False)
    assert got[("quake_facts", "not_null_event_id")] == (0, True)
    assert got[("quake_facts", "magnitude_below_six")] == (2, False)
    assert got[("quality_summary", "accepted_values_pipeline_status")] == (0, True)
    assert len(got) == 16


def test_gate(spark):
    ok = spark.createDataFrame([("WARNING",)], "pipeline_status string")
    checks.enforce_gate(checks.sla_verdict(ok))
    failed = spark.createDataFrame([("FAILED",)], "pipeline_status string")
    assert checks.sla_verdict(failed).first().passed is False
    with pytest.raises(checks.GateFailed):
        checks.enforce_gate(checks.sla_verdict(failed))


def test_source_freshness_grades(spark):
    t = dt.datetime(2026, 5, 20, 23, 0, tzinfo=UTC)
    raw = spark.createDataFrame([(t,)], "ingestion_time timestamp")
    for as_of, want in [("2026-05-21T00:00:00Z", "pass"), ("2026-05-21T06:00:00Z", "warn"), ("2026-05-22T00:00:00Z", "error")]:
        row = checks.source_freshness(raw, as_of).first()
        assert row.status == want
    assert checks.source_freshness(raw, "2026-05-21T06:00:00Z").first().age_hours == pytest.approx(7.0)


def test_positions_over_many_ranges(spark):
    """Positions stay exact when the range bounds come from a sample of the rows."""
    from pyspark.sql import functions as F

    from quakelake.operators.ranking import sequence_number

    rows = spark.range(0, 300_000, 1, 12).select(F.sha2(F.col("id").cast("string"), 256).alias("path"), "id")
    numbered = sequence_number(rows, ["path"], "place", partitions=9).toPandas()
    assert list(numbered.sort_values("path")["place"]) == list(range(1, 300_001))
