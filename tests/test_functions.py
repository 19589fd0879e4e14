"""Column functions on small rows, including boundary and malformed values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakelake.functions import classify, parsing, status
from quakelake.functions.timeparts import local_date, local_hour


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_event_time_applies_offset(spark):
    df = one_col(spark, ["2026-04-01T06:00:00+07:00", "2026-03-31T23:00:00+00:00"])
    got = [r[0] for r in df.select(parsing.parse_event_time("v")).collect()]
    assert got == [dt.datetime(2026, 3, 31, 23, 0)] * 2


def test_unreadable_event_time_fails(spark):
    with pytest.raises(Exception, match="unreadable DateTime"):
        one_col(spark, ["yesterday"]).select(parsing.parse_event_time("v")).collect()


@pytest.mark.parametrize("bad", ["abc", "", None, "15d", "5,2"])
def test_bad_magnitude_fails(spark, bad):
    with pytest.raises(Exception, match="unreadable Magnitude"):
        one_col(spark, [bad]).select(parsing.parse_magnitude("v")).collect()


def test_magnitude_values(spark):
    got = [r[0] for r in one_col(spark, ["5.2", "0.0", "10.5", " 3 "]).select(parsing.parse_magnitude("v")).collect()]
    assert got == [5.2, 0.0, 10.5, 3.0]


def test_depth_parse(spark):
    texts = ["15 km", "-5 km", "0 km", "69.9 km", "70", " 33 km ", "15km", "15 KM", "n/a", None, "1 km km"]
    want = [15.0, -5.0, 0.0, 69.9, 70.0, 33.0, None, None, None, None, 1.0]
    got = [r[0] for r in one_col(spark, texts).select(parsing.parse_depth("v")).collect()]
    assert got == want


def test_text_defaults_tell_absent_from_null(spark):
    df = spark.createDataFrame(
        [({"Wilayah": "  Laut  Banda ", "Dirasakan": None},), ({"Other": "x"},)],
        T.StructType([T.StructField("r", T.MapType(T.StringType(), T.StringType()))]),
    )
    got = df.select(parsing.text_or_empty("r", "Wilayah"), parsing.text_or_empty("r", "Dirasakan")).collect()
    assert [tuple(r) for r in got] == [("  Laut  Banda ", None), ("", "")]


def test_coordinate_split(spark):
    texts = ["-11,95", "6,141", "6.01,120", "-7.5, 110.3", "-7.5", "unknown", "abc,150", ",128.40", "1,2,3"]
    want = [
        (-11.0, 95.0),
        (6.0, 141.0),
        (6.01, 120.0),
        (-7.5, 110.3),
        (-7.5, None),
        (None, None),
        (None, 150.0),
        (None, 128.4),
        (1.0, 2.0),
    ]
    got = one_col(spark, texts).select(parsing.latitude("v"), parsing.longitude("v")).collect()
    assert [tuple(r) for r in got] == want


def test_magnitude_classes_and_flags(spark):
    mags = [-0.1, 0.0, 2.9, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 10.0, 10.1, None]
    df = one_col(spark, mags, "double").withColumnRenamed("v", "magnitude")
    got = df.select(
        classify.magnitude_category(),
        classify.magnitude_valid(),
        classify.is_high_magnitude(),
        classify.is_major_earthquake(),
    ).collect()
    want = [
        ("micro", False, False, False),
        ("micro", True, False, False),
        ("micro", True, False, False),
        ("minor", True, False, False),
        ("light", True, False, False),
        ("moderate", True, False, False),
        ("strong", True, True, False),
        ("major", True, True, True),
        ("great", True, True, True),
        ("great", True, True, True),
        ("great", False, True, True),
        ("great", None, None, None),
    ]
    assert [tuple(r) for r in got] == want


def test_magnitude_class_with_null_label(spark):
    df = one_col(spark, [None, 2.0], "double")
    got = [r[0] for r in df.select(classify.magnitude_category("v", null_label="unknown")).collect()]
    assert got == ["unknown", "micro"]


def test_depth_classes_and_flags(spark):
    depths = [-5.0, 0.0, 69.9, 70.0, 300.0, None]
    df = one_col(spark, depths, "double").withColumnRenamed("v", "depth_km")
    got = df.select(classify.depth_category(), classify.depth_valid()).collect()
    want = [
        ("shallow", False),
        ("shallow", False),
        ("shallow", True),
        ("intermediate", True),
        ("deep", True),
        ("deep", None),
    ]
    assert [tuple(r) for r in got] == want


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Jakarta", "America/Los_Angeles"])
def test_time_buckets_ignore_session_zone(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 31, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        row = df.select(
            local_date(F.col("ts")).alias("d"),
            F.unix_micros(local_hour(F.col("ts"))).alias("h"),
            local_date(F.col("ts"), "Asia/Jakarta").alias("dj"),
            F.unix_micros(local_hour(F.col("ts"), "Asia/Jakarta")).alias("hj"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    hour = int(dt.datetime(2026, 3, 31, 23, 0, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row.d == dt.date(2026, 3, 31)
    assert row.h == hour
    assert row.dj == dt.date(2026, 4, 1)
    assert row.hj == hour


@pytest.mark.parametrize(
    "lag, want",
    [(-1.0, "OK"), (2.0, "OK"), (2.01, "WARNING"), (12.0, "WARNING"), (12.01, "FAILED"), (None, "OK")],
)
def test_freshness_status(spark, lag, want):
    df = one_col(spark, [lag], "double")
    assert df.select(status.freshness_status("v")).first()[0] == want


def test_pipeline_status_rules(spark):
    rows = [
        (1.0, 0, 0, 0, "OK"),
        (1.0, 1, 0, 0, "WARNING"),
        (1.0, 0, 0, 3, "WARNING"),
        (13.0, 1, 1, 1, "FAILED"),
        (None, None, None, None, "OK"),
    ]
    df = spark.createDataFrame(rows, "lag double, major long, bad_m long, bad_d long, want string")
    got = df.select(status.pipeline_status("lag", "major", ["bad_m", "bad_d"]), "want").collect()
    assert all(r[0] == r[1] for r in got)


def test_configured_thresholds(spark):
    df = one_col(spark, [5.0, 7.0, 25.0], "double").withColumn("z", F.lit(0))
    got = [
        r[0]
        for r in df.select(status.pipeline_status("v", "z", ["z"], warn_hours=6, fail_hours=24)).collect()
    ]
    assert got == ["OK", "WARNING", "FAILED"]


@pytest.mark.parametrize("text", ["10:15", "2026", "2026-02-11", "2026-02-11T10:15:00", "2026-02-11 +07:00"])
def test_event_time_needs_date_time_and_offset(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    with pytest.raises(Exception, match="unreadable DateTime"):
        df.select(parsing.parse_event_time("t")).collect()


def test_local_hour_when_clocks_go_back(spark):
    """01:30 comes twice in New York on 1 November 2026; each keeps its own hour."""
    from pyspark.sql import functions as F

    from quakelake.functions import timeparts

    df = spark.sql("SELECT explode(array(timestamp'2026-11-01T05:30:10.5Z', timestamp'2026-11-01T06:30:10.5Z')) AS t")
    hours = df.select(F.date_format(timeparts.local_hour(F.col("t"), "America/New_York"), "HH:mm:ss.SSS")).collect()
    assert [r[0] for r in hours] == ["05:00:00.000", "06:00:00.000"]
