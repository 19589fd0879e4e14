"""Feed payloads and bronze snapshots: parsing, writing and reading back."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from quakelake.sources import bronze, feed

UTC = dt.timezone.utc
POLL_DDL = "poll_id bigint, network string, polled_at timestamp, source_url string, http_status int, body string"


def polls_frame(spark, rows):
    return spark.createDataFrame(rows, POLL_DDL)


def at(day, hour, minute=0):
    return dt.datetime(2026, 6, day, hour, minute, tzinfo=UTC)


def test_non_json_success_body_fails(spark):
    df = polls_frame(spark, [(1, "nat", at(1, 1), "u", 200, "<html>oops</html>")])
    with pytest.raises(Exception, match="(?i)malformed"):
        feed.unwrap_payloads(df).collect()


def test_content_that_is_not_an_envelope_fails(spark):
    snaps = spark.createDataFrame([("x", dt.date(2026, 4, 1), "not json")], "snapshot_path string, ingestion_date date, content string")
    with pytest.raises(Exception):
        bronze.snapshot_records(snaps).collect()


def test_date_range(spark):
    rows = [(f"p{d}", dt.date(2026, 3, d), "{}") for d in (1, 15, 31)]
    snaps = spark.createDataFrame(rows, "snapshot_path string, ingestion_date date, content string")

    def pick(a, b):
        return sorted(r.snapshot_path for r in bronze.in_date_range(snaps, a, b).collect())

    assert pick("2026-03-01", "2026-03-31") == ["p1", "p15", "p31"]
    assert pick("2026-03-02", None) == ["p15", "p31"]
    assert pick(None, "2026-03-15") == ["p1", "p15"]
    assert pick("2026-03-31", "2026-03-01") == []


@pytest.mark.parametrize("body", ["", "   "])
def test_blank_success_body_fails(spark, body):
    with pytest.raises(Exception, match="(?i)malformed"):
        feed.unwrap_payloads(polls_frame(spark, [(1, "nat", at(1, 1), "u", 200, body)])).collect()
