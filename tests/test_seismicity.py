"""Seismic patterns, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import pytest

from quakelake.operators import seismicity
from quakelake.operators.feed_health import unbroken_coverage

START = datetime(2026, 3, 1)
FACTS = (
    "event_id string, event_datetime timestamp, event_date date, magnitude double, magnitude_valid boolean, "
    "latitude double, longitude double"
)


def facts(spark, rows):
    """Fact rows from (id, seconds after the start, magnitude, latitude, longitude)."""
    made = []
    for event_id, seconds, magnitude, lat, lon in rows:
        at = START + timedelta(seconds=seconds)
        made.append((event_id, at, at.date(), magnitude, 0 < magnitude <= 10, lat, lon))
    return spark.createDataFrame(made, FACTS)


def km(a, b):
    up, along = math.radians(b[3] - a[3]), math.radians(b[4] - a[4])
    h = math.sin(up / 2) ** 2 + math.cos(math.radians(a[3])) * math.cos(math.radians(b[3])) * math.sin(along / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def direct_parents(rows, max_link):
    found = {}
    for child in rows:
        links = []
        for parent in rows:
            if parent[1] < child[1]:
                years = (child[1] - parent[1]) / (365.25 * 86_400)
                links.append((math.log10(years) + 1.6 * math.log10(max(km(parent, child), 1)) - parent[2], parent[0]))
        best = min(links, default=(math.inf, None))
        found[child[0]] = best[1] if best[0] <= max_link else None
    return found


@pytest.mark.parametrize("max_link", [-5.0, -3.0])
def test_parents_are_found_at_every_delay_and_distance(spark, max_link):
    """Delays from seconds to decades, magnitudes to 9, places on the whole globe and around its date line and pole."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        lat, lon = rng.choice([(0, 179.9), (89.5, 10), (-3, 120), (rng.uniform(-90, 90), rng.uniform(-180, 180))])
        lon = (lon + rng.gauss(0, 1) + 180) % 360 - 180
        lat = max(-90.0, min(90.0, lat + rng.gauss(0, 0.5)))
        rows.append((f"q{i:03}", round(10 ** rng.uniform(0, 9)), round(rng.uniform(2, 9), 1), lat, lon))
    found = {r.event_id: r.parent_event_id for r in seismicity.quake_clusters(facts(spark, rows), max_link).collect()}
    assert found == direct_parents(rows, max_link)


def test_long_chains_are_one_cluster(spark):
    chain = [(f"c{i:02}", i * 86_400, 5.0 + (i == 7), 0.1 * i, 100.0) for i in range(20)]
    others = [("far", 0, 3.0, -40.0, -60.0), ("invalid", 5, 0.0, 0.0, 100.0), ("unplaced", 5, 5.0, None, 100.0)]
    found = {r.event_id: r for r in seismicity.quake_clusters(facts(spark, chain + others), -4.0).collect()}
    assert set(found) == {"far"} | {c[0] for c in chain}
    assert {(found[c[0]].mainshock_event_id, found[c[0]].cluster_size) for c in chain} == {("c07", 20)}
    assert (found["far"].parent_event_id, found["far"].mainshock_event_id, found["far"].cluster_size) == (None, "far", 1)


def test_a_burst_is_unusual_and_a_steady_area_is_not(spark):
    day = 86_400
    steady = [(f"s{i}", i * day, 4.0, -1.0, 101.0) for i in range(60)]
    burst = [("b0", 0, 4.0, 3.0, 99.0)] + [(f"b{i}", 50 * day + i, 4.0, 3.0, 99.0) for i in range(1, 7)]
    found = {(r.south, r.west, r.event_date): r for r in seismicity.unusual_activity(facts(spark, steady + burst)).collect()}
    assert min(key[2] for key in found) == date(2026, 3, 1) + timedelta(days=34)
    assert {key for key, row in found.items() if row.unusual} == {(2, 98, date(2026, 4, 20))}
    row = found[(-2, 100, date(2026, 4, 20))]
    assert (row.quake_count, row.expected_count) == (7, 7.0)


def test_recurrence_finds_the_slope_magnitudes_were_drawn_from(spark):
    rng = random.Random(3)
    rows = [(f"q{i}", i * 20_000, 3.95 + rng.expovariate(math.log(10)), 1.0, 101.0) for i in range(4000)]
    row = seismicity.strong_quake_recurrence(facts(spark, rows + [("lone", 0, 5.0, 50.0, 0.0)])).where("south = 0").first()
    years = 4000 * 20_000 / 86_400 / 365.25
    assert row.completeness == 4.0 and abs(row.b_value - 1) < 0.08
    assert abs(row.yearly_strong * years / 40 - 1) < 0.4


def direct_match(first, second, max_seconds, max_km):
    near = [(km(a, b), abs(b[1] - a[1]), a[0], b[0]) for a in first for b in second if abs(b[1] - a[1]) <= max_seconds and km(a, b) <= max_km]
    pairs, seen_a, seen_b = set(), set(), set()
    for _, _, a, b in sorted(near):
        if a not in seen_a and b not in seen_b:
            pairs.add((a, b))
            seen_a.add(a)
            seen_b.add(b)
    return pairs | {(a[0], None) for a in first if a[0] not in seen_a} | {(None, b[0]) for b in second if b[0] not in seen_b}


def test_sources_are_matched_closest_first(spark):
    rng = random.Random(8)

    def source(letter):
        return [(f"{letter}{i}", rng.randrange(600), 5.0, rng.choice([0.0, 0.4, 0.8]), rng.choice([179.7, -179.9, 179.9])) for i in range(150)]

    first, second = source("a"), source("b")
    found = seismicity.two_source_match(facts(spark, first), facts(spark, second)).collect()
    assert {(r.first_event_id, r.second_event_id) for r in found} == direct_match(first, second, 30, 100)
    assert len(found) == len(direct_match(first, second, 30, 100))
    assert all((r.distance_km is None) == (r.first_event_id is None or r.second_event_id is None) for r in found)


def test_coverage_breaks_where_listings_share_no_quake(spark):
    def listing(hour, *quakes, feed="x"):
        return feed, START + timedelta(hours=hour), [{"DateTime": f"2026-02-01T{q:02}:00:00+00:00"} for q in quakes]

    rows = [
        listing(1, 1, 2), listing(30, 2, 3), listing(31), listing(55, 3, 4), listing(56, 5), listing(80, 5, 6), listing(80, 7),
        listing(80, 7), listing(200, 7), ("y", START, [{"DateTime": None}]),
        ("x", START + timedelta(hours=201), [{"DateTime": "2026-02-01T14:00:00+07:00"}]),  # 7 o'clock in another offset
    ]
    found = unbroken_coverage(spark.createDataFrame(rows, "network string, listed_at timestamp, records array<map<string,string>>"))
    hours = {(r.network, (r.span_start - START) // timedelta(hours=1), (r.span_end - START) // timedelta(hours=1), r.listings, r.quakes) for r in found.collect()}
    assert hours == {("x", 1, 55, 3, 4), ("x", 56, 201, 4, 3), ("y", 0, 0, 1, 0)}


def test_no_rows_give_typed_empty_results(spark):
    none = facts(spark, [])
    for result in (
        seismicity.quake_clusters(none), seismicity.unusual_activity(none), seismicity.strong_quake_recurrence(none),
        seismicity.two_source_match(none, none),
    ):
        assert result.count() == 0 and len(result.columns) >= 4


def test_quakes_meet_by_one_key_in_the_cubes_in_use(spark):
    """Weak quakes reach a few cubes only, so the others are not searched."""
    rows = [(f"q{i:02d}", 3600 * i, 2.0, -7.0 + i / 100, 110.0) for i in range(20)]
    met = seismicity._strongest_links(facts(spark, rows).select("event_id", "event_datetime", "magnitude", "latitude", "longitude"), -5.0)
    plan = met._jdf.queryExecution().optimizedPlan().toString()
    assert "(cube#" in plan and "(band#" in plan
    assert {r.event_id: r.parent_event_id for r in met.collect()} == {k: v for k, v in direct_parents(rows, -5.0).items() if v}
