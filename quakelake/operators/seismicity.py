"""Seismic patterns in the fact table: clusters of dependent quakes, areas that
shake unusually often, the rate of strong quakes to expect, and quakes that
two agencies both report."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.functions.geo import EARTH_RADIUS_KM, degree_cell, distance_km, position_km, steps_between
from quakelake.session import written

_LOCATED = "latitude is not null and longitude is not null"
_MICROS_PER_YEAR = 365.25 * 86_400_000_000


# Links between quakes -----------------------------------------------------

#: How much less a distance counts than a delay in a link (the fractal dimension of epicentres).
DISTANCE_WEIGHT = 1.6

#: Delays are searched in bands, each four times as long as all before it; the
#: last reaches past any timestamp.  Bounds in microseconds.
_BANDS = [0, *[64_000_000 * 4**i for i in range(17)]]

#: Edges in km of the cubes in which quakes meet.  The last holds the whole globe.
_EDGES = [4**i for i in range(1, 8)]

#: Moves the globe into the positive corner, so that one cube can hold it.
_SHIFT = EARTH_RADIUS_KM + 1


def _strongest_links(quakes: DataFrame, max_link: float) -> DataFrame:
    """Each quake's most likely trigger, if any link is at most ``max_link``.

    The weaker a quake and the longer ago, the nearer its followers must be.  For
    each band of delays a quake therefore enters the cubes within the radius it
    reaches at the band's start, and later quakes look into their own cube of every size
    in use.  A cube is known by a hash: where two share one, some quakes meet in vain.
    """
    cube = F.xxhash64("band", "edge", "period", "x", "y", "z").alias("cube")
    t = F.unix_micros("event_datetime")
    span = quakes.agg(F.max(t) - F.min(t)).scalar()
    bands = F.array(*[
        F.struct(F.lit(i).alias("band"), F.lit(a).alias("after"), F.lit(b).alias("until"))
        for i, (a, b) in enumerate(zip(_BANDS, _BANDS[1:]))
    ])
    placed = quakes.select("event_id", "magnitude", "latitude", "longitude", t.alias("t"), *[
        (axis + _SHIFT).alias(name) for name, axis in zip("xyz", position_km(F.col("latitude"), F.col("longitude")))
    ]).select("*", F.inline(bands)).where(F.col("after") <= span)

    # A little wider than the exact radius, against rounding.
    longest = F.pow(F.lit(10.0), F.col("magnitude") + max_link) * _MICROS_PER_YEAR
    radius = F.pow(longest / F.greatest("after", F.lit(1)), F.lit(1 / DISTANCE_WEIGHT)) * 1.001
    reaching = placed.withColumn("radius", F.least(radius, F.lit(2 * _SHIFT))).where("radius >= 1")
    edge = F.lit(_EDGES[-1])
    for size in reversed(_EDGES[:-1]):
        edge = F.when(F.col("radius") * 2 <= size, size).otherwise(edge)
    reaching = reaching.withColumn("edge", edge)
    used = F.broadcast(reaching.select("band", "edge").distinct())
    for name in "xyz":
        low, high = F.greatest(F.col(name) - F.col("radius"), F.lit(0)), F.least(F.col(name) + F.col("radius"), F.lit(2 * _SHIFT))
        reaching = reaching.withColumn(name, F.explode(steps_between(low, high, F.col("edge"))))
    period = F.explode(steps_between(F.col("t") + F.col("after"), F.col("t") + F.col("until"), F.col("until")))
    earlier = reaching.withColumn("period", period).select(
        cube, F.col("event_id").alias("parent_event_id"), F.col("t").alias("t0"),
        F.col("latitude").alias("lat0"), F.col("longitude").alias("lon0"), F.col("magnitude").alias("m0"),
    )

    later = placed.join(used, "band").select(
        "band", "edge", F.floor(F.col("t") / F.col("until")).alias("period"),
        *[F.floor(F.col(name) / F.col("edge")).alias(name) for name in "xyz"], "event_id", "t", "latitude", "longitude",
    ).select(cube, "event_id", "t", "latitude", "longitude")
    years = (F.col("t") - F.col("t0")) / _MICROS_PER_YEAR
    apart = F.greatest(distance_km(F.col("lat0"), F.col("lon0"), F.col("latitude"), F.col("longitude")), F.lit(1.0))
    link = F.log10(years) + DISTANCE_WEIGHT * F.log10(apart) - F.col("m0")
    met = later.join(earlier, "cube").where("t > t0").withColumn("link", link)
    best = F.max(F.struct(-F.col("link"), "parent_event_id"))
    return met.where(F.col("link") <= max_link).groupBy("event_id").agg(best["parent_event_id"].alias("parent_event_id"))


def _first_ancestors(parents: DataFrame) -> DataFrame:
    """``event_id, root`` for every quake with a parent.  Each pass doubles the
    generations covered, so long chains take few passes."""
    now = parents.select("event_id", F.col("parent_event_id").alias("root"))
    while True:
        above = now.select(F.col("event_id").alias("via"), F.col("root").alias("higher"))
        step = now.join(above, F.col("root") == F.col("via"), "left").select(
            "event_id", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved")
        )
        step = written(step, "ancestors")
        now = step.select("event_id", "root")
        if step.where("moved").isEmpty():
            return now


def quake_clusters(facts: DataFrame, max_link: float = -5.0) -> DataFrame:
    """Each quake with its most likely trigger, its cluster's mainshock and size.

    The link from a quake to an earlier one is ``log10(years between) + 1.6 log10(km
    between, at least 1) - magnitude of the earlier``.  The earlier quake with the
    smallest link is the parent (equal links: the larger identity) if the link is at most
    ``max_link``.  Quakes joined through parents are one cluster; its mainshock is the
    strongest, then the earliest, then the one with the smallest identity.  Quakes
    without a valid magnitude or a place take no part.
    """
    quakes = facts.where(f"magnitude_valid and {_LOCATED}").select("event_id", "event_datetime", "magnitude", "latitude", "longitude")
    parents = written(_strongest_links(quakes, max_link), "links")
    members = quakes.join(parents, "event_id", "left").join(_first_ancestors(parents), "event_id", "left")
    members = members.withColumn("root", F.coalesce("root", "event_id"))
    main = F.min(F.struct(-F.col("magnitude"), "event_datetime", "event_id"))
    clusters = members.groupBy("root").agg(main["event_id"].alias("mainshock_event_id"), F.count(F.lit(1)).alias("cluster_size"))
    return members.join(clusters, "root").select("event_id", "parent_event_id", "mainshock_event_id", "cluster_size")


# Rates by area --------------------------------------------------------------


def _areas(size: int) -> list[Column]:
    return [degree_cell(F.col("latitude"), size).alias("south"), degree_cell(F.col("longitude"), size).alias("west")]


def unusual_activity(facts: DataFrame, cell_degrees: int = 2, min_count: int = 5, factor: float = 3.0) -> DataFrame:
    """Areas that shake far more often than they lately did.

    For each area and date with a quake: the quakes of the 7 days up to it, the weekly
    mean of the 28 days before those, and whether the week has at least ``min_count`` quakes
    and more than ``factor`` times that mean.  Dates whose 34 days before are not all in
    the table are left out.  Quakes are counted per day first, so an area's window
    holds one row per day.
    """
    located = facts.where(f"{_LOCATED} and event_date is not null")
    daily = located.groupBy(*_areas(cell_degrees), "event_date").agg(F.count(F.lit(1)).alias("quakes"))
    days = Window.partitionBy("south", "west").orderBy(F.unix_date("event_date"))
    week, before = F.sum("quakes").over(days.rangeBetween(-6, 0)), F.sum("quakes").over(days.rangeBetween(-34, -7))
    counted = daily.select("south", "west", "event_date", week.alias("quake_count"), (F.coalesce(before, F.lit(0)) / 4.0).alias("expected_count"))
    unusual = (F.col("quake_count") >= min_count) & (F.col("quake_count") > factor * F.col("expected_count"))
    first = located.agg(F.min("event_date")).scalar()
    return counted.where(F.col("event_date") >= F.date_add(first, 34)).withColumn("unusual", unusual)


def strong_quake_recurrence(facts: DataFrame, cell_degrees: int = 5, min_quakes: int = 50, strong: float = 6.0) -> DataFrame:
    """How many quakes of magnitude ``strong`` or more to expect a year in each area.

    Magnitudes are counted in steps of 0.1.  The most frequent one is taken as the
    least that the network records completely.  How fast the counts fall above it
    (``b_value``, by maximum likelihood) extends them to strong quakes.  Areas with fewer than
    ``min_quakes`` complete quakes get neither a ``b_value`` nor a rate.
    """
    used = facts.where(f"magnitude_valid and {_LOCATED}")
    tenths = F.round(F.round("magnitude", 1) * 10).cast("int").alias("tenths")
    histogram = used.groupBy(*_areas(cell_degrees), tenths).agg(F.count(F.lit(1)).alias("n"))
    peak = F.max(F.struct("n", "tenths")).over(Window.partitionBy("south", "west"))["tenths"]
    complete = histogram.withColumn("peak", peak).where("tenths >= peak")
    areas = complete.groupBy("south", "west", "peak").agg(
        F.sum("n").alias("quakes"), (F.sum((F.col("tenths") - F.col("peak")) * F.col("n")) / F.sum("n") / 10).alias("excess")
    )
    years = used.agg((F.date_diff(F.max("event_date"), F.min("event_date")) + 1) / 365.25).scalar()
    completeness, enough = F.col("peak") / 10, F.col("quakes") >= min_quakes
    # Half a step is added because a step's magnitudes begin half a step below its name.
    fitted = areas.withColumn("b_value", F.when(enough, math.log10(math.e) / (F.col("excess") + 0.05)))
    yearly = F.col("quakes") * F.pow(F.lit(10.0), -F.col("b_value") * (strong - completeness)) / years
    return fitted.select("south", "west", completeness.alias("completeness"), "quakes", "b_value", yearly.alias("yearly_strong"))


# Two agencies ---------------------------------------------------------------


def _settled_closest_first(pairs: DataFrame) -> DataFrame:
    """The pairs that remain when they are settled in order of ``rank``, each
    identity once.  A pair that ranks first for both its quakes can be settled at once,
    whatever happens elsewhere, so each pass settles many."""
    first, second = Window.partitionBy("first_event_id"), Window.partitionBy("second_event_id")
    open_pairs, settled = pairs, None
    while True:
        step = open_pairs.withColumn("best", F.min("rank").over(first))
        step = step.withColumn("settled", (F.col("rank") == F.col("best")) & (F.col("rank") == F.min("rank").over(second)))
        step = step.withColumn("gone", F.max("settled").over(second))
        step = step.withColumn("gone", F.col("gone") | F.max("settled").over(first)).where("settled or not gone")
        step = written(step.drop("best"), "matches")
        found = step.where("settled").select(pairs.columns)
        settled = found if settled is None else settled.unionByName(found)
        open_pairs = step.where("not gone").select(pairs.columns)
        if open_pairs.isEmpty():
            return settled


def two_source_match(first: DataFrame, second: DataFrame, max_seconds: float = 30.0, max_km: float = 100.0) -> DataFrame:
    """Pairs the quakes of two sources that report the same earthquakes.

    Both have ``event_id, event_datetime, latitude, longitude``.  Quakes at most
    ``max_seconds`` and ``max_km`` apart can pair; the closest pair is settled first
    (by distance, then time, then identities).  Every quake of either source
    occurs once, alone where nothing is left to pair it with.
    """
    reach = int(max_seconds * 1_000_000)
    edges = {"t": 4.0 * reach + 1, "x": 4.0 * max_km + 1, "y": 4.0 * max_km + 1, "z": 4.0 * max_km + 1}

    def placed(source: DataFrame, name: str) -> DataFrame:
        axes = [F.unix_micros("event_datetime"), *position_km(F.col("latitude"), F.col("longitude"))]
        return source.where(_LOCATED).select(
            F.col("event_id").alias(f"{name}_event_id"), F.unix_micros("event_datetime").alias(f"{name}_t"),
            F.col("latitude").alias(f"{name}_lat"), F.col("longitude").alias(f"{name}_lon"),
            *[axis.alias(key) for key, axis in zip(edges, axes, strict=True)],
        )

    around, there = placed(first, "first"), placed(second, "second")
    for key, edge in edges.items():
        # A little wider than the bound, against rounding.
        within = reach if key == "t" else max_km * 1.001
        around = around.withColumn(key, F.explode(steps_between(F.col(key) - within, F.col(key) + within, edge)))
        there = there.withColumn(key, F.floor(F.col(key) / edge))
    apart = F.col("second_t") - F.col("first_t")
    distance = distance_km(F.col("first_lat"), F.col("first_lon"), F.col("second_lat"), F.col("second_lon"))
    near = around.join(there, list(edges)).withColumn("distance_km", distance)
    near = near.where((F.abs(apart) <= reach) & (F.col("distance_km") <= max_km))
    pairs = _settled_closest_first(near.select(
        "first_event_id", "second_event_id", (apart / 1_000_000).alias("seconds_apart"), "distance_km",
        F.struct("distance_km", F.abs(apart).alias("gap"), "first_event_id", "second_event_id").alias("rank"),
    )).drop("rank")
    alone = [
        source.select(F.col("event_id").alias(name)).join(pairs.select(name), name, "left_anti")
        for source, name in ((first, "first_event_id"), (second, "second_event_id"))
    ]
    return pairs.unionByName(alone[0], allowMissingColumns=True).unionByName(alone[1], allowMissingColumns=True)
