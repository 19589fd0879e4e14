"""Following quakes over time: moved epicentres, one entry per physical quake,
aftershocks, felt reports by place and the versions that feeds listed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.functions.geo import cell, distance_km
from quakelake.functions.parsing import latitude, longitude
from quakelake.session import run_folder

MAX_MOVE_KM = 100.0


def feed_of(source_file: str = "source_file") -> Column:
    """The feed named in a snapshot path; null where there is none."""
    return F.nullif(F.regexp_extract(source_file, "network=([^/]*)", 1), F.lit(""))


def relocated_quakes(raw: DataFrame, max_km: float = MAX_MOVE_KM) -> DataFrame:
    """Quakes whose epicentre the feed moved, each with the last identity that
    replaced it.  Both have the same feed and instant, and the replacement was
    ingested later (at the same time: has the larger identity)."""
    located = raw.select(
        feed_of().alias("network"), "datetime", "event_id", "coordinates", "ingestion_time",
        latitude("coordinates").alias("lat"), longitude("coordinates").alias("lon"),
    ).where("network is not null and lat is not null and lon is not null")
    new = located.select("network", "datetime", *[F.col(c).alias(f"new_{c}") for c in located.columns[2:]])
    moved = distance_km(F.col("lat"), F.col("lon"), F.col("new_lat"), F.col("new_lon"))
    later = F.struct("new_ingestion_time", "new_event_id") > F.struct("ingestion_time", "event_id")
    pairs = located.join(new, ["network", "datetime"]).withColumn("moved_km", moved)
    pairs = pairs.where(later & ((F.col("lat") != F.col("new_lat")) | (F.col("lon") != F.col("new_lon"))))
    last = F.max_by(F.struct("new_event_id", "new_coordinates", "moved_km"), F.struct("new_ingestion_time", "new_event_id"))
    found = pairs.where(F.col("moved_km") <= max_km).groupBy("event_id", "network", "datetime", "coordinates").agg(last.alias("last"))
    return found.select(
        F.col("event_id").alias("old_event_id"), "last.new_event_id", "network", F.col("datetime").alias("event_datetime"),
        F.col("coordinates").alias("old_coordinates"), "last.new_coordinates", "last.moved_km",
    )


def _smallest_linked(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b; both directions) the smallest node
    it is linked to, directly or through others: node and label.  Each pass
    is written to the shared folder; few are needed, as chains are short."""
    spark = links.sparkSession
    now = links.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    while True:
        near = links.join(now, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("least"))
        step = now.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("label", "least").alias("label"), (F.col("least") < F.col("label")).alias("changed")
        )
        path = run_folder(spark, "linked")
        step.write.parquet(path)
        step = spark.read.schema(step.schema).parquet(path)
        now = step.select("node", "label")
        if step.where("changed").isEmpty():
            return now


def quake_catalogue(facts: DataFrame, max_km: float = MAX_MOVE_KM) -> DataFrame:
    """Every physical quake once: fact rows of one feed and instant whose
    coordinates are equal or at most ``max_km`` apart are folded into the one
    ingested last.  Adds ``former_event_ids`` and ``first_ingestion_time``."""
    spot = [feed_of(), F.col("event_datetime"), F.col("coordinates")]
    known = spot[0].isNotNull() & spot[1].isNotNull() & spot[2].isNotNull()
    first = F.min("event_id").over(Window.partitionBy(*spot))
    rows = facts.withColumn("_spot", F.when(known, first).otherwise(F.col("event_id")))
    spots = rows.where("_spot = event_id and latitude is not null and longitude is not null").select(
        feed_of().alias("feed"), "event_datetime", F.col("_spot").alias("a"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    others = spots.select("feed", "event_datetime", F.col("a").alias("b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    near = distance_km(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b")) <= max_km
    links = spots.join(others, ["feed", "event_datetime"]).where((F.col("a") != F.col("b")) & near).select("a", "b").distinct()
    labelled = rows.join(_smallest_linked(links), F.col("_spot") == F.col("node"), "left")
    folded = labelled.groupBy(F.coalesce("label", "_spot").alias("_quake")).agg(
        F.max_by(F.struct(*facts.columns), F.struct("ingestion_time", "event_id")).alias("last"),
        F.collect_set("event_id").alias("ids"),
        F.min("ingestion_time").alias("first_ingestion_time"),
    )
    former = F.array_sort(F.array_except("ids", F.array("last.event_id")))
    return folded.select("last.*", former.alias("former_event_ids"), "first_ingestion_time")


def aftershock_activity(facts: DataFrame, min_magnitude: float = 6.0, radius_km: float = 100.0, days: int = 30) -> DataFrame:
    """For each strong quake, how many quakes followed within ``radius_km`` and
    ``days``, the largest magnitude among them and when the first and last came.

    Quakes meet through cells of space and time: a strong quake looks into its
    own and the adjoining cubes and its own and the next period, so only
    nearby rows are compared.
    """
    span = days * 86_400_000_000
    located = facts.where("latitude is not null and longitude is not null").select(
        "event_id", "event_datetime", "magnitude", "latitude", "longitude"
    )
    here = cell(F.col("latitude"), F.col("longitude"), radius_km)
    period = F.floor(F.unix_micros("event_datetime") / span)
    strong = located.where(F.col("magnitude") >= min_magnitude).select(F.struct(*located.columns).alias("main"))
    around = strong.distinct().select("main", "main.*")
    for name, at in zip("xyz", here, strict=True):
        around = around.withColumn(name, F.explode(F.sequence(at - 1, at + 1)))
    around = around.withColumn("t", F.explode(F.array(period, period + 1))).select("main", "x", "y", "z", "t")
    after = located.select(
        *[at.alias(name) for name, at in zip("xyz", here, strict=True)], period.alias("t"),
        *[F.col(c).alias(f"next_{c}") for c in located.columns],
    )
    gap = F.unix_micros("next_event_datetime") - F.unix_micros("main.event_datetime")
    apart = distance_km(F.col("main.latitude"), F.col("main.longitude"), F.col("next_latitude"), F.col("next_longitude"))
    followed = around.join(after, ["x", "y", "z", "t"]).where((gap > 0) & (gap <= span) & (apart <= radius_km))
    activity = followed.groupBy("main").agg(
        F.count(F.lit(1)).alias("follower_count"), F.max("next_magnitude").alias("largest_magnitude"),
        F.min("next_event_datetime").alias("first_follower"), F.max("next_event_datetime").alias("last_follower"),
    )
    return strong.join(activity, "main", "left").select(
        "main.event_id", "main.event_datetime", "main.magnitude", F.coalesce("follower_count", F.lit(0)).alias("follower_count"),
        "largest_magnitude", "first_follower", "last_follower",
    )


#: Intensities of felt reports; the place in the list is the number.
INTENSITIES = ("I", "II", "III", "IV", "V", "VI", "VII", "VIII", "IX", "X", "XI", "XII")


def felt_by_place(facts: DataFrame) -> DataFrame:
    """One row per place named in felt reports such as ``"II-III Teluk Sari"``:
    its quakes, the highest intensity, the quake that reached it and the last."""
    numeral = "|".join(INTENSITIES)
    pattern = F.lit(rf"(?s)^\s*({numeral})(?:-({numeral}))?\s+(\S.*)$")
    numerals = F.array(*[F.lit(x) for x in INTENSITIES])
    items = facts.select("event_id", "event_datetime", F.explode(F.split("dirasakan", ",")).alias("item")).where(F.regexp("item", pattern))
    level = [F.array_position(numerals, F.regexp_extract("item", r"(?s)" + rf"^\s*({numeral})(?:-({numeral}))?\s", i)) for i in (1, 2)]
    place = F.regexp_replace(F.regexp_replace(F.regexp_replace("item", r"^\s*\S+\s+", ""), r"\s+$", ""), r"\s+", " ")
    reports = items.select("event_id", "event_datetime", place.alias("place"), F.greatest(*level).cast("int").alias("intensity"))
    per_quake = reports.groupBy("place", "event_id").agg(F.max("intensity").alias("intensity"), F.max("event_datetime").alias("felt"))
    return per_quake.groupBy("place").agg(
        F.count("event_id").alias("quake_count"), F.max("intensity").alias("max_intensity"),
        F.max_by("event_id", F.struct("intensity", "felt", "event_id")).alias("strongest_event_id"), F.max("felt").alias("last_felt"),
    )


VERSIONED = ("magnitude", "depth_km", "wilayah", "dirasakan")


def version_history(listings: DataFrame) -> DataFrame:
    """The versions of each quake and when each was current.

    ``listings`` has event_id, the versioned values, ``listed_at`` and
    ``place``, which orders listings of one time.  A version starts wherever
    a value differs from the listing before.
    """
    order = Window.partitionBy("event_id").orderBy("listed_at", "place")
    values = F.struct(*VERSIONED)
    before = F.lag(values).over(order)
    numbered = listings.withColumn("starts", F.when(before.isNull() | (values != before), 1).otherwise(0))
    numbered = numbered.withColumn("version", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("event_id", "version").agg(
        F.first(values).alias("v"), F.min("listed_at").alias("valid_from"), F.count(F.lit(1)).alias("listings")
    )
    until = F.lead("valid_from").over(Window.partitionBy("event_id").orderBy("version"))
    return versions.select("event_id", "version", "v.*", "valid_from", until.alias("valid_to"), "listings")
