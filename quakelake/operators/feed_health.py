"""Health of the feeds themselves, and identities that name one quake twice.

Both are grouped aggregates with partial aggregation before the shuffle;
no group is collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakelake.functions.parsing import instant_or_null
from quakelake.functions.timeparts import hours_between, local_date
from quakelake.session import written
from quakelake.sources.feed import SUCCESS_STATUS, payload_records


def poll_health(polls: DataFrame) -> DataFrame:
    """Per feed: distinct polls, successful and failed polls, duplicate
    landings (rows beyond one per poll), successful polls that listed no
    record, and the time of the newest successful poll."""
    ok = F.col("http_status") == F.lit(SUCCESS_STATUS)
    rows = polls.select(
        "network",
        "poll_id",
        "polled_at",
        ok.alias("ok"),
        F.when(ok, F.size(payload_records("body"))).alias("records"),
    )
    return rows.groupBy("network").agg(
        F.count_distinct("poll_id").alias("polls"),
        F.count_distinct(F.when(F.col("ok"), F.col("poll_id"))).alias("successful_polls"),
        F.count_distinct(F.when(~F.col("ok"), F.col("poll_id"))).alias("failed_polls"),
        (F.count(F.lit(1)) - F.count_distinct("poll_id")).alias("duplicate_landings"),
        F.count_distinct(F.when(F.col("records") == 0, F.col("poll_id"))).alias("empty_polls"),
        F.max(F.when(F.col("ok"), F.col("polled_at"))).alias("last_success_at"),
    )


def same_instant_identities(rows: DataFrame) -> DataFrame:
    """Quakes listed under more than one identity although their DateTime
    texts denote the same instant at the same coordinates text (a feed that
    changed the offset it writes).  ``rows`` carries ``event_id``,
    ``datetime`` and ``coordinates``; one row per group: the instant, the
    coordinates, the number of identities and the smallest and largest of
    them."""
    keys = rows.select("datetime", "coordinates", "event_id").distinct()
    return (
        keys.groupBy("datetime", "coordinates")
        .agg(
            F.count(F.lit(1)).alias("identities"),
            F.min("event_id").alias("first_event_id"),
            F.max("event_id").alias("last_event_id"),
        )
        .where(F.col("identities") > 1)
        .withColumnRenamed("datetime", "event_datetime")
    )


# Rank accuracy of the delay percentiles: the value returned for a fraction
# p lies within p +/- 1/DELAY_ACCURACY of the true rank.
DELAY_ACCURACY = 10_000


def report_delay(rows: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per feed, how long quakes took to appear: for each quake (``event_id``)
    the hours from its event time to the first poll of the feed that listed
    it, summarised as the number of quakes, the median and 90th percentile
    (quantile sketches merged across tasks, never a sorted group), the
    maximum and the number of quakes first listed more than ``late_hours``
    after they occurred.  ``rows`` carries ``network``, ``event_id``,
    ``datetime`` and ``polled_at``."""
    first = rows.groupBy("network", "event_id").agg(
        F.min("polled_at").alias("first_listed"), F.min("datetime").alias("event_time")
    )
    delay = hours_between(F.col("first_listed"), F.col("event_time"))
    quantiles = F.percentile_approx(delay, [0.5, 0.9], DELAY_ACCURACY)
    return (
        first.groupBy("network")
        .agg(
            F.count(F.lit(1)).alias("quakes"),
            quantiles.alias("q"),
            F.max(delay).alias("max_delay_hours"),
            F.count_if(delay > F.lit(late_hours)).alias("late_quakes"),
        )
        .select(
            "network",
            "quakes",
            F.col("q")[0].alias("median_delay_hours"),
            F.col("q")[1].alias("p90_delay_hours"),
            "max_delay_hours",
            "late_quakes",
        )
    )


def unbroken_coverage(listings: DataFrame) -> DataFrame:
    """The spans for which each feed's history is complete.

    ``listings`` has ``network``, ``listed_at`` and ``records``, one row per snapshot or
    poll; rows of one feed and time are one listing, and empty ones don't count.  A feed
    lists only its newest quakes, so nothing was missed between two successive
    listings that share a quake (the same instant; its place may have moved).  Otherwise
    a new span begins.

    Listings are compared within their UTC day, and days through one row each, so a
    task holds a feed's days or one day's listings, never a feed's whole history.
    """
    instants = F.array_compact(F.transform("records", lambda r: instant_or_null(r["DateTime"])))
    held = listings.where(F.size("records") > 0).select("network", "listed_at", F.array_distinct(instants).alias("instants"))
    merged = held.groupBy("network", "listed_at").agg(F.array_distinct(F.flatten(F.collect_set("instants"))).alias("instants"))
    merged = written(merged.withColumn("day", local_date(F.col("listed_at"))), "listings")

    by_day = Window.partitionBy("network").orderBy("day")
    last_before = merged.groupBy("network", "day").agg(F.max_by("instants", "listed_at").alias("last")).select(
        "network", "day", F.lag("last").over(by_day).alias("day_before")
    )
    within_day = Window.partitionBy("network", "day").orderBy("listed_at")
    previous = F.coalesce(F.lag("instants").over(within_day), "day_before")
    starts = F.when(F.coalesce(F.arrays_overlap("instants", previous), F.lit(False)), 0).otherwise(1)
    marked = merged.join(last_before, ["network", "day"]).withColumn("starts", starts)

    started = marked.groupBy("network", "day").agg(F.sum("starts").alias("n")).select(
        "network", "day", (F.sum("n").over(by_day) - F.col("n")).alias("spans_before")
    )
    so_far = F.sum("starts").over(within_day.rowsBetween(Window.unboundedPreceding, 0))
    spans = marked.withColumn("so_far", so_far).join(started, ["network", "day"]).select(
        "network", (F.col("spans_before") + F.col("so_far")).alias("span"), "listed_at", "instants"
    )
    counted = spans.groupBy("network", "span").agg(
        F.min("listed_at").alias("span_start"), F.max("listed_at").alias("span_end"), F.count(F.lit(1)).alias("listings")
    )
    quakes = spans.select("network", "span", F.explode("instants").alias("instant")).distinct().groupBy("network", "span").count()
    return counted.join(quakes, ["network", "span"], "left").select(
        "network", "span_start", "span_end", "listings", F.coalesce("count", F.lit(0)).alias("quakes")
    )
