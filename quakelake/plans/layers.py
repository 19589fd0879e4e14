"""The layer transforms: feed records to raw rows, raw to staging, staging
to facts.  Each is one projection (plus, for staging, one keyed
deduplication) that Catalyst fuses into a single code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions import classify, parsing
from quakelake.functions.timeparts import local_date
from quakelake.operators.ranking import latest_per_key
from quakelake.schemas import FACT_COLUMNS, RAW_COLUMNS, STAGING_COLUMNS


def record_columns(record: Column | str = "record") -> dict[str, Column]:
    """The typed raw columns that come from one feed record.

    A missing or null ``DateTime``, ``Coordinates`` or ``Magnitude``, or one
    that cannot be read, fails the job; depth and the texts never do.
    """
    r = F.col(record) if isinstance(record, str) else record
    date_time = parsing.required_text(r, "DateTime")
    coordinates = parsing.required_text(r, "Coordinates")
    return {
        "event_id": parsing.event_key(date_time, coordinates),
        "datetime": parsing.parse_event_time(date_time),
        "coordinates": coordinates,
        "magnitude": parsing.parse_magnitude(r["Magnitude"]),
        "depth_km": parsing.parse_depth(r["Kedalaman"]),
        "wilayah": parsing.text_or_empty(r, "Wilayah"),
        "dirasakan": parsing.text_or_empty(r, "Dirasakan"),
    }


def raw_from_snapshot_records(records: DataFrame) -> DataFrame:
    """Raw rows from ``snapshot_records`` output, one per record occurrence:
    the ten raw columns plus ``pos``.  Lineage comes from the snapshot: its
    ``ingestion_time``, its partition date and its path."""
    cols = record_columns()
    return records.select(
        *[cols[c].alias(c) for c in RAW_COLUMNS[:7]],
        F.col("ingestion_time"),
        F.col("ingestion_date"),
        F.col("snapshot_path").alias("source_file"),
        F.col("pos"),
    )


def raw_from_poll_records(records: DataFrame, source_file: Column) -> DataFrame:
    """Raw rows from ``poll_records`` output: lineage is the poll time, its UTC
    date and the snapshot written for the poll's feed and day.  Keeps the
    feed's ``network`` and ``polled_at``, ``poll_id`` and ``pos``, which
    order the upsert."""
    cols = record_columns()
    return records.select(
        *[cols[c].alias(c) for c in RAW_COLUMNS[:7]],
        F.col("polled_at").alias("ingestion_time"),
        local_date(F.col("polled_at")).alias("ingestion_date"),
        source_file.alias("source_file"),
        F.col("network"),
        F.col("polled_at"),
        F.col("poll_id"),
        F.col("pos"),
    )


def enrich_staging(raw: DataFrame, null_label: str | None = None) -> DataFrame:
    """Staging columns from raw rows: coordinates split, classes and validity
    flags.  No row is dropped for bad values.  A null magnitude or depth
    falls into the top class (great, deep) unless ``null_label`` names a
    class of its own."""
    return raw.select(
        "event_id",
        F.col("datetime").alias("event_datetime"),
        *RAW_COLUMNS[2:],
        parsing.latitude("coordinates").alias("latitude"),
        parsing.longitude("coordinates").alias("longitude"),
        classify.magnitude_category(null_label=null_label).alias("magnitude_category"),
        classify.depth_category(null_label=null_label).alias("depth_category"),
        classify.magnitude_valid().alias("magnitude_valid"),
        classify.depth_valid().alias("depth_valid"),
    ).select(*STAGING_COLUMNS)


def staged_events(raw: DataFrame, null_label: str | None = None) -> DataFrame:
    """One staging row per ``event_id``: the most recently ingested raw row
    (ties broken by the larger source file), enriched."""
    latest = latest_per_key(raw, "event_id", ["ingestion_time", "source_file"])
    return enrich_staging(latest, null_label)


def event_facts(staged: DataFrame, zone: str = "UTC") -> DataFrame:
    """Fact rows from staging rows: calendar date and hour bucket of the event
    in ``zone`` and the severity flags."""
    return staged.select(
        *STAGING_COLUMNS,
        classify.event_date("event_datetime", zone).alias("event_date"),
        classify.event_hour("event_datetime", zone).alias("event_hour"),
        classify.is_high_magnitude().alias("is_high_magnitude"),
        classify.is_major_earthquake().alias("is_major_earthquake"),
    ).select(*FACT_COLUMNS)


def recent_strong_events(facts: DataFrame, n: int = 10, min_magnitude: float = classify.HIGH_MAGNITUDE) -> DataFrame:
    """The ``n`` newest events of at least ``min_magnitude``, newest first.
    A top-k: each task keeps its own best ``n`` before one final merge."""
    return (
        facts.where(F.col("magnitude") >= F.lit(min_magnitude))
        .orderBy(F.col("event_datetime").desc(), F.col("event_id").asc())
        .limit(n)
        .select("event_datetime", "wilayah", "magnitude", "magnitude_category")
    )
