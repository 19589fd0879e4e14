"""Schemas and column orders of every layer of the seismic feed pipeline.

A feed record is kept as ``MAP<STRING, STRING>``: it keeps unknown keys and
tells an absent key (missing from the map) from a JSON null (a null value).
"""

from __future__ import annotations

from pyspark.sql import types as T

RECORD = T.MapType(T.StringType(), T.StringType(), valueContainsNull=True)
RECORDS = T.ArrayType(RECORD, containsNull=True)

# One landed poll response: {"Infogempa": {"gempa": [record, ...]}}.
PAYLOAD = T.StructType(
    [
        T.StructField(
            "Infogempa",
            T.StructType([T.StructField("gempa", RECORDS)]),
        )
    ]
)

# One bronze snapshot file: the envelope around one poll's records.
ENVELOPE = T.StructType(
    [
        T.StructField("ingestion_time", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("records", RECORDS),
    ]
)

# One landed poll: the feed, when it ran, the HTTP status and the body.
POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("network", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RAW_COLUMNS = [
    "event_id",
    "datetime",
    "coordinates",
    "magnitude",
    "depth_km",
    "wilayah",
    "dirasakan",
    "ingestion_time",
    "ingestion_date",
    "source_file",
]

RAW = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("coordinates", T.StringType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("depth_km", T.DoubleType()),
        T.StructField("wilayah", T.StringType()),
        T.StructField("dirasakan", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
    ]
)

STAGING_COLUMNS = [
    "event_id",
    "event_datetime",
    "coordinates",
    "magnitude",
    "depth_km",
    "wilayah",
    "dirasakan",
    "ingestion_time",
    "ingestion_date",
    "source_file",
    "latitude",
    "longitude",
    "magnitude_category",
    "depth_category",
    "magnitude_valid",
    "depth_valid",
]

FACT_COLUMNS = [
    "event_id",
    "event_datetime",
    "event_date",
    "event_hour",
    "coordinates",
    "latitude",
    "longitude",
    "magnitude",
    "magnitude_category",
    "is_high_magnitude",
    "is_major_earthquake",
    "depth_km",
    "depth_category",
    "wilayah",
    "dirasakan",
    "magnitude_valid",
    "depth_valid",
    "ingestion_time",
    "ingestion_date",
    "source_file",
]

SUMMARY_COLUMNS = [
    "run_time",
    "total_records",
    "distinct_days_covered",
    "min_magnitude",
    "max_magnitude",
    "avg_magnitude",
    "high_magnitude_count",
    "major_earthquake_count",
    "latest_event_datetime",
    "freshness_lag_hours",
    "invalid_magnitude_count",
    "invalid_depth_count",
    "unparseable_coord_count",
    "latest_ingestion_time",
    "distinct_ingestion_dates",
    "freshness_status",
    "anomaly_status",
    "quality_status",
    "pipeline_status",
]
