"""The streaming ingest equals the batch ingest, whatever the file order and
batch boundaries, and resumes from its checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quakelake.plans import pipeline
from quakelake.plans.warehouse import RAW_TABLE, Warehouse
from quakelake.streaming.ingest import ingest_stream, seed_stream_table


def test_stream_equals_batch_and_resumes(spark, scratch, sf001):
    polls = spark.read.parquet(os.path.join(sf001, "feed_polls.parquet"))
    raw = spark.read.parquet(os.path.join(sf001, "raw_quakes.parquet"))
    landing = os.path.join(scratch, "landing")
    # Land the newest polls first, so batches arrive out of poll order.
    cut_late = F.lit("2026-06-20").cast("timestamp")
    cut_early = F.lit("2026-06-08").cast("timestamp")
    polls.where(F.col("polled_at") >= cut_late).coalesce(1).write.parquet(os.path.join(landing, "a"))
    polls.where(F.col("polled_at") < cut_early).coalesce(1).write.parquet(os.path.join(landing, "b"))

    stream_wh = Warehouse(spark, os.path.join(scratch, "stream"))
    seed_stream_table(stream_wh, raw)
    checkpoint = os.path.join(scratch, "checkpoint")
    pattern = os.path.join(landing, "*", "*.parquet")
    ingest_stream(spark, pattern, stream_wh, checkpoint, max_files_per_trigger=1)

    # A restart picks up only the file landed since.
    middle = polls.where((F.col("polled_at") >= cut_early) & (F.col("polled_at") < cut_late))
    middle.coalesce(1).write.parquet(os.path.join(landing, "c"))
    streamed = ingest_stream(spark, pattern, stream_wh, checkpoint, max_files_per_trigger=1)

    batch_wh = Warehouse(spark, os.path.join(scratch, "batch"))
    pipeline.seed(batch_wh, raw=raw)
    batch = pipeline.ingest_polls(polls, batch_wh, os.path.join(scratch, "bronze"))

    assert streamed.columns == batch.columns
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert batch_wh.read(RAW_TABLE).count() == streamed.count()
