"""Alerts for strong quakes, raised while polls land.

The stream keeps, per feed and instant, the first record that listed a quake as
strong.  This state lives in the query's checkpoint and holds one entry per strong
quake.  Each micro-batch passes on only the entries it changed, and these replace
their rows in the alerts table.  A poll that lands late but was made earlier takes
over the alert, so the table depends neither on the order of arrival nor on how polls
were cut into batches, and a batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.classify import HIGH_MAGNITUDE
from quakelake.plans.pipeline import POLL_ORDER, polled_raw_rows
from quakelake.plans.warehouse import ALERTS_TABLE, Warehouse
from quakelake.schemas import POLLS

_ALERTS = (
    "network string, event_datetime timestamp, event_id string, magnitude double, wilayah string, alerted_at timestamp, _quake string"
)


def first_strong_listings(polls: DataFrame, min_magnitude: float = HIGH_MAGNITUDE) -> DataFrame:
    """For every quake listed with ``min_magnitude`` or more, the first such
    record.  All records of one feed and instant are one quake, so a moved
    epicentre or another time offset makes no second one.  ``polls`` may be a stream."""
    strong = polled_raw_rows(polls).where(F.col("magnitude") >= min_magnitude)
    first = F.min_by(F.struct("event_id", "magnitude", "wilayah", F.col("polled_at").alias("alerted_at")), F.struct(*POLL_ORDER))
    quakes = strong.groupBy("network", F.col("datetime").alias("event_datetime")).agg(first.alias("first"))
    return quakes.select("network", "event_datetime", "first.*")


def alert_stream(
    spark: SparkSession,
    polls_path: str,
    warehouse: Warehouse,
    checkpoint: str,
    min_magnitude: float = HIGH_MAGNITUDE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reads every poll file available under ``polls_path`` (a folder or a glob),
    updates the alerts table and returns it.  Call it again with the same
    ``checkpoint`` to go on with the polls landed since."""
    if warehouse.read(ALERTS_TABLE) is None:
        warehouse.replace(ALERTS_TABLE, spark.createDataFrame([], _ALERTS))
    reader = spark.readStream.schema(POLLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    found = first_strong_listings(reader.parquet(polls_path), min_magnitude)
    instant = F.unix_micros("event_datetime").cast("string")
    found = found.withColumn("_quake", F.concat_ws("@", "network", instant))

    def publish(changed: DataFrame, batch_id: int) -> None:
        warehouse.merge(ALERTS_TABLE, changed)

    stream = found.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()
    return warehouse.read(ALERTS_TABLE)
