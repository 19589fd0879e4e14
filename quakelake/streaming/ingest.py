"""Streaming ingest of landed polls with Structured Streaming.

Polls are read from a folder of Parquet files as a file stream.  Each
micro-batch is upserted into the raw table by ``foreachBatch``.  The table
stores each row's apply order (``polled_at``, ``poll_id``, position) in a
hidden column and a stored row is replaced only by a record that comes
later in that order, so

* batch boundaries do not matter: any split of the polls gives the table
  the batch ingest gives;
* a re-run batch (after a failure between the table write and the
  checkpoint commit) leaves the same table;
* a poll landed twice counts once.

Progress is kept in a checkpoint folder on shared storage; a restarted
query continues from it without losing or re-applying polls.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakelake.operators.ranking import latest_per_key
from quakelake.plans.pipeline import POLL_ORDER, polled_raw_rows
from quakelake.plans.warehouse import RAW_TABLE, Warehouse
from quakelake.schemas import POLLS, RAW_COLUMNS

APPLY_ORDER = "_applied"

STREAM_RAW_TABLE = replace(RAW_TABLE, hidden_columns=(APPLY_ORDER,))

_ORDER_TYPE = T.StructType(
    [
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)


def seed_stream_table(warehouse: Warehouse, raw: DataFrame) -> None:
    """Starts the streamed raw table from existing raw rows, which come
    before every polled record."""
    warehouse.replace(STREAM_RAW_TABLE, raw.select(*RAW_COLUMNS, F.lit(None).cast(_ORDER_TYPE).alias(APPLY_ORDER)))


def upsert_poll_batch(warehouse: Warehouse, polls: DataFrame) -> DataFrame:
    """Upserts one batch of polls into the streamed raw table."""
    rows = polled_raw_rows(polls).withColumn(
        APPLY_ORDER, F.struct(*[F.col(c) for c in POLL_ORDER]).cast(_ORDER_TYPE)
    )
    delta = latest_per_key(rows, "event_id", [APPLY_ORDER]).select(*RAW_COLUMNS, APPLY_ORDER)
    return warehouse.merge(STREAM_RAW_TABLE, delta, order=APPLY_ORDER)


def ingest_stream(
    spark: SparkSession,
    polls_path: str,
    warehouse: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    schema: T.StructType = POLLS,
) -> DataFrame:
    """Processes every poll file available under ``polls_path`` (a folder or a
    glob of Parquet files) and stops; returns the raw table.  Call it again
    with the same ``checkpoint`` to pick up files landed since.  The files
    are read with ``schema``, never inferred."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    polls = reader.parquet(polls_path)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        upsert_poll_batch(warehouse, batch)

    query = (
        polls.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return warehouse.read(STREAM_RAW_TABLE)
