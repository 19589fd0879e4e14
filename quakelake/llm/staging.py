"""Tables written between two steps of an operator, and exact row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.session import run_folder

#: Rows that go to Python at once.
BATCH_ROWS = 1000

#: Text that one group of a shuffle stands for.
GROUP_BYTES = 32 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Sends texts to Python in small batches.  Whole texts are large, and both
    sides hold a batch in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def staged(df: DataFrame, step: str, compression: str = "snappy") -> DataFrame:
    """Writes ``df`` once under the shared folder and returns the table read back.

    Later steps read the written files, so a lost executor repeats only its
    own tasks and everything downstream sees the same rows.
    """
    path = run_folder(df.sparkSession, f"llm/{step}")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_groups(texts: DataFrame) -> int:
    """Into how many groups to deal what tasks derive from ``texts`` (text), so that a
    group stays as small in a large collection: at least one for every shuffle partition."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shuffle_partitions(texts), size // GROUP_BYTES + 1)


def with_position(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], spread_by: Sequence[str], name: str
) -> DataFrame:
    """Adds ``name``: each row's 0-based position among the rows of its group.

    A group is split into slots by a hash of ``spread_by``, each slot is
    numbered on its own and shifted by the sizes of the slots before it, so a
    group that holds a third of all rows is numbered by many tasks.  Inside a
    slot rows follow ``order``.  ``group`` columns must not be null; ``rows``
    is read twice and must give the same rows both times.
    """
    slots = max(64, 2 * shuffle_partitions(rows))
    slot, size, before = f"{name}_slot", f"{name}_size", f"{name}_before"
    keyed = rows.withColumn(slot, F.pmod(F.xxhash64(*spread_by), F.lit(slots)).cast("int"))
    sizes = keyed.groupBy(*group, slot).agg(F.count(F.lit(1)).alias(size))
    earlier = Window.partitionBy(*group).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, slot, F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias(before))
    inside = Window.partitionBy(*group, slot).orderBy(*order)
    return (
        keyed.withColumn(name, F.row_number().over(inside))
        .join(offsets, [*group, slot])
        .withColumn(name, F.col(name) + F.col(before) - 1)
        .select(*rows.columns, name)
    )
