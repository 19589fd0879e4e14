"""Keeping the last row per key, and numbering rows in a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.session import run_folder


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row that sorts last by ``order``.

    This is ``row_number() over (partition by key order by ... desc) = 1``
    written as a grouped ``max_by``: every map task first keeps only its own
    latest row per key, so a key that holds a large share of the rows is
    reduced before the shuffle instead of being moved whole into one task.
    Rows whose ``order`` tuple ties are interchangeable; callers that need a
    deterministic pick add tie-breaking columns to ``order``.  ``count_as``
    adds a column with the number of rows each key had.
    """
    keys = _names(key)
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    winner = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order_cols))
    measures = [winner.alias("_latest")] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    latest = df.groupBy(*keys).agg(*measures)
    by_name = {c: F.col(c) for c in keys}
    by_name.update({c: F.col("_latest")[c].alias(c) for c in payload})
    return latest.select(*[by_name[c] for c in df.columns], *([count_as] if count_as else []))


def sequence_number(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ascending ``order``.

    Rows are range-partitioned on ``order`` and numbered inside each range;
    each range's offset is the running total of the sizes of the ranges
    before it.  The numbered ranges are written once to the shared folder, so
    sizes and rows come from the same cut: range bounds are sampled, and a
    second sampling would cut elsewhere.  The offsets table has one row per
    range, so it is broadcast with a size bound of ``partitions`` rows, and no
    step moves all rows into one task.  Rows equal in ``order`` get distinct, arbitrary positions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    numbered = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    path = run_folder(spark, "numbered")
    numbered.write.parquet(path)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )
