"""Keyed merges as pure DataFrame functions.

Plain Parquet has no ``MERGE INTO``; a keyed replacement is a left anti
join of the target against the delta's keys plus the delta itself.  Spark
picks the join strategy: when the delta's key set is small (an hourly poll)
the planner broadcasts it by its measured size, otherwise both sides shuffle
on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakelake.operators.ranking import latest_per_key


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Projects ``df`` onto ``schema``: shared columns are cast to the new
    type, new columns are typed nulls and columns not in ``schema`` are
    dropped."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def same_schema(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def upsert(target: DataFrame | None, batch: DataFrame, key: str | Sequence[str] = "event_id") -> DataFrame:
    """Rows of ``target`` whose key is not in ``batch``, plus every batch row.

    ``batch`` must already hold one row per key (see ``latest_per_key``);
    its rows replace target rows whole, whatever their age.  With no target
    the batch is the table.  When the schemas differ the target is first
    projected onto the batch's schema (new columns null, dropped columns
    gone, types following the batch).
    """
    if target is None:
        return batch
    keys = _names(key)
    if not same_schema(target.schema, batch.schema):
        target = conform(target, batch.schema)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch)


def apply_in_order(
    target: DataFrame | None,
    records: DataFrame,
    order: Sequence[Column | str],
    columns: Sequence[str],
    key: str = "event_id",
) -> DataFrame:
    """Applies ``records`` to ``target`` one after another in ``order``: per
    key the record applied last wins and replaces the target row whole.
    ``columns`` are the table's columns; other record columns (positions,
    poll ids) only order the records and are dropped."""
    batch = latest_per_key(records, key, order).select(*columns)
    return upsert(target, batch, key)


def newest_wins(
    target: DataFrame | None,
    records: DataFrame,
    time_column: str,
    tiebreak: Sequence[str],
    columns: Sequence[str],
    key: str = "event_id",
) -> DataFrame:
    """Per key, the candidate with the latest ``time_column`` among the target
    row and all records.  On equal times a record beats the target row, and
    among records the last by ``tiebreak`` wins, so replaying old input never
    overwrites newer rows.  The result has the table's ``columns``."""
    rec_order = F.struct(
        F.col(time_column), F.lit(1).alias("_src"), *[F.col(c).alias(f"_t{i}") for i, c in enumerate(tiebreak)]
    )
    candidates = records.withColumn("_order", rec_order).select(*columns, "_order")
    if target is not None:
        tie_types = [records.schema[c].dataType for c in tiebreak]
        tgt_order = F.struct(
            F.col(time_column),
            F.lit(0).alias("_src"),
            *[F.lit(None).cast(t).alias(f"_t{i}") for i, t in enumerate(tie_types)],
        )
        candidates = target.withColumn("_order", tgt_order).select(*columns, "_order").unionByName(candidates)
    return latest_per_key(candidates, key, ["_order"]).drop("_order")


def high_water_mark(target: DataFrame, column: str) -> Column | None:
    """The target's maximum of ``column`` as a literal, ``None`` when it is empty."""
    is_time = isinstance(target.schema[column].dataType, T.TimestampType)
    newest = target.agg(F.unix_micros(F.max(column)) if is_time else F.max(column)).first()[0]
    if newest is None:
        return None
    return F.timestamp_micros(F.lit(newest)) if is_time else F.lit(newest)


def after_high_water(
    source: DataFrame,
    target: DataFrame | None,
    column: str,
    target_column: str | None = None,
) -> DataFrame:
    """Source rows strictly after the newest ``column`` value in ``target``.

    A missing or empty target is a first run and passes every row (an empty
    target's maximum is null, which would otherwise pass nothing).  The mark
    is read first and compared as a literal, so the scan of ``source`` can
    skip files and row groups by it.
    """
    mark = None if target is None else high_water_mark(target, target_column or column)
    return source if mark is None else source.where(F.col(column) > mark)
