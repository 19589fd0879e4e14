"""Persistence of the pipeline's tables as partitioned Parquet folders.

Plain Parquet has no ``MERGE``, and Spark cannot overwrite a folder it is
reading in the same plan.  A keyed merge therefore

1. finds the partitions the delta touches (a short list of dates),
2. reads only those partitions of the target (partition pruning), replaces
   rows by key and writes the merged partitions to a scratch folder under
   the warehouse root (this also cuts the lineage),
3. notes beside the table that this copy is being published, and publishes it
   with dynamic partition overwrite, so every other partition is left untouched.

The partition value must be a function of the key: the quake identity
hashes the event time text, so a quake never moves between event dates.
Publishing is not atomic.  Where it breaks off, the note stays, and the next
use of the table publishes the scratch copy again before anything else reads
it: never is a half-replaced table read, or recomputed from one that is half
advanced.  The scratch copy is deleted once the publish has succeeded.  A schema
change rewrites every partition.

The note (see ``table_log``) also keeps the table's schema, so an empty table
reads as an empty table, and the newest times of each partition, so incremental
steps find their starting point without reading the table.  One writer at a time
may use a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakelake.functions.timeparts import local_date
from quakelake.operators.merge import conform, high_water_mark
from quakelake.operators.ranking import latest_per_key
from quakelake.plans.table_log import TableLog
from quakelake.schemas import FACT_COLUMNS, RAW_COLUMNS, STAGING_COLUMNS, SUMMARY_COLUMNS

HIDDEN_PARTITION = "_event_month"

#: How the log names the partition of rows without a partition value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def event_month(ts: Column) -> Column:
    """First day of the UTC month of an instant.

    Raw and staging rows are partitioned by event month: feeds relist a
    quake for weeks and revise it in between, so a delta touches dozens of
    event days anyway; month partitions keep the rewritten volume about the
    same with far fewer, larger files.
    """
    return F.trunc(local_date(ts), "month")


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its folder name, key, partition column and column
    order.  ``partition_of`` derives the partition value from a row when the
    partition column is not one of the table's own columns; such a column
    is hidden from readers.  ``newest_of`` names the timestamp columns whose
    newest value is kept for every partition."""

    name: str
    key: str | None = None
    partition_column: str | None = None
    partition_of: Callable[[], Column] | None = None
    columns: tuple[str, ...] = field(default=())
    hidden_columns: tuple[str, ...] = field(default=())
    newest_of: tuple[str, ...] = field(default=())

    @property
    def hidden_partition(self) -> bool:
        return self.partition_of is not None


RAW_TABLE = TableSpec(
    "raw_earthquake",
    key="event_id",
    partition_column=HIDDEN_PARTITION,
    partition_of=lambda: event_month(F.col("datetime")),
    columns=tuple(RAW_COLUMNS),
    newest_of=("ingestion_time",),
)
STAGING_TABLE = TableSpec(
    "stg_earthquake",
    key="event_id",
    partition_column=HIDDEN_PARTITION,
    partition_of=lambda: event_month(F.col("event_datetime")),
    columns=tuple(STAGING_COLUMNS),
    newest_of=("ingestion_time", "event_datetime"),
)
FACT_TABLE = TableSpec(
    "fact_earthquake",
    key="event_id",
    partition_column="event_date",
    columns=tuple(FACT_COLUMNS),
    newest_of=("ingestion_time", "event_datetime"),
)
SUMMARY_TABLE = TableSpec("earthquake_quality_summary", columns=tuple(SUMMARY_COLUMNS))
CHECK_RESULTS_TABLE = TableSpec("check_results", columns=("table_name", "check_name", "failures", "passed"))

HISTORY_TABLE = TableSpec(
    "quality_history",
    key="run_time",
    partition_column="_run_month",
    partition_of=lambda: event_month(F.col("run_time")),
)
QUARANTINE_TABLE = TableSpec(
    "quarantine",
    key="_reject",
    partition_column="_poll_month",
    partition_of=lambda: event_month(F.col("polled_at")),
    columns=("poll_id", "network", "polled_at", "pos", "bad_keys", "text"),
    hidden_columns=("_reject",),
)
ALERTS_TABLE = TableSpec(
    "strong_quake_alerts",
    key="_quake",
    partition_column=HIDDEN_PARTITION,
    partition_of=lambda: event_month(F.col("event_datetime")),
    columns=("network", "event_datetime", "event_id", "magnitude", "wilayah", "alerted_at"),
    hidden_columns=("_quake",),
)
CATALOGUE_TABLE = TableSpec("quake_catalogue")
VERSIONS_TABLE = TableSpec("quake_versions")
VIOLATIONS_TABLE = TableSpec("check_violations", columns=("check_name", "event_id"))
QUERY_RESULTS_TABLE = TableSpec("query_check_results", columns=("check_name", "failures", "passed"))


def same_columns(a: T.StructType, b: T.StructType) -> bool:
    """Same column names and types, in any order."""
    return {f.name: f.dataType for f in a.fields} == {f.name: f.dataType for f in b.fields}


class Warehouse:
    """Tables under one root folder, which should be shared storage that
    every executor reaches (the cluster's checkpoint folder, for example).

    A DataFrame returned by ``read``, ``replace`` or ``merge`` lists the
    table's files at that moment; once the table is written again, read it
    anew rather than reusing the old DataFrame.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Listing a partitioned folder is a Spark job of its own; the last
        # listing and state of each table are kept until this warehouse writes
        # the table again.  Call ``refresh`` after another writer changed a table.
        self._listed: dict[str, DataFrame] = {}
        self._states: dict[str, dict | None] = {}

    def refresh(self, spec: TableSpec | None = None) -> None:
        """Forgets kept listings and states (of one table, or of all)."""
        for kept in (self._listed, self._states):
            if spec is None:
                kept.clear()
            else:
                kept.pop(spec.name, None)

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def _scratch(self, spec: TableSpec) -> str:
        return f"{self.root}/_scratch/{spec.name}/{uuid.uuid4().hex}"

    def _log(self, spec: TableSpec) -> TableLog:
        return TableLog(self.spark, f"{self.root}/_tables/{spec.name}")

    def _state(self, spec: TableSpec) -> dict | None:
        """What is noted about a table: its schema, the newest times of its
        partitions and the publish under way.  Finishes a publish that broke
        off; ``None`` for a table that was never written whole."""
        if spec.name not in self._states:
            state = self._log(spec).last()
            if state is None:
                state = self._found(spec)
            elif state["publishing"] is not None:
                state = self._recovered(spec, state)
            self._states[spec.name] = state
        return self._states[spec.name]

    def _found(self, spec: TableSpec) -> dict | None:
        """The state of a table whose files lie there without a note."""
        try:
            files = self.spark.read.parquet(self.path(spec))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        return self._noted(spec, files.schema, self._newest_times(spec, files))

    def _noted(self, spec: TableSpec, schema: T.StructType, newest: dict, publishing: dict | None = None) -> dict:
        state = {"schema": schema.jsonValue(), "newest": newest, "publishing": publishing}
        self._log(spec).put(state)
        return state

    def _recovered(self, spec: TableSpec, state: dict) -> dict | None:
        publishing = state["publishing"]
        if publishing["copy"] is None:
            return None  # The very first write broke off: nothing was stored before.
        schema = T.StructType.fromJson(state["schema"])
        copy = self.spark.read.schema(schema).parquet(publishing["copy"])
        return self._publish(spec, copy, publishing["copy"], state["newest"], publishing["whole"])

    def read(self, spec: TableSpec) -> DataFrame | None:
        """The table with its own columns in their stored order, or ``None``
        when it has never been written."""
        df = self._read_files(spec)
        return None if df is None else self._logical(spec, df)

    def _logical(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        cols = [
            c
            for c in df.columns
            if not (spec.hidden_partition and c == spec.partition_column) and c not in spec.hidden_columns
        ]
        if spec.columns:
            known = [c for c in spec.columns if c in cols]
            cols = known + [c for c in cols if c not in known]
        return df.select(*cols)

    def _with_partition(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        if spec.hidden_partition:
            return df.withColumn(spec.partition_column, spec.partition_of())
        return df

    def _newest_times(self, spec: TableSpec, rows: DataFrame) -> dict[str, dict[str, int | None]]:
        """For every partition among ``rows``, the newest value of each column of
        ``newest_of`` in microseconds.  Reads only these columns."""
        columns = [c for c in spec.newest_of if c in rows.columns and isinstance(rows.schema[c].dataType, T.TimestampType)]
        if not columns:
            return {}
        partition = F.col(spec.partition_column).cast("string") if spec.partition_column else F.lit(None).cast("string")
        newest = rows.groupBy(partition.alias("_part")).agg(*[F.unix_micros(F.max(c)).alias(c) for c in columns])
        return {r["_part"] or _NO_VALUE: {c: r[c] for c in columns} for r in newest.collect()}

    def newest(self, spec: TableSpec, column: str) -> Column | None:
        """The newest value of a timestamp column, ``None`` for a missing or
        empty table.  Columns of ``newest_of`` are looked up, others scanned."""
        if self._state(spec) is None:
            return None
        if column not in spec.newest_of:
            return high_water_mark(self.read(spec), column)
        micros = self._newest_micros(spec, column)
        return None if micros is None else F.timestamp_micros(F.lit(micros))

    def _newest_micros(self, spec: TableSpec, column: str) -> int | None:
        kept = [times[column] for times in self._state(spec)["newest"].values()]
        return max((value for value in kept if value is not None), default=None)

    def newer_rows(self, source: TableSpec, target: TableSpec, column: str) -> DataFrame:
        """Rows of ``source`` strictly after the newest ``column`` of ``target``;
        all of them while the target is missing or empty.  Opens no file of the
        target, and of the source only partitions that hold such rows."""
        files, mark = self._read_files(source), self.newest(target, column)
        if files is None:
            raise ValueError(f"{source.name} has never been written")
        if mark is None:
            return self._logical(source, files)
        if column in source.newest_of and column in target.newest_of:
            limit, parts = self._newest_micros(target, column), self._state(source)["newest"].items()
            newer = [part for part, times in parts if times[column] is not None and times[column] > limit]
            files = files.where(self._in_partitions(source, files, newer))
        return self._logical(source, files.where(F.col(column) > mark))

    def _in_partitions(self, spec: TableSpec, files: DataFrame, values: list[str]) -> Column:
        partition, of_type = F.col(spec.partition_column), files.schema[spec.partition_column].dataType
        known = partition.isin([F.lit(v).cast(of_type) for v in values if v != _NO_VALUE])
        return known | partition.isNull() if _NO_VALUE in values else known

    def _write(self, spec: TableSpec, df: DataFrame, path: str, dynamic: bool, spread: bool = True) -> None:
        """Writes ``df`` to ``path``, partitioned by the table's partition column.

        With ``spread`` the rows are first range-partitioned on (partition,
        key): each task then holds a few adjacent dates, so a full rewrite
        produces few files and a hot date is split over several tasks
        instead of landing in one.  Merges publish a scratch copy that is
        only rebalanced by partition, so the number of files follows the
        volume and not the number of tasks.
        """
        writer_df = df
        if spec.partition_column is not None and spread:
            order = [spec.partition_column] + ([spec.key] if spec.key else [])
            writer_df = df.repartitionByRange(*order)
        elif spec.partition_column is not None:
            writer_df = df.hint("rebalance", F.col(spec.partition_column))
        writer = writer_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic" if dynamic else "static"
        )
        if spec.partition_column is not None:
            writer = writer.partitionBy(spec.partition_column)
        writer.parquet(path)

    def _publish(self, spec: TableSpec, copy: DataFrame, scratch: str, newest: dict, whole: bool) -> dict:
        """Replaces the table, or the partitions found in ``copy``, by the scratch
        copy.  Can be repeated until it succeeds."""
        self.refresh(spec)
        self._noted(spec, copy.schema, newest, {"copy": scratch, "whole": whole})
        self._write(spec, copy, self.path(spec), dynamic=not whole, spread=whole)
        state = self._noted(spec, copy.schema, newest)
        self._discard(scratch)
        self._states[spec.name] = state
        return state

    def _discard(self, path: str) -> None:
        """Deletes a scratch folder this warehouse wrote, once the table it fed
        has been published."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)

    def _stage(self, spec: TableSpec, df: DataFrame) -> tuple[DataFrame, str]:
        """Materialises ``df`` in a fresh scratch folder (no partitioning, so
        the copy is one file per task) and returns the copy and its folder."""
        path = self._scratch(spec)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Replaces the whole table with ``df`` and returns the stored table.
        An existing table is overwritten only after ``df`` has been computed
        in scratch space, so a failing computation leaves it as it was."""
        rows = self._with_partition(spec, df)
        if self._state(spec) is None:
            self._noted(spec, rows.schema, {}, {"copy": None, "whole": True})
            self._write(spec, rows, self.path(spec), dynamic=False)
            files = self.spark.read.schema(rows.schema).parquet(self.path(spec))
            self._states[spec.name] = self._noted(spec, rows.schema, self._newest_times(spec, files))
            self._listed[spec.name] = files
        else:
            copy, scratch = self._stage(spec, rows)
            self._publish(spec, copy, scratch, self._newest_times(spec, copy), whole=True)
        return self.read(spec)

    def _read_files(self, spec: TableSpec) -> DataFrame | None:
        """The stored files as written: every column, the partition column last."""
        state = self._state(spec)
        if state is not None and spec.name not in self._listed:
            schema = T.StructType.fromJson(state["schema"])
            self._listed[spec.name] = self.spark.read.schema(schema).parquet(self.path(spec))
        return None if state is None else self._listed[spec.name]

    def merge(self, spec: TableSpec, delta: DataFrame, order: str | None = None) -> DataFrame:
        """Replaces rows by key with ``delta`` (one row per key), rewriting
        only the partitions the delta touches, and returns the stored table.

        Without ``order`` a delta row always replaces the stored row.  With
        ``order`` (a column stored with the table) the row with the larger
        value wins, so applying deltas out of order, or twice, gives the same
        table.  A first write, or a delta whose schema differs from the
        table's, writes the whole table."""
        if spec.key is None or spec.partition_column is None:
            raise ValueError(f"{spec.name} has no key or partition column to merge on")
        # The delta is computed once, into a copy that the merge then reads.  Kept on the
        # executors it would have a part, and later a file, for every shuffle partition.
        copy, delta_copy = self._stage(spec, self._with_partition(spec, delta))
        try:
            return self._merge(spec, copy, order)
        finally:
            self._discard(delta_copy)

    def _merge(self, spec: TableSpec, staged: DataFrame, order: str | None) -> DataFrame:
        """Merges a delta that is already written, with its partition column."""
        delta = staged.drop(spec.partition_column) if spec.hidden_partition else staged
        stored = self._read_files(spec)
        if stored is None:
            return self.replace(spec, delta)
        columns = stored.drop(spec.partition_column) if spec.hidden_partition else stored
        if not same_columns(columns.schema, delta.schema):
            target = conform(columns, delta.schema)
            if order is None:
                merged = target.join(delta.select(spec.key), spec.key, "left_anti").unionByName(delta)
            else:
                merged = latest_per_key(target.unionByName(delta), spec.key, [order])
            return self.replace(spec, merged)

        found = staged.agg(F.collect_set(F.coalesce(F.col(spec.partition_column).cast("string"), F.lit(_NO_VALUE)))).first()
        touched = found[0]
        if not touched:
            return self.read(spec)
        stored_target = stored.where(self._in_partitions(spec, stored, touched))
        delta_cols = staged.select(*stored_target.columns)
        if order is None:
            kept = stored_target.join(delta_cols.select(spec.key), spec.key, "left_anti")
            merged = kept.unionByName(delta_cols)
        else:
            merged = latest_per_key(stored_target.unionByName(delta_cols), spec.key, [order])
        merged_copy, scratch = self._stage(spec, merged)
        newest = {**self._state(spec)["newest"], **self._newest_times(spec, merged_copy)}
        self._publish(spec, merged_copy, scratch, newest, whole=False)
        return self.read(spec)
