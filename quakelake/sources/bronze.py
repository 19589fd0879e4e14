"""Bronze snapshots: one JSON envelope per feed and UTC day.

A snapshot table has the columns ``snapshot_path`` (path relative to the
bronze root), ``ingestion_date`` (the partition date) and ``content`` (the
envelope text).  ``read_bronze`` turns a bronze folder into that shape and
``write_snapshots`` writes one, so landed tables and folders share one code
path.  Envelopes are parsed with a fixed schema in FAILFAST mode: content
that is not JSON fails the job.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakelake import schemas
from quakelake.functions.parsing import fail_when_null, instant_or_null
from quakelake.functions.timeparts import utc_iso_text
from quakelake.operators.ranking import sequence_number
from quakelake.sources.feed import with_records

_RECORD_COUNT_ONLY = T.StructType([T.StructField("record_count", T.LongType())])


def _as_date(value: date | str | None) -> date | None:
    if value is None or isinstance(value, date):
        return value
    return date.fromisoformat(value)


def in_date_range(
    df: DataFrame,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    column: str = "ingestion_date",
) -> DataFrame:
    """Rows whose ``column`` lies within the inclusive bounds; a missing
    bound is open.  On a partitioned folder the predicate prunes partitions;
    on Parquet it is pushed into the scan."""
    lo, hi = _as_date(date_from), _as_date(date_to)
    if lo is not None:
        df = df.where(F.col(column) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(column) <= F.lit(hi))
    return df


def declared_record_count(snapshots: DataFrame) -> DataFrame:
    """``snapshot_path, ingestion_date, record_count`` as declared by each
    envelope (not a recount); only that field is materialised."""
    parsed = F.from_json("content", _RECORD_COUNT_ONLY, {"mode": "FAILFAST"})
    return snapshots.select(
        "snapshot_path",
        "ingestion_date",
        fail_when_null(parsed, "snapshot is not a JSON envelope", F.col("snapshot_path"))["record_count"].alias(
            "record_count"
        ),
    )


def parse_envelopes(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot with its envelope parsed: ``snapshot_path,
    ingestion_date, ingestion_time`` (an instant), ``source_url, record_count``
    (as declared) and ``records``."""
    parsed = F.from_json("content", schemas.ENVELOPE, {"mode": "FAILFAST"})
    env = snapshots.select(
        "snapshot_path",
        "ingestion_date",
        fail_when_null(parsed, "snapshot is not a JSON envelope", F.col("snapshot_path")).alias("envelope"),
    )
    ingestion_time = fail_when_null(
        instant_or_null("envelope.ingestion_time"),
        "unreadable envelope ingestion_time",
        F.col("envelope.ingestion_time"),
    )
    return env.select(
        "snapshot_path",
        "ingestion_date",
        ingestion_time.alias("ingestion_time"),
        "envelope.source_url",
        "envelope.record_count",
        F.coalesce(F.col("envelope.records"), F.array().cast(schemas.RECORDS)).alias("records"),
    )


def snapshot_records(snapshots: DataFrame) -> DataFrame:
    """One row per element of each envelope's ``records``: ``snapshot_path,
    ingestion_date, pos, ingestion_time, record``.  ``snapshots`` holds envelope
    texts or is a copy made by ``compact_snapshots``; a record repeated in one
    envelope gives two rows and an envelope without records gives none."""
    parsed = parse_envelopes(snapshots) if "content" in snapshots.columns else snapshots
    return parsed.select(
        "snapshot_path", "ingestion_date", F.posexplode("records").alias("pos", "record"), "ingestion_time"
    ).select("snapshot_path", "ingestion_date", "pos", "ingestion_time", "record")


def compact_snapshots(snapshots: DataFrame, path: str) -> DataFrame:
    """Writes parsed snapshots as Parquet by date and returns the copy, which
    replays like the snapshots themselves.  The rows of a date share few files
    of even size; writing a date again replaces it."""
    parsed = parse_envelopes(snapshots)
    writer = parsed.hint("rebalance", F.col("ingestion_date")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("ingestion_date").parquet(path)
    return snapshots.sparkSession.read.schema(parsed.schema).parquet(path).select(*parsed.columns)


def snapshot_inventory(snapshots: DataFrame) -> DataFrame:
    """Every snapshot with its declared record count and ``path_rank``, its
    1-based rank in ascending binary order of ``snapshot_path``."""
    counted = declared_record_count(snapshots)
    return sequence_number(counted, ["snapshot_path"], "path_rank").select(
        "snapshot_path", "ingestion_date", "record_count", "path_rank"
    )


def replay_plan(
    snapshots: DataFrame,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
) -> DataFrame:
    """Dry run of a replay: the snapshots in range with ``load_order``, their
    1-based position by ``ingestion_date`` then ``snapshot_path``.  Nothing
    is written."""
    chosen = declared_record_count(in_date_range(snapshots, date_from, date_to))
    return sequence_number(chosen, ["ingestion_date", "snapshot_path"], "load_order").select(
        "load_order", "ingestion_date", "snapshot_path", "record_count"
    )


def snapshot_folder(network: str = "network", day: str = "ingestion_date", poll: str | None = None) -> F.Column:
    """Relative path of the folder that holds the snapshot of a feed and day, or
    with ``poll`` the name of one poll's snapshot where all are kept.  The file inside
    a folder is named by Spark's writer and changes with each write; the folder does not."""
    parts = [F.lit("network="), F.col(network), F.lit("/ingestion_date="), F.col(day).cast("string")]
    if poll is not None:
        parts += [F.lit("/poll_id="), F.col(poll).cast("string")]
    return F.concat(*parts)


def daily_snapshots(polls: DataFrame, keep_all: bool = False) -> DataFrame:
    """The envelopes a bronze write produces from landed polls (see
    ``snapshots_of``); only polls answered with HTTP 200 count."""
    ok = polls.where(F.col("http_status") == F.lit(200)).select(
        "poll_id", "network", "polled_at", "source_url", "body"
    )
    return snapshots_of(with_records(ok), keep_all)


def snapshots_of(parsed: DataFrame, keep_all: bool = False) -> DataFrame:
    """The envelopes a bronze write produces from successful polls whose
    bodies are already parsed (``feed.with_records``).

    By default one per network and UTC day: the poll with the latest
    ``polled_at`` (ties to the larger ``poll_id``).  The choice is a grouped
    ``max_by``, so each map task keeps one candidate per feed and day before
    the shuffle.  With ``keep_all`` every poll is kept, each counted once.
    Columns: ``network, ingestion_date, poll_id, ingestion_time, source_url,
    record_count, records, snapshot_path``.
    """
    if keep_all:
        chosen = parsed.dropDuplicates(["poll_id"])
        path = snapshot_folder(poll="poll_id")
    else:
        last = F.max_by(
            F.struct("poll_id", "polled_at", "source_url", "records"),
            F.struct("polled_at", "poll_id"),
        )
        chosen = parsed.groupBy("network", "ingestion_date").agg(last.alias("p")).select(
            "network", "ingestion_date", "p.*"
        )
        path = snapshot_folder()
    return chosen.select(
        "network",
        "ingestion_date",
        "poll_id",
        F.col("polled_at").alias("ingestion_time"),
        "source_url",
        F.size("records").cast("bigint").alias("record_count"),
        "records",
        path.alias("snapshot_path"),
    )


def _newer_than_stored(snapshots: DataFrame, root: str) -> DataFrame:
    """Snapshots whose feed and day have none under ``root`` yet, or only an
    earlier poll.  Of the stored ones only those of the same feeds and days are read."""
    spark, parts = snapshots.sparkSession, ["network", "ingestion_date"]
    if partition_names(spark, root) != parts:
        return snapshots
    [written] = snapshots.agg(*[F.collect_set(c).alias(c) for c in parts]).collect()
    same = [F.col(c).isin(written[c]) for c in parts]
    polled = instant_or_null(F.get_json_object("value", "$.ingestion_time"))
    stored = _bronze_files(spark, root, parts).where(same[0] & same[1]).select(*parts, polled.alias("_stored_time"))
    later = F.col("_stored_time").isNull() | (F.col("ingestion_time") > F.col("_stored_time"))
    return snapshots.join(stored, parts, "left").where(later).select(*snapshots.columns)


def write_snapshots(snapshots: DataFrame, root: str, keep_all: bool = False) -> None:
    """Writes envelopes from ``daily_snapshots`` under ``root``, partitioned by
    network and date, or by date with ``keep_all`` (see ``_keep``).

    Dynamic partition overwrite replaces only the partitions written, so
    other days survive.  A stored daily snapshot gives way only to a later
    poll: polls that land late and polls written before change nothing.  Each partition holds one envelope
    in one file; its name follows Spark's writer, and ``read_bronze`` reads
    a partition whatever its file is called.
    """
    text = F.to_json(
        F.struct(
            utc_iso_text(F.col("ingestion_time")).alias("ingestion_time"),
            F.col("source_url"),
            F.col("record_count"),
            F.col("records"),
        ),
        {"ignoreNullFields": "false"},
    )
    if keep_all:
        _keep(snapshots.select("snapshot_path", "ingestion_date", text.alias("content")), root)
    else:
        _write_files(_newer_than_stored(snapshots, root).select("network", "ingestion_date", text.alias("value")), root)


def _keep(envelopes: DataFrame, root: str) -> None:
    """Adds the envelopes whose ``snapshot_path`` is not yet stored for their date.

    The envelopes of a date share few Parquet files, where each is a row named by its
    poll: a file for each poll would cost far more time than its content.  Nothing
    stored is written again."""
    spark = envelopes.sparkSession
    parts = partition_names(spark, root)
    if parts and not _keeps_polls(spark, root, parts):
        raise ValueError(f"{root} holds snapshots in files of their own; keep all polls in another folder")
    if parts:
        dates = [r[0] for r in envelopes.select("ingestion_date").distinct().collect()]
        stored = _kept_polls(spark, root).where(F.col("ingestion_date").isin(dates))
        envelopes = envelopes.join(stored.select("snapshot_path"), "snapshot_path", "left_anti")
    envelopes.hint("rebalance", F.col("ingestion_date")).write.mode("append").partitionBy("ingestion_date").parquet(root)


def _kept_polls(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("snapshot_path string, content string, ingestion_date date").parquet(root)


def _keeps_polls(spark: SparkSession, root: str, parts: list[str]) -> bool:
    """Whether ``root`` was written with ``keep_all``: by date, in Parquet files."""
    if parts != ["ingestion_date"]:
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/ingestion_date=*/*.parquet")
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def _write_files(envelopes: DataFrame, root: str, tasks: int | None = None) -> None:
    """Writes each ``value`` as the one file of its partition; the other columns name it.
    Many small files take long to create, whatever their size: ``tasks`` says how many tasks share them."""
    parts = [c for c in envelopes.columns if c != "value"]
    (
        envelopes.repartition(*([tasks] if tasks else []), *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .text(root)
    )


_PARTITION_TYPES = {"ingestion_date": T.DateType(), "poll_id": T.LongType()}


def partition_names(spark: SparkSession, root: str) -> list[str]:
    """The columns that the folders below ``root`` are named for, outermost
    first; none where there is no such folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files, names = path.getFileSystem(spark._jsc.hadoopConfiguration()), []
    while files.exists(path):
        below = [s.getPath() for s in files.listStatus(path) if s.isDirectory()]
        below = [p for p in below if "=" in p.getName() and not p.getName().startswith((".", "_"))]
        if not below:
            break
        path = below[0]
        names.append(path.getName().split("=")[0])
    return names


def _bronze_files(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    types = [T.StructField(c, _PARTITION_TYPES.get(c, T.StringType())) for c in parts]
    schema = T.StructType([T.StructField("value", T.StringType()), *types])
    return spark.read.schema(schema).text(root, wholetext=True)


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Reads a folder of snapshots as a snapshot table: one written by
    ``write_snapshots``, or any other whose folders end in a date, such as
    ``ingestion_date=2026-03-01/earthquakes.json``.  Each file is one envelope
    (pretty-printed or on one line); ``snapshot_path`` is the relative path of its
    folder, the same text the raw table records as ``source_file``.  Where every poll
    was kept, it is the name each envelope was stored under.  A folder
    without snapshots, or none at all, gives no rows."""
    parts = partition_names(spark, root)
    if "ingestion_date" not in parts:
        return spark.createDataFrame([], "snapshot_path string, ingestion_date date, content string")
    if _keeps_polls(spark, root, parts):
        return _kept_polls(spark, root).select("snapshot_path", "ingestion_date", "content")
    named = [F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in parts]
    files = _bronze_files(spark, root, parts)
    return files.select(F.concat_ws("/", *named).alias("snapshot_path"), "ingestion_date", F.col("value").alias("content"))


def _snapshots_of_feeds(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """The snapshots in ``folders`` (feed name to folder): network, ingestion_date, content.

    Folders with the same levels are read together, so that the time to list and plan
    them doesn't add up over many feeds."""
    found = spark.createDataFrame([], "network string, ingestion_date date, content string")
    alike: dict[int, list[tuple[str, str, str]]] = {}
    for feed, folder in folders.items():
        parts = partition_names(spark, folder)
        if "ingestion_date" not in parts:
            continue
        if _keeps_polls(spark, folder, parts):
            kept = _kept_polls(spark, folder).select(F.lit(feed).alias("network"), "ingestion_date", "content")
            found = found.unionByName(kept)
            continue
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        address = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()
        alike.setdefault(len(parts), []).append((feed, folder, address))
    for levels, group in alike.items():
        files = spark.read.schema("value string").text(sorted({g[1] for g in group}), wholetext=True, recursiveFileLookup=True)
        # Local addresses are written with one slash or with three.
        place = F.regexp_replace("_metadata.file_path", "^([^:/]+):/+", "$1:/")
        day = F.regexp_extract(place, ".*/ingestion_date=([^/]+)/", 1).cast("date")
        placed = files.select(F.regexp_replace(place, f"(/[^/]+){{{levels + 1}}}$", "").alias("folder"), day.alias("ingestion_date"), F.col("value").alias("content"))
        feeds = spark.createDataFrame([(g[0], g[2]) for g in group], "network string, address string")
        feeds = feeds.select("network", F.regexp_replace("address", "^([^:/]+):/+", "$1:/").alias("folder"))
        found = found.unionByName(placed.join(F.broadcast(feeds), "folder").select("network", "ingestion_date", "content"))
    return found


def import_history(spark: SparkSession, folders: Mapping[str, str], root: str) -> DataFrame:
    """Adds the snapshots of existing folders to the bronze history under
    ``root`` and returns the whole history.

    ``folders`` gives each folder the name of the feed it is filed under, as the
    folders don't say which feed they hold.  Where several feeds have a snapshot of
    one date, a replay applies them in the order of these names.  The envelopes are
    copied as they are and the folders stay as they were.  A day that the history
    has already for that feed is replaced only by a later poll, so importing twice
    adds nothing twice.
    """
    if folders:
        polled = instant_or_null(F.get_json_object("content", "$.ingestion_time"))
        timed = _snapshots_of_feeds(spark, folders).withColumn("ingestion_time", fail_when_null(polled, "snapshot without a readable ingestion_time"))
        newer = _newer_than_stored(timed, root).select("network", "ingestion_date", F.col("content").alias("value"))
        _write_files(newer, root, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_bronze(spark, root)
