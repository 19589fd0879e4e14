"""Session settings and the shared folder the jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Shows and reads zone-less timestamps in UTC.  The jobs compute dates
    and hours without the session zone, but results print in it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor reaches, and the
    jobs keep their tables and scratch copies under it.  A local session that
    leaves it unset gets a fresh folder; on a cluster that is an error.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_SETTING} to storage that every executor reaches")
        root = tempfile.mkdtemp(prefix="quakelake-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/quakelake/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a folder of its own and read back: computed once, however
    often it is used, and safe from lost executors."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
