"""Loading the landed tables of one data folder.

A data folder holds one Parquet file (or folder) per table:
``feed_polls``, ``bronze_snapshots``, ``raw_quakes``, ``staged_quakes`` and
``quake_facts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakelake.plans.warehouse import Warehouse
from quakelake.session import run_folder, use_utc


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def workspace(spark: SparkSession, job: str) -> tuple[Warehouse, str]:
    """A fresh warehouse and bronze folder for one run of ``job``."""
    use_utc(spark)
    folder = run_folder(spark, job)
    return Warehouse(spark, f"{folder}/warehouse"), f"{folder}/bronze"
