"""Small JSON records about a stored table, kept beside it on shared storage.

Every record is a new file with the next number; the newest one counts.  A file
is written under a temporary name and then renamed, so a reader never meets half
a record, and a broken write leaves the one before in force.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class TableLog:
    """The records of one table in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, name)

    def _numbers(self) -> list[int]:
        if not self._files.exists(self._folder):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(self._folder)]
        return sorted(int(name[: -len(".json")]) for name in names if name.endswith(".json"))

    def last(self) -> dict | None:
        """The newest record, or ``None`` where there is none."""
        numbers = self._numbers()
        if not numbers:
            return None
        stream = self._files.open(self._path(f"{numbers[-1]:012d}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def put(self, record: dict) -> None:
        """Makes ``record`` the newest one and drops those before it."""
        numbers = self._numbers()
        written = self._path(f"{uuid.uuid4().hex}.tmp")
        stream = self._files.create(written, True)
        try:
            self._jvm.org.apache.commons.io.IOUtils.write(json.dumps(record), stream, "UTF-8")
        finally:
            stream.close()
        number = numbers[-1] + 1 if numbers else 1
        if not self._files.rename(written, self._path(f"{number:012d}.json")):
            raise OSError(f"could not record the state of {self._folder}")
        for old in numbers:
            self._files.delete(self._path(f"{old:012d}.json"), False)
