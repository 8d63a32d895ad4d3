"""Versioned Parquet tables in a shared folder.

Each table is a folder of numbered versions (``v00000001``, ...). A write
goes to a new version folder; Spark's job commit writes ``_SUCCESS`` only
after every file is in place, so a version becomes visible all at once, and a
stopped write leaves a folder without the marker that readers ignore. The
current table is the highest version with the marker, so a rerun replaces
the table (never appends to it) and readers never see a half-written one.

Folder listing goes through the Hadoop FileSystem of the session, so the same
code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

VERSION = re.compile(r"^v(\d{8})$")
MARKER = "_SUCCESS"


class TableMissing(FileNotFoundError):
    """No committed version of a stored table exists."""


class TableStore:
    """Stored tables under ``root``: ``write`` a new version, ``read`` the latest."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        out = []
        for status in self._fs.listStatus(folder):
            m = VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                committed = self._fs.exists(self._Path(status.getPath(), MARKER))
                out.append((int(m.group(1)), committed))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        committed = [v for v, ok in self._versions(name) if ok]
        if not committed:
            return None
        return f"{self.root}/{name}/v{committed[-1]:08d}"

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version of ``name`` and return its path."""
        path = self.new_version_path(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def new_version_path(self, name: str) -> str:
        """Folder for the next version of ``name``; call :meth:`commit` once it is complete."""
        versions = self._versions(name)
        number = (versions[-1][0] + 1) if versions else 1
        return f"{self.root}/{name}/v{number:08d}"

    def commit(self, version_path: str) -> None:
        """Mark a version folder written outside :meth:`write` (a saved model) as complete."""
        self._fs.create(self._Path(version_path, MARKER), True).close()

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise TableMissing(f"stored table {name!r} not found under {self.root}; run the stage that writes it first")
        return self.spark.read.parquet(path)

    def mark(self, name: str) -> None:
        """Create an empty marker file ``name`` (for example, a finished stage)."""
        self._fs.create(self._Path(f"{self.root}/{name}"), True).close()

    def marked(self, name: str) -> bool:
        return bool(self._fs.exists(self._Path(f"{self.root}/{name}")))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"
