"""Intermediate tables of one run, in the shared working folder.

An operator that reads a result more than once, or iterates, writes it here and reads it
back. The written table cuts the lineage, so a lost executor costs a re-read and not a
recomputation from the start.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lapselens.session import workspace


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows, sent as Arrow data: Python rows would start workers of their own on every executor."""
    names = [part.split()[0] for part in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(names)
    return spark.createDataFrame(pa.table({n: pa.array(list(c)) for n, c in zip(names, columns)}), schema)


class Scratch:
    """Parquet tables under a folder that belongs to one run of one operator."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{workspace(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read from the written table."""
        df.write.parquet(f"{self.root}/{name}")
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote and nothing reads any more."""
        self._written.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
