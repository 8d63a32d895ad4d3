"""Stream sources and an idempotent change-log sink.

Sources: a table folder (or one file inside a folder) read as a file stream
with a declared schema; ``max_files_per_trigger`` sets the micro-batch size.

Sink: stateful aggregations in update mode emit, per micro-batch, the new
value of every key that changed. :class:`ChangeLog` writes each micro-batch
to its own ``batch=<id>`` folder with overwrite, so a batch replayed after a
restart replaces its earlier attempt instead of doubling it. The current
table is, per key, the row of the latest batch: an aggregate that combines
map-side, so it stays cheap however many batches have been written.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``path`` (a folder of Parquet files, or one file) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to consume everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class ChangeLog:
    """Per-batch folders of changed rows under ``root``; ``current()`` is the latest row per key."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def all_batches(self) -> DataFrame:
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema).withColumn("batch", F.lit(0).cast("long"))
        with_batch = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        return self.spark.read.schema(with_batch).parquet(self.root)

    def current(self) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name not in self.keys and f.name != "batch"]
        latest = F.max_by(F.struct(*values), F.col("batch"))
        return self.all_batches().groupBy(*self.keys).agg(latest.alias("_v")).select(
            *self.keys, *[F.col(f"_v.{v}").alias(v) for v in values]
        )
