"""Streaming ingest of delivered feed rows into the line-item log.

Each micro-batch of feed rows is validated once: accepted rows are appended
to the accepted change log and rejected rows (with their reason) to the
quarantine, each under a ``batch=<id>`` folder written with overwrite, so a
batch replayed after a restart replaces its own earlier attempt. The log is
the starting table upserted with every accepted row by the latest-arrival
rule; since that rule is a maximum over a total order, the merged log does
not depend on batch boundaries, delivery order or restarts. Files may arrive
at any delay: nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lapselens.operators.dedupe import merge_feed_into_log
from lapselens.sources.feed import split_feed
from lapselens.streaming.io import path_exists

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("line_id", T.StringType()),
        T.StructField("customer_no", T.StringType()),
        T.StructField("basket_id", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("item_net_amount", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("customer_no", T.LongType()),
        T.StructField("basket_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("item_net_amount", T.DecimalType(18, 2)),
    ]
)

QUARANTINE_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("reason", T.StringType())])


class FeedIngest:
    """Folders of one ingest: ``accepted``, ``quarantine`` and the checkpoint."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def accepted_dir(self) -> str:
        return f"{self.root}/accepted"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            accepted, rejected = split_feed(batch)
            accepted.write.mode("overwrite").parquet(f"{self.accepted_dir}/batch={batch_id}")
            rejected.write.mode("overwrite").parquet(f"{self.quarantine_dir}/batch={batch_id}")
        finally:
            batch.unpersist()

    def start(self, feed_stream: DataFrame, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        writer = feed_stream.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self.process_batch)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def _read(self, folder: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())

    def accepted(self) -> DataFrame:
        return self._read(self.accepted_dir, ACCEPTED_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._read(self.quarantine_dir, QUARANTINE_SCHEMA)

    def merged_log(self, base_log: DataFrame) -> DataFrame:
        """The starting log upserted with every accepted row so far."""
        return merge_feed_into_log(base_log, self.accepted())
