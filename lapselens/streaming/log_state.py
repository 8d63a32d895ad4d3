"""Continuously maintained views of the line-item log read as a stream.

All four are exact however late a line arrives: none uses a watermark, so
no row is ever dropped for lateness, and their state lives in the state
store keyed by the grouping key (spread over the shuffle partitions, with
RocksDB as the provider at scale). Checkpoints make a restart resume from the
last committed micro-batch without losing or repeating rows.

- ``dedupe``: each ``line_id`` passes once (state: the seen line ids); the
  output is an append-only file sink, exactly once.
- ``basket totals``: exact sum per (customer, time, receipt).
- ``customer receipts``: per (customer, receipt): first and last time, lines
  and spend; the per-customer state (first and last purchase, receipts,
  lines, spend) is a cheap aggregate of it, so exact distinct receipt counts
  need no per-customer set in state.
- ``last purchase``: per customer; churn flags compare it with the latest
  sale seen in the whole stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lapselens.config import Roles
from lapselens.functions.time import ntz_literal, whole_days
from lapselens.sources.transactions import key_filter
from lapselens.streaming.io import ChangeLog


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_dedupe(stream: DataFrame, out_dir: str, checkpoint: str, key: str = "line_id", available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Pass each ``key`` on once into a Parquet file sink."""
    writer = (
        stream.dropDuplicates([key])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start(out_dir)


def read_dedupe(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)


BASKET_SCHEMA = T.StructType(
    [
        T.StructField("customer_no", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("basket_id", T.LongType()),
        T.StructField("basket", T.DecimalType(28, 2)),
    ]
)


def _start_changelog(aggregated: DataFrame, log: ChangeLog, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.write_batch)
    )
    return _trigger(writer, available_now, processing_time).start()


def basket_totals_log(spark: SparkSession, out_dir: str, roles: Roles = Roles()) -> ChangeLog:
    return ChangeLog(spark, out_dir, [roles.customer, roles.ts, roles.basket], BASKET_SCHEMA)


def start_basket_totals(stream: DataFrame, out_dir: str, checkpoint: str, roles: Roles = Roles(), available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep exact receipt totals; late lines update their receipt."""
    totals = (
        stream.where(key_filter(roles))
        .groupBy(roles.customer, roles.ts, roles.basket)
        .agg(F.sum(roles.amount).alias("_s"))
        .select(roles.customer, roles.ts, roles.basket, F.coalesce(F.col("_s"), F.lit(0)).cast("decimal(28,2)").alias("basket"))
    )
    log = basket_totals_log(stream.sparkSession, out_dir, roles)
    return _start_changelog(totals, log, checkpoint, available_now, processing_time)


RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("customer_no", T.LongType()),
        T.StructField("basket_id", T.LongType()),
        T.StructField("first_ts", T.TimestampNTZType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
        T.StructField("spend", T.DecimalType(28, 2)),
    ]
)


def receipts_log(spark: SparkSession, out_dir: str, roles: Roles = Roles()) -> ChangeLog:
    return ChangeLog(spark, out_dir, [roles.customer, roles.basket], RECEIPT_SCHEMA)


def start_customer_receipts(stream: DataFrame, out_dir: str, checkpoint: str, roles: Roles = Roles(), available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep per (customer, receipt) times, line count and spend."""
    receipts = (
        stream.where(key_filter(roles))
        .groupBy(roles.customer, roles.basket)
        .agg(
            F.min(roles.ts).alias("first_ts"),
            F.max(roles.ts).alias("last_ts"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(roles.amount).alias("_s"),
        )
        .select(roles.customer, roles.basket, "first_ts", "last_ts", "lines", F.coalesce(F.col("_s"), F.lit(0)).cast("decimal(28,2)").alias("spend"))
    )
    return _start_changelog(receipts, receipts_log(stream.sparkSession, out_dir, roles), checkpoint, available_now, processing_time)


def customer_state(receipts: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Per customer: first and last purchase, receipts, lines, spend."""
    return receipts.groupBy(roles.customer).agg(
        F.min("first_ts").alias("first_purchase"),
        F.max("last_ts").alias("last_purchase"),
        F.count(F.lit(1)).alias("baskets"),
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
    )


LAST_PURCHASE_SCHEMA = T.StructType(
    [T.StructField("customer_no", T.LongType()), T.StructField("last_purchase", T.TimestampNTZType())]
)


def last_purchase_log(spark: SparkSession, out_dir: str, roles: Roles = Roles()) -> ChangeLog:
    return ChangeLog(spark, out_dir, [roles.customer], LAST_PURCHASE_SCHEMA)


def start_last_purchase(stream: DataFrame, out_dir: str, checkpoint: str, roles: Roles = Roles(), available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep each customer's latest sale time."""
    last = stream.where(key_filter(roles)).groupBy(roles.customer).agg(F.max(roles.ts).alias("last_purchase"))
    return _start_changelog(last, last_purchase_log(stream.sparkSession, out_dir, roles), checkpoint, available_now, processing_time)


def churn_flags(last_purchase: DataFrame, churn_days: int = 14, roles: Roles = Roles()) -> DataFrame:
    """Recency of each customer's last purchase against the latest sale seen, and the flag."""
    hi = last_purchase.agg(F.max("last_purchase")).first()[0]
    if hi is None:
        return last_purchase.select(
            roles.customer, "last_purchase", F.lit(None).cast("long").alias("recency_days"), F.lit(None).cast("int").alias("churned")
        )
    recency = whole_days(F.col("last_purchase"), ntz_literal(hi))
    return last_purchase.select(roles.customer, "last_purchase", recency.alias("recency_days")).withColumn(
        "churned", F.when(F.col("recency_days") >= churn_days, F.lit(1)).otherwise(F.lit(0))
    )
