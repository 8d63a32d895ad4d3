"""Runnable streaming jobs over a folder of tables.

Each job reads its input table as a file stream, runs until everything
available is consumed (``availableNow``), and returns the maintained result.
A job keeps its sink and checkpoint in one folder per input table and purpose, in
the shared working folder: called again, it goes on where it stopped and reads only
files that came since.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from lapselens.plans.jobs import DEFAULT, job_store, raw_txn_lines, table_path
from lapselens.session import workspace
from lapselens.sources.transactions import TXN_LINES_SCHEMA
from lapselens.streaming import log_state
from lapselens.streaming.feed_ingest import FEED_SCHEMA, FeedIngest
from lapselens.streaming.io import run_to_end, stream_table


def run_folder(spark: SparkSession, purpose: str, table: str) -> str:
    """The folder of one stream. Delivered files never change, so the first one stands for the table.

    If it has another size or time, the table was replaced and the stream starts anew.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    first = min(((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files if not f.getPath().getName().startswith(("_", "."))), default=())
    signature = hashlib.sha1("|".join(map(str, (table, *first))).encode()).hexdigest()[:16]
    return f"{workspace(spark)}/lapselens/streams/{purpose}-{signature}"


def _log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, table_path(tables_dir, "txn_lines"), TXN_LINES_SCHEMA)


def stream_dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "dedupe", table_path(tables_dir, "txn_lines"))
    run_to_end(log_state.start_dedupe(_log_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return log_state.read_dedupe(spark, f"{root}/out")


def stream_basket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "basket-totals", table_path(tables_dir, "txn_lines"))
    run_to_end(log_state.start_basket_totals(_log_stream(spark, tables_dir), f"{root}/totals", f"{root}/checkpoint"))
    return log_state.basket_totals_log(spark, f"{root}/totals").current()


def stream_customer_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "customer-state", table_path(tables_dir, "txn_lines"))
    run_to_end(log_state.start_customer_receipts(_log_stream(spark, tables_dir), f"{root}/receipts", f"{root}/checkpoint"))
    return log_state.customer_state(log_state.receipts_log(spark, f"{root}/receipts").current())


def stream_churn_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "churn-flags", table_path(tables_dir, "txn_lines"))
    run_to_end(log_state.start_last_purchase(_log_stream(spark, tables_dir), f"{root}/last", f"{root}/checkpoint"))
    return log_state.churn_flags(log_state.last_purchase_log(spark, f"{root}/last").current(), DEFAULT.churn_days)


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    ingest = FeedIngest(spark, run_folder(spark, "feed-ingest", table_path(tables_dir, "feed_rows")))
    run_to_end(ingest.start(stream_table(spark, table_path(tables_dir, "feed_rows"), FEED_SCHEMA)))
    store = job_store(spark, tables_dir, "stream-ingest")
    store.write("txn_lines", ingest.merged_log(raw_txn_lines(spark, tables_dir)))
    return store.read("txn_lines")
