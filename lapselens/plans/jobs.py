"""Runnable jobs over a folder of tables.

Each job takes a session and the folder holding the input tables (one
Parquet dataset per table: ``txn_lines``, ``feed_rows``, ``scored_customers``,
``orders``, ``lineitem``, ``events``) and returns a DataFrame. Parameters
follow the project defaults: a one-month horizon and look-back and 14 churn
days on the line-item log; a yearly horizon and 180 churn days on the
order tables, whose customers buy a few times a year.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from lapselens.config import Horizon, Roles, SeriesOptions
from lapselens.operators import approx, baskets, campaign, cohorts, dedupe, features, labels, metrics, series, windows
from lapselens.plans import panel, training
from lapselens.session import workspace
from lapselens.sources import feed as feed_rules
from lapselens.sources.history import LogHistory
from lapselens.sources.store import TableStore
from lapselens.sources.transactions import TXN_LINES_SCHEMA, bind_log, events_purchase_log, orders_log, read_table, read_transactions

DEFAULT = Horizon(months=1, lag=1, churn_days=14)
YEARLY = Horizon(months=12, lag=12, churn_days=180)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def txn_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(tables_dir, "txn_lines"))


def raw_txn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "txn_lines"), TXN_LINES_SCHEMA)


def feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "feed_rows"))


def scored_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "scored_customers"))


def orders_stand_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = spark.read.parquet(table_path(tables_dir, "orders"))
    lineitem = spark.read.parquet(table_path(tables_dir, "lineitem"))
    return orders_log(orders, lineitem)


# Layout version of stored outputs; a change starts new stores instead of resuming old ones.
STORE_FORMAT = "7"


def input_signature(spark: SparkSession, tables_dir: str) -> str:
    """Folder, sizes and modification times of the input tables that exist.

    New or replaced input data gives a new signature, so stored stages of a
    model run are only resumed for the very inputs that produced them.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [tables_dir.rstrip("/"), STORE_FORMAT]
    for name in ("txn_lines", "feed_rows", "scored_customers"):
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            parts.append(f"{name}:{summary.getLength()}:{fs.getFileStatus(path).getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]


def job_store(spark: SparkSession, tables_dir: str, purpose: str) -> TableStore:
    """A store in the shared working folder, separate per input data and purpose."""
    return TableStore(spark, f"{workspace(spark)}/lapselens/{purpose}-{input_signature(spark, tables_dir)}")


# Loading and windows


def read_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return txn_log(spark, tables_dir)


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.date_bounds(txn_log(spark, tables_dir))


def history_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.history_window(txn_log(spark, tables_dir), DEFAULT.months)


def predict_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.predict_window(txn_log(spark, tables_dir), DEFAULT.months)


def label_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.label_window(txn_log(spark, tables_dir), DEFAULT.months)


# Receipts, visits and series


def distinct_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.distinct_visits(txn_log(spark, tables_dir))


def basket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_totals(txn_log(spark, tables_dir))


def visit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.visit_gaps(txn_log(spark, tables_dir))


def visit_gaps_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.visit_gaps(txn_log(spark, tables_dir), scope="global")


def events_purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = spark.read.parquet(table_path(tables_dir, "events"))
    return baskets.visit_gaps(events_purchase_log(events))


def distribution_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.distribution_stats(txn_log(spark, tables_dir))


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.moving_average(txn_log(spark, tables_dir))


def ewma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.ewma(txn_log(spark, tables_dir))


def latest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.latest_value(txn_log(spark, tables_dir))


def series_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_profile(txn_log(spark, tables_dir))


def series_profile_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_profile(txn_log(spark, tables_dir), options=SeriesOptions(ewma="last"))


def behaviour_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.behaviour_features(txn_log(spark, tables_dir))


def snapshot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.snapshot_features(txn_log(spark, tables_dir), DEFAULT)


def approx_basket_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_basket_median(txn_log(spark, tables_dir))


def approx_distinct_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_baskets(txn_log(spark, tables_dir))


# Recent activity and labels


def recent_basket_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.recent_basket_count(txn_log(spark, tables_dir), DEFAULT)


def recent_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.recent_amount(txn_log(spark, tables_dir), DEFAULT)


def lagged_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.lagged_features(txn_log(spark, tables_dir), DEFAULT)


def clv_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.clv_label(txn_log(spark, tables_dir), DEFAULT)


def churn_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.churn_label(txn_log(spark, tables_dir), DEFAULT)


def customer_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.customer_labels(txn_log(spark, tables_dir), DEFAULT)


def label_horizon_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.label_horizon_sweep(txn_log(spark, tables_dir), (1, 2, 3), DEFAULT.churn_days)


# Training and prediction tables


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.training_set(txn_log(spark, tables_dir), DEFAULT)


def training_set_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.training_set(txn_log(spark, tables_dir), DEFAULT, how="left")


def prediction_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.prediction_set(txn_log(spark, tables_dir), DEFAULT)


def prediction_set_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.prediction_set(txn_log(spark, tables_dir), DEFAULT, how="left")


def orders_customer_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.customer_labels(orders_stand_in(spark, tables_dir), YEARLY)


def orders_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.training_set(orders_stand_in(spark, tables_dir), YEARLY)


def orders_prediction_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.prediction_set(orders_stand_in(spark, tables_dir), YEARLY)


def monthly_training_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.monthly_training_panel(txn_log(spark, tables_dir), churn_days=DEFAULT.churn_days)


# Delivered feed


def validate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feed rows.

    As side outputs, the rejects (with their reason) are written to the
    quarantine table and the accepted and rejected counts per delivered file
    to the file summary table.
    """
    rows = feed_rows(spark, tables_dir)
    accepted, rejected = feed_rules.split_feed(rows)
    store = job_store(spark, tables_dir, "feed")
    store.write("quarantine", rejected)
    store.write("file_summary", feed_rules.feed_file_summary(rows))
    return accepted


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed rows, written as the quarantine table and read back from it."""
    store = job_store(spark, tables_dir, "feed")
    store.write("quarantine", feed_rules.feed_rejects(feed_rows(spark, tables_dir)))
    return store.read("quarantine")


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_rules.feed_file_summary(feed_rows(spark, tables_dir))


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.dedupe_lines(raw_txn_lines(spark, tables_dir))


def merged_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the accepted feed into the log, store it as a new version, read it back."""
    accepted = feed_rules.validate_feed(feed_rows(spark, tables_dir))
    merged = dedupe.merge_feed_into_log(raw_txn_lines(spark, tables_dir), accepted)
    store = job_store(spark, tables_dir, "merge")
    store.write("txn_lines", merged)
    return store.read("txn_lines")


def merge_feed_into_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_log(spark, tables_dir)


def refresh_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table rebuilt on the log after the feed upsert."""
    return training.training_set(bind_log(merged_log(spark, tables_dir), Roles()), DEFAULT)


def log_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the log and then the feed month by month into a stored log that keeps every past state.

    Returns what each version holds. A rerun on the same input finds its
    versions stored and adds nothing.
    """
    history = LogHistory(job_store(spark, tables_dir, "history"))
    history.start(raw_txn_lines(spark, tables_dir))
    history.load_months(feed_rules.validate_feed(feed_rows(spark, tables_dir)))
    return history.summary()


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention(txn_log(spark, tables_dir))


# Scored customers


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.by_model_split(metrics.roc_auc, scored_customers(spark, tables_dir), metrics.CHURN_MODELS)


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.by_model_split(metrics.roc_auc_binned, scored_customers(spark, tables_dir), metrics.CHURN_MODELS)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.by_model_split(metrics.classification_metrics, scored_customers(spark, tables_dir), metrics.CHURN_MODELS)


def pairwise_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.by_model_split(metrics.pairwise_metrics, scored_customers(spark, tables_dir), metrics.CHURN_MODELS)


def regression_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = metrics.valid_scores(scored_customers(spark, tables_dir), (metrics.CLV_MODEL,))
    return metrics.regression_error(rows, ["split"])


def value_at_risk_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.value_at_risk_topk(scored_customers(spark, tables_dir), 100)


def churn_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = metrics.valid_scores(scored_customers(spark, tables_dir), metrics.CHURN_MODELS)
    return campaign.churn_lift(scored, job_store(spark, tables_dir, "lift"))


def calibrate_churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign.calibrate_churn_scores(scored_customers(spark, tables_dir))
