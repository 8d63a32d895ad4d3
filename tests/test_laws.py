"""Laws that tie the tables together, on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapselens.config import Horizon
from lapselens.operators import features, labels, windows
from lapselens.plans import training
from lapselens.plans.jobs import txn_log

H = Horizon(1, 1, 14)


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return txn_log(spark, f"{data_dir}/sf0.01")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_inner_tables_are_left_tables_restricted(spark, log):
    b = windows.Bounds.of(log)
    lags = features.lagged_features(log, H, bounds=b)
    train_lag = lags.where(F.col("snapshot") == "train").select("customer_no")
    pred_lag = lags.where(F.col("snapshot") == "predict").select("customer_no")
    labelled = labels.customer_labels(log, H, bounds=b).select("customer_no")
    left = training.training_set(log, H, how="left", bounds=b)
    restricted = left.join(train_lag, "customer_no", "left_semi").join(labelled, "customer_no", "left_semi")
    assert _rows(restricted) == _rows(training.training_set(log, H, bounds=b))
    pleft = training.prediction_set(log, H, how="left", bounds=b)
    assert _rows(pleft.join(pred_lag, "customer_no", "left_semi")) == _rows(training.prediction_set(log, H, bounds=b))


def test_shortest_horizon_of_the_sweep_is_the_label_table(spark, log):
    sweep = labels.label_horizon_sweep(log, (1, 2, 3), 14).where(F.col("months") == 1).drop("months")
    assert _rows(sweep) == _rows(labels.customer_labels(log, H))


def test_history_and_label_windows_split_the_log(spark, log):
    b = windows.Bounds.of(log)
    hist = windows.history_window(log, 1, bounds=b)
    lab = windows.label_window(log, 1, bounds=b)
    assert hist.count() + lab.count() == log.count()
    assert hist.intersect(lab).count() == 0
