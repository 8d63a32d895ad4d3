"""Look-back windows of logs that are shorter than the look-back and the horizon together."""

from __future__ import annotations

from pyspark.sql import functions as F

from lapselens.operators.features import lagged_features, recent_basket_count


def test_a_short_log_has_no_recent_activity_before_the_predict_window(spark):
    # Six weeks of one customer's receipts: the predict window starts a month after the first one.
    times = ["2024-04-15 12:00:00", "2024-05-01 09:00:00", "2024-05-15 11:59:59", "2024-05-15 12:00:00", "2024-05-31 12:00:00"]
    rows = spark.createDataFrame([(1, i, t, 2.0) for i, t in enumerate(times)], "customer_no BIGINT, basket_id BIGINT, t STRING, item_net_amount DOUBLE")
    log = rows.withColumn("transaction_date", F.to_timestamp_ntz("t"))
    recent = lambda df: {r["snapshot"]: r["events_lag1"] for r in df.collect()}
    assert recent(lagged_features(log)) == {"train": 1, "predict": 2}
    assert recent(recent_basket_count(log)) == {"train": 1, "predict": 4}
