"""The golden log: every window edge and awkward case with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import GOLDEN_ROWS, golden_log
from lapselens.config import Horizon, Roles, SeriesOptions, behaviour_columns
from lapselens.operators import baskets, features, labels, series, windows
from lapselens.plans.training import prediction_set, training_set
from lapselens.sources.transactions import MissingRoleColumn, bind_log

H = Horizon(1, 1, 14)

PROFILES = {
    (1, "basket"): [31.428571, 20, 27.945525, 10, 90, 220, 1.475675, 0.899279, 10, 5, 60.787402, 84.880916, 53.333333, 38],
    (1, "visits"): [19.833333, 20.5, 13.600245, 0, 38, 119, -0.148454, -1.009955, 0, 6, 26.984127, 30.44001, 22.666667, 21.8],
    (2, "basket"): [5, 5, 0, 5, 5, 30, 0, -3, 5, 1, 5, 5, 5, 5],
    (2, "visits"): [20, 20, 0, 20, 20, 100, 0, -3, 20, 1, 20, 20, 20, 20],
    (4, "basket"): [5.6, 8, 5.366563, -4, 8, 28, -1.5, 0.25, 8, 2, 1.806452, -2.800108, 4, 5.6],
    (4, "visits"): [23, 30, 14.696938, 1, 31, 92, -1.140683, -0.678098, 31, 3, 14.733333, 3.979298, 20.333333, None],
}
LAST = {(1, "basket"): 90, (1, "visits"): 30, (2, "basket"): 5, (2, "visits"): 20, (4, "basket"): -4, (4, "visits"): 1}
NAMES = ["mean", "median", "std", "min", "max", "sum", "skew", "kurtosis", "mode", "unique", "ewma05", "ewma09", "ma3", "ma5"]


def _approx(a, b):
    if b is None:
        return a is None
    return a == pytest.approx(b, abs=1e-6)


def test_windows_partition_the_log(spark):
    log = golden_log(spark)
    b = windows.Bounds.of(log)
    assert b.hi == dt.datetime(2024, 5, 31, 12) and b.lo == dt.datetime(2024, 1, 1)
    assert windows.history_window(log, 1, bounds=b).count() == 31
    assert windows.label_window(log, 1, bounds=b).count() == 5
    assert windows.predict_window(log, 1, bounds=b).count() == 23


def test_labels_and_lags(spark):
    log = golden_log(spark)
    got = {r["customer_no"]: r for r in labels.churn_label(log, H).collect()}
    assert {c: (r["recency_days"], r["active"]) for c, r in got.items()} == {1: (0, 1), 2: (14, 0), 4: (13, 1), 5: (29, 0), 6: (1, 1)}
    clv = {r["customer_no"]: r["clv"] for r in labels.clv_label(log, H).collect()}
    assert clv == {1: 50, 2: 5, 4: 7, 5: 9, 6: 25}
    lags = {(r["snapshot"], r["customer_no"]): (r["events_lag1"], r["amount_lag1"]) for r in features.lagged_features(log, H).collect()}
    assert lags == {
        ("train", 1): (1, 90), ("train", 2): (1, 5), ("train", 3): (1, 6), ("train", 4): (2, 4),
        ("predict", 1): (1, 50), ("predict", 2): (1, 5), ("predict", 4): (1, 7), ("predict", 5): (1, 9), ("predict", 6): (1, 25),
    }


def test_series_profiles(spark):
    log = golden_log(spark)
    hist = windows.history_window(log, 1)
    rows = {(r["customer_no"], r["series"]): r for r in series.series_profile(hist).collect()}
    for key, expected in PROFILES.items():
        for name, value in zip(NAMES, expected):
            assert _approx(rows[key][f"{name}_v"], value), (key, name, rows[key][f"{name}_v"], value)
    last = {(r["customer_no"], r["series"]): r for r in series.series_profile(hist, options=SeriesOptions(ewma="last")).collect()}
    for key, value in LAST.items():
        assert last[key]["ewma05_v"] == pytest.approx(value) and last[key]["ewma09_v"] == pytest.approx(value)


def test_training_and_prediction_membership(spark):
    log = golden_log(spark)
    assert sorted(r["customer_no"] for r in training_set(log, H).collect()) == [1, 2]
    left = {r["customer_no"]: r for r in training_set(log, H, how="left").collect()}
    assert sorted(left) == [1, 2, 3, 5]
    assert (left[3]["events_lag1"], left[3]["active"], left[3]["churned"], left[3]["clv"]) == (1, 0, 1, 0.0)
    assert (left[5]["events_lag1"], left[5]["amount_lag1"], left[5]["active"]) == (0, 0.0, 0)
    assert [r["customer_no"] for r in prediction_set(log, H).collect()] == [1]


def _features(df):
    return {r[0]: list(r[1:]) for r in features.behaviour_features(df).select("customer_no", *behaviour_columns()).collect()}


def _same(a, b):
    assert sorted(a) == sorted(b)
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-12, abs=1e-12)


def test_row_order_and_null_columns_change_nothing(spark):
    base = _features(golden_log(spark))
    shuffled = golden_log(spark, list(reversed(GOLDEN_ROWS)), partitions=5)
    _same(_features(shuffled), base)
    with_null = golden_log(spark).withColumn("extra", F.lit(None).cast("string"))
    _same(_features(with_null), base)


def test_renamed_roles_and_string_ids(spark):
    df = golden_log(spark).select(
        F.col("customer_no").cast("string").alias("cust"),
        F.col("basket_id").cast("string").alias("receipt"),
        F.col("transaction_date").alias("sold_at"),
        F.col("item_net_amount").alias("amount"),
    )
    roles = Roles("cust", "receipt", "sold_at", "amount")
    got = {r[0]: r[1:] for r in training_set(bind_log(df, roles), H, roles).collect()}
    want = {str(r[0]): r[1:] for r in training_set(golden_log(spark), H).collect()}
    assert sorted(got) == sorted(want)
    for c in want:
        assert list(got[c]) == pytest.approx(list(want[c]), rel=1e-12, abs=1e-12)


def test_missing_role_column_fails_clearly(spark):
    with pytest.raises(MissingRoleColumn, match="item_net_amount"):
        bind_log(golden_log(spark).drop("item_net_amount"))


def test_receipt_at_two_times(spark):
    rows = [r if r[:2] != (1, 101) or i != 1 else (1, 101, "2024-01-01 01:00:00", "10") for i, r in enumerate(GOLDEN_ROWS)]
    hist = windows.history_window(golden_log(spark, rows), 1)
    totals = baskets.basket_totals(hist).where("customer_no = 1").count()
    gaps = baskets.visit_gaps(hist).where("customer_no = 1").count()
    assert (totals, gaps) == (8, 6)


def test_shared_receipt_number(spark):
    rows = [(c, 102 if b == 202 else b, t, a) for c, b, t, a in GOLDEN_ROWS]
    log = golden_log(spark, rows)
    assert sorted(r["customer_no"] for r in training_set(log, H).collect()) == [1, 2]
    hist = windows.history_window(log, 1)
    assert baskets.visit_gaps(hist, scope="global").where("customer_no = 2").count() == 4
    glob = training_set(log, H, options=SeriesOptions(basket_scope="global"))
    assert sorted(r["customer_no"] for r in glob.collect()) == [1]


def test_history_features_ignore_label_window_amounts(spark):
    rows = [(c, b, t, "999" if t > "2024-04-30 12:00:00" else a) for c, b, t, a in GOLDEN_ROWS]
    before = {r["customer_no"]: r for r in training_set(golden_log(spark), H).collect()}
    after = {r["customer_no"]: r for r in training_set(golden_log(spark, rows), H).collect()}
    assert sorted(before) == sorted(after)
    for c in before:
        b, a = before[c].asDict(), after[c].asDict()
        for k in b:
            if k != "clv":
                assert a[k] == pytest.approx(b[k], rel=1e-12, abs=1e-12), k


def test_csv_log_with_header(spark, scratch):
    from pyspark.sql import types as T

    from lapselens.sources.transactions import read_transactions

    path = f"{scratch}/log.csv"
    golden_log(spark).coalesce(1).write.option("header", "true").csv(path)
    schema = T.StructType(
        [
            T.StructField("customer_no", T.LongType()),
            T.StructField("basket_id", T.LongType()),
            T.StructField("transaction_date", T.TimestampNTZType()),
            T.StructField("item_net_amount", T.DecimalType(18, 2)),
        ]
    )
    log = read_transactions(spark, path, schema=schema, fmt="csv")
    assert log.count() == len(GOLDEN_ROWS)
    assert sorted(r["customer_no"] for r in training_set(log, H).collect()) == [1, 2]


def test_join_helpers(spark):
    from lapselens.operators.joins import join_fill_zero, merge_features

    a = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "k long, x double")
    b = spark.createDataFrame([(1, 10), (3, 30)], "k long, y long")
    c = spark.createDataFrame([(3, "c"), (1, "a")], "k long, z string")
    assert sorted(tuple(r) for r in merge_features([a, b, c], "k").collect()) == [(1, 1.0, 10, "a"), (3, 3.0, 30, "c")]
    left = {r["k"]: r["y"] for r in join_fill_zero(a, b, "k", "left").collect()}
    assert left == {1: 10, 2: 0, 3: 30}
    assert sorted(r["k"] for r in join_fill_zero(a, b, "k").collect()) == [1, 3]
