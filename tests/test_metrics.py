"""Score metrics against their definitions, computed pair by pair."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapselens.operators import metrics

ROWS = [("m", "test", 1.0, 0.9), ("m", "test", 1.0, 0.6), ("m", "test", 1.0, 0.4),
        ("m", "test", 0.0, 0.6), ("m", "test", 0.0, 0.3), ("m", "test", 0.0, 0.1)]
SCHEMA = "model string, split string, actual double, score double"


def test_worked_example(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    g = ["model", "split"]
    assert metrics.roc_auc(df, g).first()["auc"] == pytest.approx(0.833333, abs=1e-6)
    c = metrics.classification_metrics(df, g).first()
    assert (c["accuracy"], c["log_loss"]) == (pytest.approx(0.666667, abs=1e-6), pytest.approx(0.485134, abs=1e-6))
    p = metrics.pairwise_metrics(df, g).first()
    assert p["pairs"] == 9
    assert p["pair_accuracy"] == pytest.approx(0.777778, abs=1e-6)
    assert p["pair_loss"] == pytest.approx(0.564602, abs=2.5e-5)


def test_regression_example(spark):
    df = spark.createDataFrame([("s", 10.0, 12.0), ("s", 20.0, 18.0), ("s", 30.0, 33.0), ("s", 40.0, 40.0)], "split string, actual double, score double")
    r = metrics.regression_error(df, ["split"]).first()
    assert (r["mse"], r["rmse"]) == (pytest.approx(4.25), pytest.approx(2.061553, abs=1e-6))


def _brute(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y != 1]
    if not pos or not neg:
        return None, None, None
    pairs = list(itertools.product(pos, neg))
    auc = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in pairs) / len(pairs)
    acc = sum(1.0 for a, b in pairs if a > b) / len(pairs)
    loss = sum(math.log1p(math.exp(-(a - b))) for a, b in pairs) / len(pairs)
    return auc, acc, loss


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 40)), min_size=1, max_size=80))
def test_exact_auc_and_pairs_match_brute_force(spark, items):
    rows = [(y, s / 40.0) for y, s in items]
    df = spark.createDataFrame([("m", "s", float(y), s) for y, s in rows], SCHEMA).repartition(3)
    auc, acc, loss = _brute(rows)
    got = metrics.roc_auc(df, ["model", "split"]).first()
    pw = metrics.pairwise_metrics(df, ["model", "split"]).first()
    if auc is None:
        assert got["auc"] is None and pw["pair_accuracy"] is None and pw["pair_loss"] is None
    else:
        assert got["auc"] == pytest.approx(auc, abs=1e-12)
        assert pw["pair_accuracy"] == pytest.approx(acc, abs=1e-12)
        assert pw["pair_loss"] == pytest.approx(loss, abs=2.5e-5)


@pytest.mark.parametrize("shape", ["packed", "tied", "skewed", "apart", "rare"])
def test_binned_auc_for_any_scores(spark, shape):
    rng = np.random.default_rng(5)
    y = (rng.random(6000) < (0.01 if shape == "rare" else 0.4)).astype(float)
    base = rng.normal(size=6000) + y
    score = {"packed": 0.5 + 1e-7 * base, "tied": np.round(base), "skewed": np.exp(8 * base), "apart": np.where(y == 1, 0.5002, 0.5001), "rare": base}[shape]
    df = spark.createDataFrame([("m", None, float(a), float(s)) for a, s in zip(y, score)], "model string, split string, actual double, score double")
    above, below = score[y == 1][:, None], score[y == 0]
    exact = np.mean((above > below) + 0.5 * (above == below))
    assert abs(exact - metrics.roc_auc_binned(df, ["model", "split"]).first()["auc"]) < 0.01


def test_binned_auc_within_a_hundredth(spark):
    rng = random.Random(3)
    rows = [(1 if rng.random() < 0.4 else 0, round(rng.random(), 4)) for _ in range(2000)]
    df = spark.createDataFrame([("m", "s", float(y), s) for y, s in rows], SCHEMA)
    exact = metrics.roc_auc(df, ["model", "split"]).first()["auc"]
    binned = metrics.roc_auc_binned(df, ["model", "split"]).first()["auc"]
    assert abs(exact - binned) < 0.01


def test_value_at_risk_uses_latest_valid_scores(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [
        (1, "churn_pointwise", "test", 1.0, 0.2, t0), (1, "churn_pointwise", "test", 1.0, 0.5, t1),
        (1, "clv_gbt", "train", 10.0, 100.0, t0),
        (2, "churn_pointwise", "train", 0.0, 0.9, t0), (2, "clv_gbt", "test", 5.0, float("nan"), t1),
        (2, "clv_gbt", "test", 5.0, 10.0, t0),
        (3, "churn_pointwise", "train", 0.0, 0.9, t0),
    ]
    df = spark.createDataFrame(rows, "customer_no long, model string, split string, actual double, score double, scored_at timestamp_ntz")
    got = [(r["rank"], r["customer_no"], r["value_at_risk"]) for r in metrics.value_at_risk_topk(df, 100).collect()]
    assert got == [(1, 1, pytest.approx(50.0)), (2, 2, pytest.approx(9.0))]
