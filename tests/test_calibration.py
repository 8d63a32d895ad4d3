"""Calibrated scores against the min-max formula of isotonic regression."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from lapselens.operators.campaign import calibrate_churn_scores

AT = dt.datetime(2024, 1, 1)
COLUMNS = ["model", "customer_no", "split", "actual", "score", "scored_at"]


def expected(scores: np.ndarray, lapsed: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The best non-decreasing fit: at each score the greatest, over all starts, of the least mean up to any end."""
    points = np.unique(scores)
    y = np.array([lapsed[scores == p].mean() for p in points])
    n = np.array([(scores == p).sum() for p in points])
    mean = lambda j, k: np.average(y[j : k + 1], weights=n[j : k + 1])
    fit = [max(min(mean(j, k) for k in range(i, len(y))) for j in range(i + 1)) for i in range(len(y))]
    return np.interp(at, points, fit)


def test_example(spark):
    rows = [("churn_ranker", i, "validation", float(y), s, AT) for i, (s, y) in enumerate([(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)])]
    rows += [("churn_ranker", 10, "test", 0.0, 0.3, AT), ("churn_ranker", 11, "test", 0.0, -5.0, AT), ("churn_ranker", 12, "predict", None, 9.0, AT)]
    rows += [("churn_pointwise", 1, "train", 1.0, 0.5, AT), ("clv_gbt", 1, "validation", 1.0, 0.5, AT)]
    rows += [("churn_ranker", 20, "validation", 1.0, bad, AT) for bad in (float("nan"), float("inf"), None)]
    rows += [("churn_ranker", 0, "validation", 1.0, 0.9, AT - dt.timedelta(days=1)), rows[0]]
    got = calibrate_churn_scores(spark.createDataFrame(rows, "model string, customer_no long, split string, actual double, score double, scored_at timestamp_ntz"))
    found = {(r["model"], r["customer_no"]): r["lapse_probability"] for r in got.collect()}
    ranker = {0: 0.0, 1: 0.5, 2: 0.5, 3: 1.0, 10: 0.25, 11: 0.0, 12: 1.0}
    assert found == {**{("churn_ranker", c): pytest.approx(p) for c, p in ranker.items()}, ("churn_pointwise", 1): None}


def test_against_formula(spark):
    draw = random.Random(3)
    rows = []
    for customer in range(300):
        score = round(draw.random(), 2)
        rows.append(("churn_pointwise", customer, draw.choice(["validation", "test"]), float(draw.random() < score), score, AT))
    table = pd.DataFrame(rows, columns=COLUMNS)
    got = calibrate_churn_scores(spark.createDataFrame(table)).toPandas().sort_values("customer_no")
    seen = table[table.split == "validation"]
    want = expected(seen.score.to_numpy(), seen.actual.to_numpy(), table.score.to_numpy())
    assert np.allclose(got.lapse_probability, want)
    assert got.lapse_probability[got.split == "validation"].mean() == pytest.approx(seen.actual.mean())
