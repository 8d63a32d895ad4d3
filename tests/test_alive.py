"""The chance of still being a customer: a worked example, the likelihood by integration, and the best fit."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from lapselens.models.alive import AliveModel, fit_alive, log_likelihood


def test_worked_example(spark):
    rows = spark.createDataFrame([(2, 20.0, 30.0), (0, 0.0, 0.0)], "repeats long, span_days double, age_days double")
    alive = [r[0] for r in rows.select(AliveModel(1, 10, 1, 4).probability()).collect()]
    assert alive == pytest.approx([0.716814, 0.8], abs=1e-6)


def test_likelihood_by_integration(spark):
    """The closed form against sums over a fine grid of rates and chances."""
    r, alpha, a, b = 1.5, 8.0, 2.0, 3.0
    rate, chance = (np.arange(40_000) + 0.5) / 10_000, (np.arange(20_000) + 0.5) / 20_000
    rates = rate ** (r - 1) * np.exp(-alpha * rate) * alpha**r / math.gamma(r) / 10_000
    chances = chance ** (a - 1) * (1 - chance) ** (b - 1) * math.gamma(a + b) / math.gamma(a) / math.gamma(b) / 20_000
    for x, s, t in ((0, 0.0, 5.0), (3, 12.5, 20.0), (9, 30.0, 30.0)):
        buys = [(rates * rate**x * np.exp(-rate * days)).sum() for days in (t, s)]
        stays = [(chances * (1 - chance) ** x * last).sum() for last in (1 - chance, chance)]
        row = spark.createDataFrame([(x, s, t)], "repeats long, span_days double, age_days double")
        got = log_likelihood(row, np.array([[r, alpha, a, b]]))[0]
        assert got == pytest.approx(math.log(buys[0] * stays[0] + buys[1] * stays[1]), abs=1e-4)


def test_fit_recovers_simulated_customers(spark):
    draw = np.random.default_rng(5)
    rows = []
    for _ in range(6000):
        rate, leaves, age = draw.gamma(2.0, 1 / 20), draw.beta(1.5, 6), draw.uniform(100, 400)
        repeats, last, now = 0, 0.0, 0.0
        while draw.random() >= leaves:
            now += draw.exponential(1 / rate)
            if now > age:
                break
            repeats, last = repeats + 1, now
        rows.append((repeats, last, age))
    history = spark.createDataFrame(pd.DataFrame(rows, columns=["repeats", "span_days", "age_days"])).repartition(3).cache()
    model = fit_alive(history)
    best = np.array([model.r, model.alpha, model.a, model.b])
    assert best == pytest.approx([2, 20, 1.5, 6], rel=0.25)
    # No other parameters nearby or at random do better.
    others = [best * np.exp(draw.normal(0, spread, 4)) for spread in (0.01, 0.1, 1) for _ in range(10)]
    found = log_likelihood(history, np.array([best, *others]))
    assert found[0] >= found[1:].max() - 1e-9
    history.unpersist()
