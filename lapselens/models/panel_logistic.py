"""Many logistic churn models on one panel of monthly rows, fitted side by side.

Each model has its own train months, scaling, principal axes and penalty. One pass over the
panel sums the centred scatter of every month; merged, they give the scaling and axes of any
range of months. Newton's method then moves all models one step per pass: every task sums
the loss, gradient and curvature of each model over its rows, and only these sums, of the
size of the models, reach the driver.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.functions.moments import Scatter, _partition_scatter, empty
from lapselens.operators.scaling import scaler_and_axes

MONTH = "months_back"
# All parts of a pass run side by side and each sends the driver one row of sums, so that many at most.
MAX_PARTS = 256


@dataclass(frozen=True)
class PanelModel:
    """A model fitted on months ``newest`` and older: inputs are (x - center) @ axes, weight 0 is the intercept."""

    newest: int
    center: np.ndarray
    axes: np.ndarray
    penalty: float
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), (x - self.center) @ self.axes])

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.inputs(x) @ self.weights))


def monthly_scatter(panel: DataFrame, columns: list[str]) -> dict[int, Scatter]:
    """The scatter summary of every month, from one pass."""
    d, summed = len(columns), _partition_scatter(columns)

    def read(r) -> Scatter:
        return Scatter(r["n"], np.array(r["mean"]), np.array(r["m2"]).reshape(d, d), np.array(r["low"]), np.array(r["high"]))

    def by_month(batches):
        months: dict[int, Scatter] = {}
        for rows in batches:
            for month, own in rows.groupby(MONTH):
                for part in summed([own]):
                    months[month] = months.get(month, empty(d)).merge(read(part.iloc[0]))
        for month, total in months.items():
            yield pd.DataFrame({MONTH: [month], "n": [total.n], "mean": [total.mean], "m2": [total.m2.ravel()], "low": [total.low], "high": [total.high]})

    schema = f"{MONTH} INT, n LONG, mean ARRAY<DOUBLE>, m2 ARRAY<DOUBLE>, low ARRAY<DOUBLE>, high ARRAY<DOUBLE>"
    rows = panel.select(MONTH, *[F.col(c).cast("double").alias(c) for c in columns])
    found: dict[int, Scatter] = {}
    for r in rows.coalesce(MAX_PARTS).mapInPandas(by_month, schema).collect():
        found[r[MONTH]] = found.get(r[MONTH], empty(d)).merge(read(r))
    return found


def prepare(months: dict[int, Scatter], newest: int, columns: list[str], label: str, components: int, penalty: float) -> PanelModel | None:
    """A model yet to be fitted; None if its months have too few rows or one class only."""
    total = empty(len(columns) + 1)
    for month in sorted(months):
        if month >= newest:
            total = total.merge(months[month])
    d = len(columns)
    if total.n < max(components, 2) or total.low[d] == total.high[d]:
        return None
    features = Scatter(total.n, total.mean[:d], total.m2[:d, :d], total.low[:d], total.high[:d])
    scaler, axes = scaler_and_axes(columns, features, components)
    turned = np.array(axes.axes).T / np.array(scaler.deviations)[:, None]
    return PanelModel(newest, np.array(scaler.means), turned, penalty, np.zeros(components + 1))


def fit(panel: DataFrame, models: dict, columns: list[str], label: str, turns: int = 60, tolerance: float = 1e-10) -> dict:
    """Fit all models by Newton's method with step halving; each pass moves every model that isn't done."""
    rows = panel.select(MONTH, F.col(label).cast("double").alias("_y"), *[F.col(c).cast("double").alias(c) for c in columns])
    done, steps, best = {}, {}, {}
    waiting = dict(models)
    for _ in range(turns):
        if not waiting:
            break
        sums = _sums(rows, waiting)
        for name, model in list(waiting.items()):
            n, loss, slope, curve = sums[name]
            ridge = model.penalty * np.append(0, np.ones(len(slope) - 1))
            value = loss / n + (ridge * model.weights**2).sum()
            if name in best and value > best[name][0] + 1e-15:
                steps[name] = steps[name] / 2
            else:
                gradient = slope / n + 2 * ridge * model.weights
                if np.abs(gradient).max() < tolerance:
                    done[name] = waiting.pop(name)
                    continue
                best[name] = (value, model.weights)
                steps[name] = -np.linalg.solve(curve / n + np.diag(2 * ridge + 1e-12), gradient)
            if np.abs(steps[name]).max() < 1e-14:
                done[name] = replace(model, weights=best[name][1])
                del waiting[name]
            else:
                waiting[name] = replace(model, weights=best[name][1] + steps[name])
    return done | {name: replace(model, weights=best[name][1]) for name, model in waiting.items()}


def _sums(rows: DataFrame, models: dict) -> dict:
    """Rows, summed log loss, gradient and curvature of every model over its months."""

    def summed(batches):
        total = {}
        for batch in batches:
            month, y, x = batch[MONTH].to_numpy(), batch["_y"].to_numpy(), batch.iloc[:, 2:].to_numpy()
            for name, model in models.items():
                own = month >= model.newest
                z = model.inputs(x[own])
                score = z @ model.weights
                p = 1 / (1 + np.exp(-score))
                loss = (np.logaddexp(0, score) - y[own] * score).sum()
                part = (own.sum(), loss, z.T @ (p - y[own]), (z * (p * (1 - p))[:, None]).T @ z)
                total[name] = [a + b for a, b in zip(total[name], part)] if name in total else list(part)
        if total:
            yield pd.DataFrame({"sums": [pickle.dumps(total)]})

    result: dict = {}
    for r in rows.coalesce(MAX_PARTS).mapInPandas(summed, "sums BINARY").collect():
        for name, part in pickle.loads(r["sums"]).items():
            result[name] = [a + b for a, b in zip(result[name], part)] if name in result else part
    return result


def scored(panel: DataFrame, models: dict, month_of: dict, columns: list[str], label: str) -> DataFrame:
    """(model, label, score) of the rows that each model is tested on: those of month ``month_of[name]``.

    Names of models are integers.
    """
    rows = panel.select(MONTH, F.col(label).cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in columns])

    def score(batches):
        for batch in batches:
            for name, model in models.items():
                own = batch[batch[MONTH] == month_of[name]]
                yield pd.DataFrame({"model": name, "label": own["label"], "score": model.probability(own.iloc[:, 2:].to_numpy())})

    return rows.mapInPandas(score, "model INT, label DOUBLE, score DOUBLE")
