"""Pairwise churn ranker, trained without building pairs.

One scorer s(x) = σ(b + w·x) is shared by both sides of every
(lapsed, active) pair; training minimises the mean over all P·N pairs of
-ln σ(s(x⁺) - s(x⁻)) plus ``l2 · ‖w‖²`` (b unpenalised), from zero weights.

Since s lies in (0, 1), a pair difference d lies in (-1, 1), where the pair
loss equals a degree-12 polynomial to about 1e-8. Expanding the powers of d
binomially, the all-pairs mean and its gradient need only per-class means of
s^a and of a·s^a·(1 - s)·x. Each objective evaluation is therefore one
pass over the train rows: every partition sums its rows' terms per class with
NumPy (Arrow batches, ``mapInPandas``) and the few partial sums are added on
the driver, as a tree aggregate would; the pair set of P·N rows is never
formed. The train rows are persisted for the iterations, and the 9
parameters are optimised on the driver with L-BFGS.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.functions.pairs import DEGREE, PAIR_LOSS_COEFFS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankerWeights:
    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]
    objective: float = float("nan")
    gradient_norm: float = float("nan")
    iterations: int = 0
    converged: bool = False

    def score(self) -> Column:
        z = F.lit(self.intercept)
        for f, w in zip(self.features, self.weights):
            z = z + F.lit(w) * F.col(f)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", self.intercept)] + list(zip(self.features, self.weights))
        return spark.createDataFrame([(t, float(w)) for t, w in rows], "term STRING, weight DOUBLE")

    @classmethod
    def from_table(cls, df: DataFrame, features: list[str]) -> "RankerWeights":
        terms = {r["term"]: r["weight"] for r in df.collect()}
        return cls(tuple(features), terms["intercept"], tuple(terms[f] for f in features))



def _partial_moments(features: list[str], label: str, theta: np.ndarray):
    """A per-partition function: sums of the moment terms per class, vectorised with NumPy."""
    theta = np.asarray(theta, dtype=float)
    powers_of = np.arange(DEGREE + 1)
    scale = np.arange(1, DEGREE + 1, dtype=float)

    def partials(batches):
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf)), pdf[features].to_numpy(dtype=float)])
            y = pdf[label].to_numpy(dtype=float)
            s = 1.0 / (1.0 + np.exp(-(x @ theta)))
            pw = s[:, None] ** powers_of[None, :]
            for cls in (0, 1):
                rows = y == cls
                if not rows.any():
                    continue
                weight = scale[None, :] * pw[rows][:, 1:] * (1.0 - s[rows])[:, None]
                grads = np.einsum("na,nj->aj", weight, x[rows])
                n, p, g = acc.get(cls, (0, 0.0, 0.0))
                acc[cls] = (n + int(rows.sum()), p + pw[rows].sum(axis=0), g + grads)
        for cls, (n, p, g) in acc.items():
            yield pd.DataFrame({"y": [cls], "n": [n], "v": [np.concatenate([p, np.ravel(g)]).tolist()]})

    return partials


def _class_moments(train: DataFrame, features: list[str], label: str, theta: np.ndarray) -> dict:
    """Per class: n, E[s^a] (a = 0..DEGREE), E[a·s^a·(1-s)·x_j] with x_0 = 1.

    Each partition sums its rows' terms with NumPy and returns one small row
    per class, so the driver receives a few KB for each partition and no rows.
    """
    rows = train.select(F.col(label).cast("double").alias(label), *[F.col(f).cast("double").alias(f) for f in features])
    parts = rows.mapInPandas(_partial_moments(features, label, theta), "y INT, n LONG, v ARRAY<DOUBLE>").collect()
    d = len(features) + 1
    sums: dict = {}
    for r in parts:
        n, v = sums.get(r["y"], (0, 0.0))
        sums[r["y"]] = (n + r["n"], v + np.asarray(r["v"], dtype=float))
    out = {}
    for cls, (n, v) in sums.items():
        mean = v / n
        g = np.zeros((DEGREE + 1, d))
        g[1:] = mean[DEGREE + 1:].reshape(DEGREE, d)
        out[int(cls)] = (n, mean[: DEGREE + 1], g)
    return out


def pair_objective(moments: dict, theta: np.ndarray, l2: float) -> tuple[float, np.ndarray]:
    """Mean pair loss + l2·‖w‖² and its gradient, from the class moments."""
    if 1 not in moments or 0 not in moments:
        raise ValueError("pairwise training needs both lapsed and active train rows")
    _, mp, gp = moments[1]
    _, mn, gn = moments[0]
    f = 0.0
    grad = np.zeros_like(theta)
    for k, c in enumerate(PAIR_LOSS_COEFFS):
        if c == 0.0:
            continue
        for a in range(k + 1):
            coef = c * comb(k, a) * (-1) ** (k - a)
            f += coef * mp[a] * mn[k - a]
            grad += coef * (gp[a] * mn[k - a] + mp[a] * gn[k - a])
    w = theta[1:]
    f += l2 * float(w @ w)
    grad[1:] += 2.0 * l2 * w
    return f, grad


def _lbfgs(fg, x0: np.ndarray, tol: float, max_iter: int, memory: int = 10):
    x = x0.copy()
    f, g = fg(x)
    S, Y = [], []
    it = 0
    for it in range(1, max_iter + 1):
        if np.linalg.norm(g) < tol:
            return x, f, g, it - 1, True
        q = g.copy()
        history = []
        for s, y in reversed(list(zip(S, Y))):
            rho = 1.0 / (y @ s)
            alpha = rho * (s @ q)
            q -= alpha * y
            history.append((rho, alpha, s, y))
        gamma = (S[-1] @ Y[-1]) / (Y[-1] @ Y[-1]) if S else 1.0 / max(np.linalg.norm(g), 1e-12)
        r = gamma * q
        for rho, alpha, s, y in reversed(history):
            beta = rho * (y @ r)
            r += s * (alpha - beta)
        direction = -r
        slope = g @ direction
        if slope >= 0:
            S, Y = [], []
            direction = -g / max(np.linalg.norm(g), 1e-12)
            slope = g @ direction
        step = 1.0
        while True:
            xn = x + step * direction
            fn, gn = fg(xn)
            if fn <= f + 1e-4 * step * slope or step < 1e-10:
                break
            step *= 0.5
        s, y = xn - x, gn - g
        if s @ y > 1e-14:
            S.append(s)
            Y.append(y)
            S, Y = S[-memory:], Y[-memory:]
        x, f, g = xn, fn, gn
    return x, f, g, it, bool(np.linalg.norm(g) < tol)


def fit_ranker(
    train: DataFrame,
    features: list[str],
    label: str = "label",
    l2: float = 0.1,
    tol: float = 1e-6,
    max_iter: int = 300,
) -> RankerWeights:
    """Fit the shared scorer by L-BFGS from zero weights; one aggregate per evaluation."""
    theta0 = np.zeros(len(features) + 1)
    rows = train.select(label, *features).persist(StorageLevel.MEMORY_AND_DISK)

    def fg(theta):
        return pair_objective(_class_moments(rows, features, label, theta), theta, l2)

    try:
        theta, f, g, iterations, converged = _lbfgs(fg, theta0, tol, max_iter)
    finally:
        rows.unpersist()
    log.info("ranker: objective %.8f, gradient norm %.2e after %d iterations", f, np.linalg.norm(g), iterations)
    if not converged:
        log.warning("ranker stopped at its round limit of %d iterations", max_iter)
    return RankerWeights(
        tuple(features), float(theta[0]), tuple(float(v) for v in theta[1:]), float(f), float(np.linalg.norm(g)), iterations, converged
    )


def pair_objective_at(train: DataFrame, features: list[str], weights: RankerWeights, label: str = "label", l2: float = 0.1) -> tuple[float, float]:
    """Objective and gradient norm of ``weights`` on ``train`` (for checks and reports)."""
    theta = np.array([weights.intercept, *weights.weights])
    f, g = pair_objective(_class_moments(train, features, label, theta), theta, l2)
    return f, float(np.linalg.norm(g))
