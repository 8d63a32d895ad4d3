"""Column means and the centred scatter matrix in one distributed pass.

Each partition reduces its rows with NumPy to (count, mean, centred scatter)
and the driver merges the few partial results with the pairwise update of
Chan, Golub and LeVeque, which stays accurate when means are large next to
the spread. The driver receives one small summary per partition, never the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scatter:
    n: int
    mean: np.ndarray
    m2: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def population_variance(self) -> np.ndarray:
        return np.diag(self.m2) / self.n

    @property
    def sample_covariance(self) -> np.ndarray:
        return self.m2 / (self.n - 1)

    def merge(self, other: "Scatter") -> "Scatter":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        m2 = self.m2 + other.m2 + np.outer(delta, delta) * (self.n * other.n / n)
        return Scatter(n, mean, m2, np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    @property
    def constant(self) -> np.ndarray:
        """Columns whose values are all equal (exactly, from their extremes)."""
        return self.low == self.high


def _partition_scatter(columns: list[str]):
    """The per-partition reducer. It refers to NumPy and pandas only, so Python
    workers can run it without importing this package."""
    d = len(columns)

    def reduce(batches):
        n, mean, m2 = 0, np.zeros(d), np.zeros((d, d))
        low, high = np.full(d, np.inf), np.full(d, -np.inf)
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[columns].to_numpy(dtype=float)
            k = len(x)
            part_mean = x.mean(axis=0)
            centred = x - part_mean
            delta = part_mean - mean
            total = n + k
            m2 = m2 + centred.T @ centred + np.outer(delta, delta) * (n * k / total)
            mean = mean + delta * (k / total)
            n = total
            low, high = np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
        if n:
            yield pd.DataFrame(
                {"n": [n], "mean": [mean.tolist()], "m2": [m2.ravel().tolist()], "low": [low.tolist()], "high": [high.tolist()]}
            )

    return reduce


def empty(d: int) -> Scatter:
    return Scatter(0, np.zeros(d), np.zeros((d, d)), np.full(d, np.inf), np.full(d, -np.inf))


def scatter(df: DataFrame, columns: list[str]) -> Scatter:
    """Count, means, centred scatter matrix and extremes of ``columns``.

    Rows with a null in any of the columns are left out, so every statistic
    is over the same complete rows. Each partition sends the driver one row of sums.
    """
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop(how="any")
    schema = "n LONG, mean ARRAY<DOUBLE>, m2 ARRAY<DOUBLE>, low ARRAY<DOUBLE>, high ARRAY<DOUBLE>"
    d = len(columns)
    total = empty(d)
    for r in rows.mapInPandas(_partition_scatter(columns), schema).collect():
        part = Scatter(r["n"], np.asarray(r["mean"]), np.asarray(r["m2"]).reshape(d, d), np.asarray(r["low"]), np.asarray(r["high"]))
        total = total.merge(part)
    return total
