"""Z-scores and principal components fitted on the train split.

Fitting reads only the train rows, in one distributed pass that returns the
column means, extremes and centred scatter matrix (``functions.moments``);
everything else is model-sized arithmetic on the driver. Applying the fit is
a projection with literal coefficients that runs inside whole-stage code
generation. Rows of other splits never influence the fitted values.

- standardize: (x - mean) / population deviation; a constant column (its
  minimum equals its maximum) has deviation 1.
- PCA: eigenvectors of the sample covariance of the standardized train rows,
  in decreasing eigenvalue, each signed so its largest-magnitude loading is
  positive (the first such column on an exact tie). The covariance of the
  z-scores is the raw scatter divided by the deviations, so the scaler and
  the axes come out of the same pass. Components are the centred z-scores
  projected on the axes; the train mean of a z-score is 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.functions.moments import Scatter, scatter


@dataclass(frozen=True)
class Standardizer:
    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def from_scatter(cls, columns: list[str], sc: Scatter) -> "Standardizer":
        if sc.n == 0:
            raise ValueError("no train rows to fit the standardizer on")
        dev = np.sqrt(np.maximum(sc.population_variance, 0.0))
        dev = np.where(sc.constant | (dev == 0), 1.0, dev)
        return cls(tuple(columns), tuple(float(m) for m in sc.mean), tuple(float(s) for s in dev))

    @classmethod
    def fit(cls, train: DataFrame, columns: list[str]) -> "Standardizer":
        return cls.from_scatter(columns, scatter(train, columns))

    def expressions(self) -> list[Column]:
        return [
            ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c)
            for c, m, s in zip(self.columns, self.means, self.deviations)
        ]

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return df.select(*keep, *self.expressions())


@dataclass(frozen=True)
class PrincipalAxes:
    columns: tuple[str, ...]
    center: tuple[float, ...]
    axes: tuple[tuple[float, ...], ...]
    variance_share: tuple[float, ...]
    singular_values: tuple[float, ...]
    n_rows: int

    @classmethod
    def from_scatter(cls, columns: list[str], sc: Scatter, k: int) -> "PrincipalAxes":
        n = sc.n
        if k > len(columns):
            raise ValueError(f"{k} components requested from {len(columns)} columns")
        if n < k or n < 2:
            raise ValueError(f"{n} train rows cannot give {k} principal components (need at least {max(k, 2)})")
        values, vectors = np.linalg.eigh(sc.sample_covariance)
        values = np.maximum(values, 0.0)
        order = np.argsort(-values, kind="stable")
        total = float(values.sum())
        axes, shares, singular = [], [], []
        for j in order[:k]:
            axis = vectors[:, j]
            size = np.abs(axis)
            lead = int(np.flatnonzero(np.isclose(size, size.max(), rtol=0, atol=1e-12))[0])
            if axis[lead] < 0:
                axis = -axis
            axes.append(tuple(float(v) for v in axis))
            shares.append(float(values[j] / total) if total > 0 else 0.0)
            singular.append(math.sqrt((n - 1) * float(values[j])))
        return cls(tuple(columns), tuple(float(m) for m in sc.mean), tuple(axes), tuple(shares), tuple(singular), n)

    @classmethod
    def fit(cls, train: DataFrame, columns: list[str], k: int) -> "PrincipalAxes":
        """Axes of ``train`` as given (already standardized, if wanted)."""
        return cls.from_scatter(columns, scatter(train, columns), k)

    def expressions(self, prefix: str = "pc_") -> list[Column]:
        out = []
        for j, axis in enumerate(self.axes, start=1):
            terms = [(F.col(c) - F.lit(m)) * F.lit(w) for c, m, w in zip(self.columns, self.center, axis)]
            total = terms[0]
            for t in terms[1:]:
                total = total + t
            out.append(total.alias(f"{prefix}{j}"))
        return out

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return df.select(*keep, *self.expressions())

    def variance_table(self, spark) -> DataFrame:
        rows, cum = [], 0.0
        for j, (share, sv) in enumerate(zip(self.variance_share, self.singular_values), start=1):
            cum += share
            rows.append((j, share, cum, sv))
        return spark.createDataFrame(
            rows, "component INT, variance_share DOUBLE, cumulative_share DOUBLE, singular_value DOUBLE"
        )


def scaler_and_axes(columns: list[str], sc: Scatter, k: int | None, standardize: bool = True) -> tuple[Standardizer | None, PrincipalAxes | None]:
    """Standardizer and principal axes (of the standardized rows) from one scatter summary."""
    scaler = Standardizer.from_scatter(columns, sc) if standardize else None
    if not k:
        return scaler, None
    if scaler is None:
        return None, PrincipalAxes.from_scatter(columns, sc, k)
    dev = np.asarray(scaler.deviations)
    z = Scatter(sc.n, np.zeros(len(columns)), sc.m2 / np.outer(dev, dev), sc.low, sc.high)
    return scaler, PrincipalAxes.from_scatter(columns, z, k)


def projection_table(spark: SparkSession, columns: list[str], scaler: Standardizer | None, axes: PrincipalAxes | None) -> DataFrame:
    """One row per feature: what scales it, and its loading on every axis. Enough to project new rows."""
    rows = [
        (
            c,
            i,
            *((scaler.means[i], scaler.deviations[i]) if scaler else (None, None)),
            *((axes.center[i], [axis[i] for axis in axes.axes]) if axes else (None, None)),
        )
        for i, c in enumerate(columns)
    ]
    return spark.createDataFrame(rows, "feature STRING, position INT, mean DOUBLE, deviation DOUBLE, center DOUBLE, loadings ARRAY<DOUBLE>")


def from_projection_table(table: DataFrame) -> tuple[Standardizer | None, PrincipalAxes | None]:
    """The scaler and axes that :func:`projection_table` wrote (without their variance shares)."""
    rows = sorted(table.collect(), key=lambda r: r["position"])
    names = tuple(r["feature"] for r in rows)
    scaled, rotated = rows[0]["mean"] is not None, rows[0]["loadings"] is not None
    scaler = Standardizer(names, tuple(r["mean"] for r in rows), tuple(r["deviation"] for r in rows)) if scaled else None
    axes = PrincipalAxes(names, tuple(r["center"] for r in rows), tuple(zip(*(r["loadings"] for r in rows))), (), (), 0) if rotated else None
    return scaler, axes


def fit_scaler_and_axes(train: DataFrame, columns: list[str], k: int | None) -> tuple[Standardizer, PrincipalAxes | None]:
    """Standardizer and principal axes of the standardized rows, from one pass over ``train``."""
    return scaler_and_axes(columns, scatter(train, columns), k)
