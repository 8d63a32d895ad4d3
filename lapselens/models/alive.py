"""How likely each customer is still a customer, from the times of its visits alone.

A customer buys at random at its own rate per day and, right after each visit,
leaves for good with its own chance. Rates are gamma distributed over the
customers (shape ``r``, rate ``alpha``), chances beta distributed (``a``, ``b``).
Three numbers of a customer carry all that the model needs: its repeat visits,
the days from first to last visit, and the days from first visit to the end of
the log. So it also covers customers too new or too quiet for the churn models.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselens.config import Roles
from lapselens.functions.time import ntz_literal
from lapselens.operators.baskets import distinct_visits
from lapselens.operators.windows import Bounds

DAY = 86_400_000_000  # microseconds
#: Parameters are searched between exp(-REACH) and exp(REACH), as the best ones can lie at infinity.
REACH = 12.0


@dataclass(frozen=True)
class AliveModel:
    r: float
    alpha: float
    a: float
    b: float

    def probability(self) -> Column:
        """Chance that a customer has not left, from ``repeats``, ``span_days`` and ``age_days``."""
        x = F.col("repeats")
        silence = F.log((F.col("age_days") + self.alpha) / (F.col("span_days") + self.alpha))
        return 1 / (1 + self.a / (x + self.b) * F.exp(silence * (x + self.r)))


def visit_history(log: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Per customer: ``repeats``, ``span_days`` and ``age_days``."""
    hi = ntz_literal(Bounds.of(log, roles).hi)
    times = distinct_visits(log, roles).groupBy(roles.customer).agg(
        (F.count(F.lit(1)) - 1).alias("repeats"), F.min("visit_ts").alias("first"), F.max("visit_ts").alias("last")
    )
    return times.select(
        roles.customer,
        "repeats",
        (F.timestamp_diff("MICROSECOND", F.col("first"), F.col("last")) / DAY).alias("span_days"),
        (F.timestamp_diff("MICROSECOND", F.col("first"), hi) / DAY).alias("age_days"),
    )


def _summed(points: np.ndarray):
    """Sums a task's log likelihood at each of ``points`` (rows of r, alpha, a, b)."""

    def log_gamma(z):
        """Stirling's series, after moving small arguments up by eight."""
        up = z + 8
        product = z * (z + 1) * (z + 2) * (z + 3) * (z + 4) * (z + 5) * (z + 6) * (z + 7)
        series = 1 / (12 * up) - 1 / (360 * up**3) + 1 / (1260 * up**5) - 1 / (1680 * up**7)
        return (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + series - np.log(product)

    def sums(batches):
        total, n = np.zeros(len(points)), 0
        for rows in batches:
            x, s, t = (rows[c].to_numpy(dtype=float) for c in ("repeats", "span_days", "age_days"))
            n += len(x)
            for i, (r, alpha, a, b) in enumerate(points):
                bought = log_gamma(r + x) - log_gamma(r) + r * np.log(alpha)
                stayed = log_gamma(b + x) - log_gamma(b) - log_gamma(a + b + x) + log_gamma(a + b) - np.log(a + b + x)
                here = np.log(b + x) - (r + x) * np.log(alpha + t)
                gone = np.log(a) - (r + x) * np.log(alpha + s)
                total[i] += (bought + stayed + np.logaddexp(here, gone)).sum()
        yield pd.DataFrame({"at": np.arange(len(points)), "total": total, "n": n})

    return sums


def log_likelihood(history: DataFrame, points: np.ndarray) -> np.ndarray:
    """Mean log likelihood of all customers at each point, from one pass."""
    parts = history.select("repeats", "span_days", "age_days").mapInPandas(_summed(points), "at INT, total DOUBLE, n LONG")
    sums = parts.groupBy("at").agg((F.sum("total") / F.sum("n")).alias("mean")).orderBy("at").collect()
    return np.array([row["mean"] for row in sums])


def fit_alive(history: DataFrame, passes: int = 100, tolerance: float = 1e-10) -> AliveModel:
    """The parameters under which the visits of all customers are likeliest.

    Newton's method on the logarithms of the parameters. Each pass over
    ``history``, which should be stored, sums the likelihood at a point and its
    neighbours; their differences give slope and curvature. The driver sees these sums only.
    """
    first = history.agg(F.sum("repeats").alias("x"), F.sum("age_days").alias("t")).first()
    if first["x"] is None:
        raise ValueError("there are no customers to fit")
    best = np.log([1.0, max(first["t"], 1.0) / max(first["x"], 1), 1.0, 4.0])
    h, unit = 1e-3, np.eye(4)
    pairs = [(i, j) for i in range(4) for j in range(i)]
    around = [np.zeros(4), *unit, *-unit, *[p * unit[i] + q * unit[j] for i, j in pairs for p in (1, -1) for q in (1, -1)]]
    value, step = -np.inf, np.zeros(4)
    for _ in range(passes):
        point = np.clip(best + step, -REACH, REACH)
        f = log_likelihood(history, np.exp(point + h * np.array(around)))
        if f[0] > value:
            gain, value, best = f[0] - value, f[0], point
            slope = (f[1:5] - f[5:9]) / (2 * h)
            curve = np.diag((f[1:5] - 2 * f[0] + f[5:9]) / h**2)
            for (i, j), (pp, pm, mp, mm) in zip(pairs, f[9:].reshape(-1, 4)):
                curve[i, j] = curve[j, i] = (pp - pm - mp + mm) / (4 * h**2)
            bends, ways = np.linalg.eigh(curve)
            # Uphill in every direction, also where the surface bends the wrong way, and never far at once.
            step = ways @ (ways.T @ slope / np.maximum(np.abs(bends), 1e-6))
            step *= min(1.0, 2 / max(np.abs(step).max(), 1e-300))
            if gain < tolerance:
                break
        else:
            step = step / 4
            if np.abs(step).max() < 1e-6:
                break
    return AliveModel(*(float(v) for v in np.exp(best)))


def parameter_table(model: AliveModel, history: DataFrame) -> DataFrame:
    """The fitted parameters as a table of one row."""
    return history.sparkSession.createDataFrame(pd.DataFrame([astuple(model)], columns=["r", "alpha", "a", "b"]))
