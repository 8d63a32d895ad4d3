"""Pair statistics from per-class moments.

The mean of a function of ``s⁺ - s⁻`` over every (positive, negative) pair
would need P·N rows. For scores in [0, 1] the pair difference d lies in
[-1, 1], where the pair loss ln(1 + e^(-d)) equals its Taylor polynomial to
about 1.4e-8. Expanding ``d^k`` binomially turns the all-pairs mean into sums
of products of per-class moments E[s^a], which one aggregate computes.
"""

from __future__ import annotations

from math import comb, log

from pyspark.sql import Column
from pyspark.sql import functions as F

# Taylor coefficients of ln(1 + e^(-d)) around 0, by power of d.
PAIR_LOSS_COEFFS = (
    log(2.0),
    -1.0 / 2.0,
    1.0 / 8.0,
    0.0,
    -1.0 / 192.0,
    0.0,
    1.0 / 2880.0,
    0.0,
    -17.0 / 645120.0,
    0.0,
    31.0 / 14515200.0,
    0.0,
    -691.0 / 3832012800.0,
)

DEGREE = len(PAIR_LOSS_COEFFS) - 1


def pair_loss_value(pos_moments: list[float], neg_moments: list[float]) -> float:
    """Mean pair loss from E⁺[s^a] and E⁻[s^b], a, b = 0..DEGREE (plain numbers)."""
    total = 0.0
    for k, c in enumerate(PAIR_LOSS_COEFFS):
        if c == 0.0:
            continue
        total += c * sum(comb(k, a) * pos_moments[a] * (-1) ** (k - a) * neg_moments[k - a] for a in range(k + 1))
    return total


def pair_loss_column(pos_moment: callable, neg_moment: callable) -> Column:
    """The same as a Column, given functions a -> Column for E⁺[s^a] and E⁻[s^a]."""
    total = F.lit(0.0)
    for k, c in enumerate(PAIR_LOSS_COEFFS):
        if c == 0.0:
            continue
        term = F.lit(0.0)
        for a in range(k + 1):
            coef = float(comb(k, a) * (-1) ** (k - a))
            term = term + F.lit(coef) * pos_moment(a) * neg_moment(k - a)
        total = total + F.lit(c) * term
    return total


def pair_loss_derivative_coeffs() -> list[float]:
    """Coefficients of the derivative of the pair-loss polynomial, by power."""
    return [k * c for k, c in enumerate(PAIR_LOSS_COEFFS)][1:]
