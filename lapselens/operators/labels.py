"""Churn and lifetime-value labels from the label window.

For every customer who bought in the last ``months`` of the log: ``clv`` is
the spend there (refunds subtract, no discounting), ``last_purchase`` the
latest sale there, ``recency_days`` the whole days from it to the log's
latest sale, and ``churned`` is 1 when that recency reaches ``churn_days``.
``active = 1 - churned``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.config import Horizon, Roles
from lapselens.functions.time import whole_days
from lapselens.operators.windows import Bounds, label_window, resolve_bounds


def _label_aggregates(rows: DataFrame, roles: Roles, bounds: Bounds, churn_days: int, amount: str) -> DataFrame:
    recency = whole_days(F.col("last_purchase"), bounds.hi_col)
    active = F.when(recency < churn_days, F.lit(1)).otherwise(F.lit(0))
    return (
        rows.groupBy(roles.customer)
        .agg(
            F.max(roles.ts).alias("last_purchase"),
            F.coalesce(F.sum(amount), F.lit(0)).cast("double").alias("clv"),
        )
        .select(
            roles.customer,
            "last_purchase",
            recency.alias("recency_days"),
            active.alias("active"),
            (F.lit(1) - active).alias("churned"),
            "clv",
        )
    )


def clv_label(log: DataFrame, horizon: Horizon = Horizon(), roles: Roles = Roles(), bounds: Bounds | None = None) -> DataFrame:
    """Customer and ``clv``: spend in the label window."""
    b = resolve_bounds(log, roles, bounds)
    rows = label_window(log, horizon.months, roles, b)
    return rows.groupBy(roles.customer).agg(F.coalesce(F.sum(roles.amount), F.lit(0)).cast("double").alias("clv"))


def churn_label(log: DataFrame, horizon: Horizon = Horizon(), roles: Roles = Roles(), bounds: Bounds | None = None) -> DataFrame:
    """Customer, ``last_purchase``, ``recency_days``, ``active``, ``churned``."""
    b = resolve_bounds(log, roles, bounds)
    labels = _label_aggregates(label_window(log, horizon.months, roles, b), roles, b, horizon.churn_days, roles.amount)
    return labels.select(roles.customer, "last_purchase", "recency_days", "active", "churned")


def customer_labels(
    log: DataFrame,
    horizon: Horizon = Horizon(),
    roles: Roles = Roles(),
    bounds: Bounds | None = None,
    receipts: DataFrame | None = None,
) -> DataFrame:
    """Customer, ``active``, ``churned`` and ``clv`` in one aggregate over the label window.

    With ``receipts`` (receipt totals of ``log``) the labels come from them:
    the latest receipt time is the latest sale, and totals sum to the spend.
    """
    b = resolve_bounds(log, roles, bounds)
    if receipts is not None:
        rows, amount = receipts.where(F.col(roles.ts) > b.hi_minus(horizon.months)), "basket"
    else:
        rows, amount = label_window(log, horizon.months, roles, b), roles.amount
    labels = _label_aggregates(rows, roles, b, horizon.churn_days, amount)
    return labels.select(roles.customer, "active", "churned", "clv")


def label_horizon_sweep(
    log: DataFrame,
    months: tuple[int, ...] = (1, 2, 3),
    churn_days: int = 14,
    roles: Roles = Roles(),
    bounds: Bounds | None = None,
) -> DataFrame:
    """Labels for several horizons from one scan of the widest label window.

    Windows are nested, so each row of the widest window is tagged with every
    horizon whose window holds it and one aggregate keyed by
    (months, customer) computes all of them.
    """
    b = resolve_bounds(log, roles, bounds)
    ts = F.col(roles.ts)
    widest = max(months)
    tags = F.array_compact(F.array(*[F.when(ts > b.hi_minus(m), F.lit(m)) for m in sorted(months)]))
    rows = log.where(ts > b.hi_minus(widest)).select(
        roles.customer, roles.ts, roles.amount, F.explode(tags).alias("months")
    )
    recency = whole_days(F.col("last_purchase"), b.hi_col)
    active = F.when(recency < churn_days, F.lit(1)).otherwise(F.lit(0))
    return (
        rows.groupBy("months", roles.customer)
        .agg(
            F.max(roles.ts).alias("last_purchase"),
            F.coalesce(F.sum(roles.amount), F.lit(0)).cast("double").alias("clv"),
        )
        .select(
            F.col("months").cast("int").alias("months"),
            roles.customer,
            active.alias("active"),
            (F.lit(1) - active).alias("churned"),
            "clv",
        )
    )
