"""Receipts and visits.

A receipt total is the exact sum of its lines per (customer, time, receipt):
a receipt with lines at two times gives two totals. A visit is one
(customer, receipt) at the receipt's earliest time; with global scope a
receipt number is one visit owned by the customer of its earliest line.
The gap series is the whole days between consecutive visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.config import Roles
from lapselens.functions.time import whole_days
from lapselens.operators.ordering import series_positions


def basket_totals(log: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """One row per (customer, time, receipt) with ``basket`` = exact sum of amounts.

    Nulls are ignored and an all-null receipt totals 0. The aggregate is
    combined map-side, so only receipt-level rows cross the shuffle.
    """
    return log.groupBy(roles.customer, roles.ts, roles.basket).agg(
        F.coalesce(F.sum(roles.amount), F.lit(0).cast(log.schema[roles.amount].dataType)).alias("basket")
    ).select(
        roles.customer,
        roles.ts,
        roles.basket,
        F.col("basket").cast(_sum_type(log, roles)).alias("basket"),
    )


def _sum_type(log: DataFrame, roles: Roles):
    return log.select(F.sum(roles.amount)).schema[0].dataType


def distinct_visits(log: DataFrame, roles: Roles = Roles(), scope: str = "customer", within: tuple[str, ...] = ()) -> DataFrame:
    """One row per visit: (customer, receipt, ``visit_ts``).

    ``scope="customer"``: every (customer, receipt) pair is a visit at its
    earliest time. ``scope="global"``: each receipt number is a single visit,
    owned by its earliest line by (time, customer). Columns named in ``within``
    keep visits apart as well (for example by time window).
    """
    if scope == "customer":
        return log.groupBy(*within, roles.customer, roles.basket).agg(F.min(roles.ts).alias("visit_ts"))
    if scope == "global":
        first = F.min_by(F.struct(roles.ts, roles.customer), F.struct(roles.ts, roles.customer))
        return (
            log.groupBy(*within, roles.basket)
            .agg(first.alias("_first"))
            .select(
                *within,
                F.col(f"_first.{roles.customer}").alias(roles.customer),
                roles.basket,
                F.col(f"_first.{roles.ts}").alias("visit_ts"),
            )
        )
    raise ValueError(f"scope must be 'customer' or 'global', not {scope!r}")


def visit_gap_series(visits: DataFrame, roles: Roles = Roles(), bucket_minutes: int = 60) -> DataFrame:
    """Visits with ``previous_visit``, ``visits`` (whole days) and ``r`` (1 = newest).

    The oldest visit of each customer is kept with null gap; callers drop it.
    """
    pos = series_positions(visits, roles.customer, "visit_ts", roles.basket, bucket_minutes, with_previous=True)
    return pos.select(
        roles.customer,
        roles.basket,
        "visit_ts",
        F.col("prev_ts").alias("previous_visit"),
        whole_days(F.col("prev_ts"), F.col("visit_ts")).alias("visits"),
        "r",
    )


def visit_gaps(log: DataFrame, roles: Roles = Roles(), scope: str = "customer", bucket_minutes: int = 60) -> DataFrame:
    """Whole days since each customer's previous visit, one row per visit but the first."""
    series = visit_gap_series(distinct_visits(log, roles, scope), roles, bucket_minutes)
    return series.where(F.col("previous_visit").isNotNull()).select(
        roles.customer, roles.basket, "visit_ts", "previous_visit", "visits"
    )
