"""Time bounds of a log and the three windows cut from it.

All windows hang off the log's own earliest (``lo``) and latest (``hi``) sale
time. The bounds are one small aggregate; once known they become literal
cutoffs, so Catalyst pushes each window's time filter into the Parquet scan
(row groups and date partitions outside the window are skipped).

- history: ``ts <= hi - months`` (training features)
- label: ``ts > hi - months`` (labels; the complement of history)
- predict: ``ts >= lo + months`` (features for scoring; overlaps both)
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselens.config import Roles
from lapselens.functions.time import ntz_literal, shift_months


def date_bounds(log: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """One row: ``lo`` and ``hi``, the earliest and latest sale time."""
    return log.agg(F.min(roles.ts).alias("lo"), F.max(roles.ts).alias("hi"))


@dataclass(frozen=True)
class Bounds:
    """The log's time range, known on the driver as two scalars."""

    lo: dt.datetime
    hi: dt.datetime

    @classmethod
    def of(cls, log: DataFrame, roles: Roles = Roles()) -> "Bounds":
        row = date_bounds(log, roles).first()
        if row is None or row["lo"] is None:
            raise ValueError("the log is empty: no row has a customer, basket and time")
        return cls(row["lo"], row["hi"])

    @property
    def lo_col(self) -> Column:
        return ntz_literal(self.lo)

    @property
    def hi_col(self) -> Column:
        return ntz_literal(self.hi)

    def hi_minus(self, months: int) -> Column:
        """``hi`` moved back ``months`` calendar months in one step."""
        return shift_months(self.hi_col, -months)

    def lo_plus(self, months: int) -> Column:
        return shift_months(self.lo_col, months)


def resolve_bounds(log: DataFrame, roles: Roles, bounds: Bounds | None) -> Bounds:
    return bounds if bounds is not None else Bounds.of(log, roles)


def history_window(log: DataFrame, months: int = 1, roles: Roles = Roles(), bounds: Bounds | None = None) -> DataFrame:
    """Rows up to ``months`` before the latest sale."""
    b = resolve_bounds(log, roles, bounds)
    return log.where(F.col(roles.ts) <= b.hi_minus(months))


def label_window(log: DataFrame, months: int = 1, roles: Roles = Roles(), bounds: Bounds | None = None) -> DataFrame:
    """Rows in the last ``months`` of the log."""
    b = resolve_bounds(log, roles, bounds)
    return log.where(F.col(roles.ts) > b.hi_minus(months))


def predict_window(log: DataFrame, months: int = 1, roles: Roles = Roles(), bounds: Bounds | None = None) -> DataFrame:
    """Rows from ``months`` after the earliest sale on."""
    b = resolve_bounds(log, roles, bounds)
    return log.where(F.col(roles.ts) >= b.lo_plus(months))
