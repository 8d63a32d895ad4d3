"""Joins of per-customer tables.

All customer-level tables here come out of aggregates hash-partitioned on
the customer, so these equi-joins line up partitions and need no shuffle of
their own. Sizes grow with the customer count, so the joins are pinned to
sort-merge joins: nothing whose size grows with the data is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def merge_features(tables: list[DataFrame], key: str | list[str]) -> DataFrame:
    """Inner equi-join of several tables on ``key``."""
    if not tables:
        raise ValueError("nothing to merge")
    return reduce(lambda left, right: left.join(right.hint("merge"), key, "inner"), tables)


def join_fill_zero(left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner", fill: dict | None = None) -> DataFrame:
    """Equi-join, then replace nulls from the missing side.

    ``how="inner"`` keeps matching keys only; ``how="left"`` keeps every row of
    ``left`` and fills the columns of ``right`` with ``fill`` (0 by default).
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    keys = [key] if isinstance(key, str) else list(key)
    joined = left.join(right.hint("merge"), keys, how)
    if how == "left":
        right_cols = [c for c in right.columns if c not in keys]
        values = fill if fill is not None else {c: 0 for c in right_cols}
        joined = joined.na.fill(values)
    return joined
