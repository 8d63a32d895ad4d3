"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("txn_lines", "feed_rows", "scored_customers", "orders", "lineitem", "events")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:  # DuckDB's frames hold dates as timestamps
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def compare_frames(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and an expected pandas frame (empty when equal)."""
    got = spark_df.toPandas()
    problems = []
    missing = [c for c in expected.columns if c not in got.columns]
    if missing:
        return [f"columns missing from the result: {missing}"]
    cols = list(expected.columns)
    g, e = _rows(got, cols), _rows(expected, cols)
    if len(g) != len(e):
        problems.append(f"row count {len(g)} != expected {len(e)}")
        return problems
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(cols, rg, re_):
            if not _close(a, b, rel, abs_):
                problems.append(f"row {i} column {c}: {a!r} != {b!r}")
                if len(problems) > 10:
                    return problems
    return problems
