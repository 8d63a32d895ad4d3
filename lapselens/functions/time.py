"""Calendar arithmetic on naive timestamps.

Month shifts keep the clock time and clamp to the last day of the target
month (31 May minus one month is 30 April, same time), which is Spark's
``timestamp ± year-month interval``. Elapsed days are whole 24-hour periods,
not midnights crossed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; Catalyst folds it and pushes it to the scan."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")


def shift_months(ts: Column, months: int) -> Column:
    """``ts`` moved by ``months`` calendar months (negative moves back), in one step."""
    interval = F.make_ym_interval(F.lit(0), F.lit(abs(months)))
    return ts + interval if months >= 0 else ts - interval


def whole_days(start: Column, end: Column) -> Column:
    """Floor of the elapsed time from ``start`` to ``end`` in days (end ≥ start)."""
    return F.timestamp_diff("DAY", start, end)


def time_bucket(ts: Column, minutes: int) -> Column:
    """Index of the ``minutes``-wide slice of time holding ``ts``; increases with ts."""
    return F.floor(F.timestamp_diff("MINUTE", F.expr(EPOCH), ts) / F.lit(minutes)).cast("long")


def to_ntz(col: Column) -> Column:
    """Any date or timestamp column as TIMESTAMP_NTZ, keeping the wall-clock value."""
    return F.to_timestamp_ntz(F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
