"""A customer holding most rows, in many time slices with tied times, profiles exactly."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pandas as pd

from compare import compare_frames
from lapselens.operators.series import series_profile
from lapselens.plans.statements import SERIES_PROFILE_SQL
from lapselens.sources.transactions import TXN_LINES_SCHEMA, bind_log


def _rows():
    # Line items made up for the test: customer 1 stands for a house account.
    rng = random.Random(11)
    start = dt.datetime(2024, 3, 1, 7)
    rows, line = [], 0
    for receipt in range(1500):
        hot = receipt % 10 != 0
        customer = 1 if hot else 100 + receipt % 7
        ts = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 6))
        if hot and receipt % 5 == 0:
            ts = start + dt.timedelta(hours=30)  # many receipts at one tied time
        for _ in range(rng.randint(1, 3)):
            line += 1
            amount = Decimal(rng.randint(-200, 5000)) / 100
            rows.append((line, customer, 10_000 + receipt, ts, amount, 1, "P0000001", None, 1, "S001", ts))
    return rows


def test_hot_customer_profiles_match_plain_sql(spark):
    rows = _rows()
    log = bind_log(spark.createDataFrame(rows, TXN_LINES_SCHEMA).repartition(5))
    frame = pd.DataFrame(rows, columns=[f.name for f in TXN_LINES_SCHEMA.fields])
    con = duckdb.connect()
    con.register("raw", frame)
    con.execute("CREATE VIEW txn_lines AS SELECT * REPLACE (CAST(item_net_amount AS DECIMAL(18,2)) AS item_net_amount) FROM raw")
    expected = con.execute(SERIES_PROFILE_SQL).df()
    problems = compare_frames(series_profile(log), expected)
    assert not problems, problems
