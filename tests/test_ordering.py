"""Series positions computed in time slices agree with a plain sort."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapselens.operators.ordering import series_positions, sliced_running_sums

START = dt.datetime(2024, 1, 1)


def _brute(rows):
    by_key = {}
    for k, t, b in rows:
        by_key.setdefault(k, []).append((t, b))
    out = {}
    for k, items in by_key.items():
        items.sort()
        n = len(items)
        for i, (t, b) in enumerate(items):
            prev = items[i - 1][0] if i > 0 else None
            out[(k, b)] = (n - i, prev)
    return out


def _check(spark, rows, minutes):
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, b long").repartition(3)
    got = {(r.k, r.b): (r.r, r.prev_ts) for r in series_positions(df, "k", "ts", "b", minutes, with_previous=True).collect()}
    assert got == _brute(rows)


def test_hot_key_spans_many_slices(spark):
    rng = random.Random(7)
    rows, seen = [], set()
    for i in range(3000):
        k = 1 if i % 3 else rng.randint(2, 40)
        t = START + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        b = i
        rows.append((k, t, b))
        seen.add(b)
    # ties on time within a key, broken by the receipt number
    rows += [(1, START, 100000 + j) for j in range(5)]
    _check(spark, rows, minutes=60)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 4), st.integers(0, 5000)),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([1, 7, 60, 1440]),
)
def test_random_series(spark, items, minutes):
    rows = [(k, START + dt.timedelta(minutes=m), i) for i, (k, m) in enumerate(items)]
    _check(spark, rows, minutes)


def test_running_sums_of_one_group_are_shared_by_tasks(spark):
    rows = spark.range(20_000).select(F.lit("a").alias("feature"), (F.col("id") * 0.5).alias("value"), F.lit(1).alias("n"))
    found = sliced_running_sums(rows, ["feature"], "value", ["n"]).withColumn("task", F.spark_partition_id())
    assert found.where("upto_n <> value * 2 + 1").count() == 0
    sizes = [r["count"] for r in found.groupBy("task").count().collect()]
    assert sum(sizes) == 20_000
    assert max(sizes) < 10_000, sizes
