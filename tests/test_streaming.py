"""Streams fed in several files, stopped and restarted, end where batch jobs end."""

from __future__ import annotations

import os
import datetime as dt
from decimal import Decimal

import pytest

from lapselens.operators.baskets import basket_totals
from lapselens.operators.dedupe import dedupe_lines, merge_feed_into_log
from lapselens.sources.feed import validate_feed
from lapselens.sources.transactions import TXN_LINES_SCHEMA, bind_log
from lapselens.streaming import log_state
from lapselens.streaming.feed_ingest import FEED_SCHEMA, FeedIngest
from lapselens.streaming.io import run_to_end, stream_table

T0 = dt.datetime(2024, 1, 1, 9)


def _lines():
    # Line items made up for the test, in load order, with late and repeated deliveries.
    rows = []
    for i in range(60):
        cust = 1 if i % 3 else 2 + i % 4
        ts = T0 + dt.timedelta(days=i // 4, hours=i % 4)
        loaded = ts + dt.timedelta(days=10 if i % 7 == 0 else 0)  # some lines arrive late
        rows.append((1000 + i, cust, 500 + i // 2, ts, Decimal(i % 9) - Decimal("2.5"), 1, "P0000001", "x", 1, "S001", loaded))
    rows.append(rows[5])  # an exact copy delivered again
    rows.append((2000, None, 900, T0, Decimal("1.00"), 1, "P0000001", "x", 1, "S001", T0))  # card not read
    return sorted(rows, key=lambda r: r[-1])


def _write_files(spark, rows, folder, n_files):
    size = -(-len(rows) // n_files)
    for k in range(n_files):
        chunk = rows[k * size:(k + 1) * size]
        spark.createDataFrame(chunk, TXN_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return stream_table(spark, folder, TXN_LINES_SCHEMA, max_files_per_trigger=1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def staged(spark, scratch):
    rows = _lines()
    src = f"{scratch}/src"
    _write_files(spark, rows[:30], src, 2)
    return rows, src


def _finish(spark, rows, src):
    _write_files(spark, rows[30:], src, 3)


def test_stream_dedupe_restarts_without_loss_or_repeats(spark, scratch, staged):
    rows, src = staged
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    run_to_end(log_state.start_dedupe(stream_table(spark, src, TXN_LINES_SCHEMA, 1), out, cp))
    _finish(spark, rows, src)
    run_to_end(log_state.start_dedupe(stream_table(spark, src, TXN_LINES_SCHEMA, 1), out, cp))
    expected = dedupe_lines(spark.createDataFrame(rows, TXN_LINES_SCHEMA))
    assert _rows(log_state.read_dedupe(spark, out)) == _rows(expected)


def test_stream_totals_state_and_flags(spark, scratch, staged):
    rows, src = staged

    def run_all():
        for start, name in ((log_state.start_basket_totals, "totals"), (log_state.start_customer_receipts, "receipts"), (log_state.start_last_purchase, "last")):
            run_to_end(start(stream_table(spark, src, TXN_LINES_SCHEMA, 1), f"{scratch}/{name}", f"{scratch}/{name}-cp"))

    run_all()
    _finish(spark, rows, src)
    run_all()
    log = bind_log(spark.createDataFrame(rows, TXN_LINES_SCHEMA))
    got = log_state.basket_totals_log(spark, f"{scratch}/totals").current()
    assert _rows(got) == _rows(basket_totals(log))
    state = {r["customer_no"]: r for r in log_state.customer_state(log_state.receipts_log(spark, f"{scratch}/receipts").current()).collect()}
    one = [r for r in rows if r[1] == 1]
    assert state[1]["lines"] == len(one) and state[1]["baskets"] == len({r[2] for r in one})
    assert state[1]["spend"] == sum(r[4] for r in one)
    flags = {r["customer_no"]: r for r in log_state.churn_flags(log_state.last_purchase_log(spark, f"{scratch}/last").current()).collect()}
    hi = max(r[3] for r in rows if r[1] is not None)
    assert flags[1]["recency_days"] == (hi - max(r[3] for r in one)).days
    assert None not in flags


def test_feed_ingest_in_batches_equals_batch_merge(spark, scratch):
    t = dt.datetime(2024, 3, 1, 9)
    base = spark.createDataFrame([(1, 10, 100, t, Decimal("1.00"), 1, "P0000001", "tea", 1, "S001", t)], TXN_LINES_SCHEMA)
    # Delivered rows made up for the test: a correction, a bad row, and a file sent twice.
    deliveries = [
        [("f1.csv", 1, "1", "10", "100", "2024-03-01 09:00:00", "1.20", dt.datetime(2024, 3, 2))],
        [("f2.csv", 1, "2", "11", "101", "2024-03-01 10:00:00", "n/a", dt.datetime(2024, 3, 3)),
         ("f2.csv", 2, "3", "11", "101", "2024-03-01 10:00:00", "2.00", dt.datetime(2024, 3, 3))],
        [("f2.csv", 1, "2", "11", "101", "2024-03-01 10:00:00", "n/a", dt.datetime(2024, 3, 4)),
         ("f2.csv", 2, "3", "11", "101", "2024-03-01 10:00:00", "2.50", dt.datetime(2024, 3, 4))],
    ]
    src = f"{scratch}/feed"
    ingest = FeedIngest(spark, f"{scratch}/ingest")
    for k, rows in enumerate(deliveries):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        run_to_end(ingest.start(stream_table(spark, src, FEED_SCHEMA, 1)))
    all_rows = spark.createDataFrame([r for d in deliveries for r in d], FEED_SCHEMA)
    expected = merge_feed_into_log(base, validate_feed(all_rows))
    assert _rows(ingest.merged_log(base)) == _rows(expected)
    assert ingest.quarantine().count() == 2
    assert {r["line_id"]: r["item_net_amount"] for r in ingest.merged_log(base).collect()} == {1: Decimal("1.20"), 3: Decimal("2.50")}


@pytest.mark.parametrize("name", ["stream_dedupe_lines", "stream_basket_totals", "stream_customer_state", "stream_churn_flags"])
def test_jobs_go_on_where_they_stopped(spark, data_dir, scratch, name):
    from lapselens.plans import stream_jobs

    job = getattr(stream_jobs, name)
    lines = spark.read.parquet(f"{data_dir}/sf0.001/txn_lines.parquet")
    early = "pmod(line_id, 3) > 0"
    lines.where(early).coalesce(1).write.parquet(f"{scratch}/grown/txn_lines.parquet")
    job(spark, f"{scratch}/grown").count()
    folder = stream_jobs.run_folder(spark, "any", f"{scratch}/grown/txn_lines.parquet")
    lines.where(f"NOT {early}").coalesce(1).write.parquet(f"{scratch}/more")
    (added,) = [f for f in os.listdir(f"{scratch}/more") if f.startswith("part-")]
    os.link(f"{scratch}/more/{added}", f"{scratch}/grown/txn_lines.parquet/part-99999-later.parquet")
    assert stream_jobs.run_folder(spark, "any", f"{scratch}/grown/txn_lines.parquet") == folder
    twice = sorted(map(str, job(spark, f"{scratch}/grown").collect()))
    assert twice == sorted(map(str, job(spark, f"{data_dir}/sf0.001").collect()))
