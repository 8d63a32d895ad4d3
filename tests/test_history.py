"""The stored log: every version stays what it was, and only changes take up space."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import compare_frames
from lapselens.operators.dedupe import dedupe_lines, merge_feed_into_log
from lapselens.plans.jobs import feed_rows, raw_txn_lines
from lapselens.sources.feed import validate_feed
from lapselens.sources.history import LogHistory
from lapselens.sources.store import TableMissing, TableStore


def same_rows(a, b) -> bool:
    return not compare_frames(a, b.toPandas())


def files(folder: str) -> list[str]:
    return sorted(os.path.join(at, name) for at, _, names in os.walk(folder) for name in names)


def test_versions_equal_repeated_merges(spark, data_dir, scratch):
    tables = f"{data_dir}/odd" if os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/sf0.001"
    log, accepted = raw_txn_lines(spark, tables), validate_feed(feed_rows(spark, tables))
    history = LogHistory(TableStore(spark, scratch))
    with pytest.raises(TableMissing):
        history.read()
    with pytest.raises(TableMissing):
        history.load_months(accepted)
    history.start(log)
    assert history.latest() == 0 and same_rows(history.read(), dedupe_lines(log))

    # The first three months arrive, later the rest: two loads with several versions each.
    months = [r[0] for r in accepted.select(F.trunc("received_at", "month").alias("m")).distinct().orderBy("m").collect()]
    history.load_months(accepted.where(F.trunc("received_at", "month") <= F.lit(months[2])))
    assert history.latest() == 3
    early = {path: os.path.getmtime(path) for path in files(scratch)}
    open_reader = history.read(2)
    os.makedirs(f"{scratch}/log/load_00002/v00000001")  # a load that stopped before its commit
    history.load_months(accepted)
    assert history.latest() == len(months)
    assert all(os.path.getmtime(path) == at for path, at in early.items())
    for version in (1, 2, 3, 5, len(months)):
        arrived = accepted.where(F.trunc("received_at", "month") <= F.lit(months[version - 1]))
        assert same_rows(history.read(version), merge_feed_into_log(log, arrived)), version
    assert same_rows(open_reader, history.read(2)) and same_rows(history.read(), history.read(len(months)))

    # The summary equals what the full versions hold, and a rerun stores nothing.
    told = {r["version"]: r for r in history.summary().collect()}
    for version in (0, 3, len(months)):
        lines, amount = history.read(version).agg(F.count("*"), F.sum("item_net_amount")).first()
        assert (told[version]["lines"], told[version]["amount"]) == (lines, amount)
    before = files(scratch)
    history.start(log)
    history.load_months(accepted)
    assert files(scratch) == before


def test_line_delivered_and_then_changed(spark, scratch):
    """A new line, its correction two months later, and a resent line that stays equal."""
    log = spark.sql(
        """SELECT 1L AS line_id, 7L AS customer_no, 70L AS basket_id, TIMESTAMP_NTZ'2024-01-01 10:00:00' AS transaction_date,
           CAST(NULL AS DECIMAL(18,2)) AS item_net_amount, 1 AS line_no, 'p' AS product_code, 'd' AS product_desc, 2 AS quantity, 's' AS store_code,
           TIMESTAMP_NTZ'2024-01-02 00:00:00' AS loaded_at"""
    )
    feed = spark.sql(
        """SELECT 'f' AS file_name, n AS row_no, TIMESTAMP_NTZ'2024-01-31 23:59:59' + make_ym_interval(0, m) AS received_at, id AS line_id,
           7L AS customer_no, 70L AS basket_id, TIMESTAMP_NTZ'2024-01-01 10:00:00' AS transaction_date, CAST(a AS DECIMAL(18,2)) AS item_net_amount
           FROM VALUES (1, 0, 2L, 5.00), (2, 2, 2L, 6.50), (3, 2, 1L, NULL) AS t(n, m, id, a)"""
    )
    history = LogHistory(TableStore(spark, scratch))
    history.start(log.union(log))
    history.load_months(feed)
    rows = [tuple(r)[2:] for r in history.summary().orderBy("version").collect()]
    assert [tuple(map(float, r)) for r in rows] == [(1, 1, 0, 0), (2, 1, 0, 5), (2, 0, 1, 6.5)]
    kept = history.read(2).where("line_id = 1").first()
    assert kept["product_code"] == "p" and kept["loaded_at"].month == 3
    assert history.read(1).where("line_id = 2").first()["item_net_amount"] == 5
