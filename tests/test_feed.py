"""Feed validation rules, quarantine reasons and the upsert laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapselens.operators.dedupe import dedupe_lines, merge_feed_into_log
from lapselens.sources.feed import feed_file_summary, feed_rejects, validate_feed
from lapselens.sources.transactions import TXN_LINES_SCHEMA

FEED_SCHEMA = "file_name string, row_no int, line_id string, customer_no string, basket_id string, transaction_date string, item_net_amount string, received_at timestamp_ntz"
R1 = dt.datetime(2024, 3, 2, 4, 0)
R2 = dt.datetime(2024, 3, 3, 4, 0)

# Delivered rows made up for the test, with the kinds of damage seen in store files.
CASES = [
    (("1", "10", "100", "2024-03-01 10:00:00", "5.50"), None),
    ((" 2\t", "10", "100", "2024-03-01 10:00:00.123456", "-3"), None),
    (("3", "10", "100", "2024-03-01 10:00:00", "7.1"), None),
    (("", "10", "100", "2024-03-01 10:00:00", "1.00"), "line_id"),
    (("4x", "10", "100", "2024-03-01 10:00:00", "1.00"), "line_id"),
    (("5", "NULL", "100", "2024-03-01 10:00:00", "1.00"), "customer_no"),
    (("6", "10", "n/a", "2024-03-01 10:00:00", "1.00"), "basket_id"),
    (("7", "10", "100", "01/03/2024 10:00:00", "1.00"), "transaction_date"),
    (("8", "10", "100", "2024-03-01T10:00:00", "1.00"), "transaction_date"),
    (("9", "10", "100", "2024-02-30 10:00:00", "1.00"), "transaction_date"),
    (("10", "10", "100", "2024-03-01 10:00:00.1234567", "1.00"), "transaction_date"),
    (("11", "10", "100", "2024-03-01 10:00:00", "1,50"), "item_net_amount"),
    (("12", "10", "100", "2024-03-01 10:00:00", "1.50 EUR"), "item_net_amount"),
    (("13", "10", "100", "2024-03-01 10:00:00", "１.50"), "item_net_amount"),
    (("14", "10", "100", "2024-03-01 10:00:00", "1.505"), "item_net_amount"),
    (("99999999999999999999", "10", "100", "2024-03-01 10:00:00", "1.00"), "line_id"),
    (("15\n", "10", "100", "2024-03-01 10:00:00", "1.00"), "line_id"),
]


@pytest.fixture()
def feed(spark):
    rows = [("txn_a.csv", i + 1, *fields, R1) for i, (fields, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_reasons(feed):
    reasons = {r["row_no"]: r["reason"] for r in feed_rejects(feed).collect()}
    expected = {i + 1: why for i, (_, why) in enumerate(CASES) if why}
    assert reasons == expected
    accepted = {r["row_no"]: r for r in validate_feed(feed).collect()}
    assert sorted(accepted) == [1, 2, 3]
    assert accepted[2]["line_id"] == 2 and accepted[2]["item_net_amount"] == Decimal("-3.00")
    assert accepted[2]["transaction_date"] == dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
    assert accepted[3]["item_net_amount"] == Decimal("7.10")


def test_every_row_lands_once_and_summary_counts(feed):
    assert validate_feed(feed).count() + feed_rejects(feed).count() == feed.count()
    s = feed_file_summary(feed).first()
    assert (s["rows"], s["accepted"], s["rejected"]) == (len(CASES), 3, len(CASES) - 3)
    assert s["bad_transaction_date"] == 4 and s["bad_item_net_amount"] == 4


def _log(spark):
    t = dt.datetime(2024, 3, 1, 9, 0)
    rows = [
        (1, 10, 100, t, Decimal("1.00"), 1, "P0000001", "tea", 1, "S001", t),
        (1, 10, 100, t, Decimal("1.00"), 1, "P0000001", "tea", 1, "S001", t),
        (2, None, 100, t, Decimal("2.00"), 2, "P0000002", None, 1, "S001", t),
        (5, 11, 101, t, Decimal("9.00"), 1, "P0000003", "jam", 2, "WEB", t),
    ]
    return spark.createDataFrame(rows, TXN_LINES_SCHEMA)


def _accepted(spark, rows):
    return validate_feed(spark.createDataFrame(rows, FEED_SCHEMA))


def test_upsert_rules(spark):
    feed = _accepted(spark, [
        ("a.csv", 1, "1", "10", "100", "2024-03-01 10:00:00", "1.50", R1),
        ("b.csv", 1, "1", "10", "100", "2024-03-01 10:00:00", "1.75", R2),
        ("a.csv", 2, "7", "12", "300", "2024-03-01 11:00:00", "4.00", R1),
    ])
    merged = {r["line_id"]: r for r in merge_feed_into_log(_log(spark), feed).collect()}
    assert sorted(merged) == [1, 2, 5, 7]
    assert merged[1]["item_net_amount"] == Decimal("1.75") and merged[1]["loaded_at"] == R2
    assert merged[1]["product_desc"] == "tea"
    assert merged[2]["customer_no"] is None
    assert merged[7]["product_code"] is None and merged[7]["loaded_at"] == R1
    again = merge_feed_into_log(merge_feed_into_log(_log(spark), feed), feed)
    assert sorted(again.collect()) == sorted(merge_feed_into_log(_log(spark), feed).collect())
    assert dedupe_lines(_log(spark)).count() == 3


def test_delivery_order_does_not_matter(spark):
    rows = [
        ("a.csv", 1, "1", "10", "100", "2024-03-01 10:00:00", "1.50", R1),
        ("b.csv", 1, "1", "10", "100", "2024-03-01 10:00:00", "1.60", R1),
        ("b.csv", 2, "1", "10", "100", "2024-03-01 10:00:00", "1.70", R1),
    ]
    one = merge_feed_into_log(_log(spark), _accepted(spark, rows)).where(F.col("line_id") == 1).first()
    two = merge_feed_into_log(_log(spark), _accepted(spark, list(reversed(rows)))).where(F.col("line_id") == 1).first()
    assert one == two and one["item_net_amount"] == Decimal("1.70")


def test_validate_job_writes_quarantine_and_file_counts(spark, data_dir):
    from lapselens.plans import jobs

    tables = f"{data_dir}/sf0.001"
    accepted = jobs.validate_feed(spark, tables).count()
    store = jobs.job_store(spark, tables, "feed")
    quarantine = store.read("quarantine")
    summary = store.read("file_summary")
    rows = jobs.feed_rows(spark, tables)
    assert accepted + quarantine.count() == rows.count()
    assert summary.count() == rows.select("file_name", "received_at").distinct().count()
    totals = summary.agg(F.sum("accepted"), F.sum("rejected")).first()
    assert (totals[0], totals[1]) == (accepted, quarantine.count())
