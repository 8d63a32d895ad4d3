"""Features from stored receipts: one shuffle of them, and the same rows as from the log."""

from __future__ import annotations

import re

import pytest
from compare import compare_frames

from lapselens.operators import features
from lapselens.operators.baskets import basket_totals
from lapselens.plans.jobs import txn_log


@pytest.fixture()
def receipts(spark, data_dir, scratch):
    basket_totals(txn_log(spark, f"{data_dir}/sf0.01")).write.parquet(f"{scratch}/receipts")
    return spark.read.parquet(f"{scratch}/receipts")


def test_receipts_are_shuffled_once(receipts):
    found = features.stored_snapshot_features(receipts)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    dealt = re.findall(r"- Exchange hashpartitioning\((.*?), \d+\), (\w+)", plan)
    # One exchange of receipts; the others move finished features, a row for each customer and window.
    assert [how for _, how in dealt].count("REPARTITION_BY_NUM") == 1, dealt
    assert all("snapshot" in keys and "customer_no" in keys for keys, how in dealt if how != "REPARTITION_BY_NUM"), dealt
    assert len(dealt) <= 4, dealt


def test_visits_need_no_sort_by_receipt(receipts):
    found = features.stored_snapshot_features(receipts)
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("most", "snapshots"), [(100_000, ("predict",)), (300, ("history", "predict"))])
def test_stored_receipts_give_the_same_features(spark, data_dir, receipts, monkeypatch, most, snapshots):
    monkeypatch.setattr(features, "TASK_RECEIPTS", most)  # with 300, the house account is spread over tasks
    expected = features.snapshot_features(txn_log(spark, f"{data_dir}/sf0.01"), snapshots=snapshots).toPandas()
    found = features.stored_snapshot_features(receipts, snapshots=snapshots)
    problems = compare_frames(found, expected)
    assert len(expected) > 0 and not problems, problems
