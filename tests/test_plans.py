"""Physical plans of the flagship table have the intended shape."""

from __future__ import annotations

import re

import pytest

from lapselens.plans import jobs


def _plan(capsys, df) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_training_set_plan(spark, data_dir, capsys):
    plan = _plan(capsys, jobs.training_set(spark, f"{data_dir}/sf0.001"))
    # nothing in the flagship plan is broadcast: every table in it grows with the data
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BroadcastHashJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned
    scans = re.findall(r"Scan parquet.*?ReadSchema: struct<([^>]*)>", plan, re.S)
    assert scans, plan[:2000]
    for schema in scans:
        cols = set(re.findall(r"(\w+):", schema))
        assert cols <= {"customer_no", "basket_id", "transaction_date", "item_net_amount"}, cols
    assert "PushedFilters: [IsNotNull(customer_no), IsNotNull(basket_id), IsNotNull(transaction_date), GreaterThan(transaction_date" in plan


def _counts(df) -> tuple[int, int]:
    """Scans and shuffles of the plan that really ran."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return len(re.findall(r"FileScan", plan)), len(re.findall(r"[- ]Exchange ", plan))


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [(jobs.series_profile, 1, 10), (jobs.snapshot_features, 1, 10), (jobs.training_set, 3, 16)],
)
def test_series_tables_share_one_scan(spark, data_dir, job, scans, shuffles):
    # The training table also reads the label month and the look-back month, each by a pushed filter.
    found = _counts(job(spark, f"{data_dir}/sf0.01"))
    assert found[0] <= scans and found[1] <= shuffles, found


def test_window_filter_reaches_the_scan(spark, data_dir, capsys):
    plan = _plan(capsys, jobs.label_window(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(transaction_date,2025-11-30", plan), plan
