"""Sketch-based summaries against exact answers on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from lapselens.operators.approx import approx_basket_median, approx_distinct_baskets
from lapselens.operators.baskets import basket_totals
from lapselens.plans.jobs import txn_log


def test_distinct_receipts_within_five_percent(spark, data_dir):
    log = txn_log(spark, f"{data_dir}/sf0.01")
    exact = {r[0]: (r[1], r[2]) for r in log.groupBy("customer_no").agg(F.count_distinct("basket_id"), F.count(F.lit(1))).collect()}
    got = {r["customer_no"]: (r["approx_baskets"], r["lines"]) for r in approx_distinct_baskets(log).collect()}
    assert sorted(got) == sorted(exact)
    for c, (baskets, lines) in exact.items():
        assert abs(got[c][0] - baskets) <= 0.05 * baskets and got[c][1] == lines


def test_median_is_an_own_total_within_rank_error(spark, data_dir):
    log = txn_log(spark, f"{data_dir}/sf0.01")
    totals = {}
    for r in basket_totals(log).select("customer_no", F.col("basket").cast("double").alias("v")).collect():
        totals.setdefault(r["customer_no"], []).append(r["v"])
    for r in approx_basket_median(log).collect():
        values = totals[r["customer_no"]]
        v, n = r["approx_median_basket"], len(values)
        assert r["n_baskets"] == n and v in values
        assert sum(x < v for x in values) <= 0.51 * n and sum(x > v for x in values) <= 0.51 * n
