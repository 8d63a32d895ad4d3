"""The monthly panel holds the training table as it stood in each past month."""

from __future__ import annotations

import datetime as dt
import re

from compare import compare_frames
from pyspark.sql import functions as F

from lapselens.config import Horizon
from lapselens.functions.time import ntz_literal
from lapselens.operators.windows import Bounds
from lapselens.plans.jobs import txn_log
from lapselens.plans.panel import monthly_training_panel, months_before
from lapselens.plans.training import training_set


def test_months_clamp_in_one_step():
    assert months_before(dt.datetime(2024, 3, 31, 9), 1) == dt.datetime(2024, 2, 29, 9)
    assert months_before(dt.datetime(2024, 3, 31, 9), 2) == dt.datetime(2024, 1, 31, 9)
    assert months_before(dt.datetime(2024, 1, 15), 13) == dt.datetime(2022, 12, 15)


def test_an_older_month_equals_the_training_table_of_its_time(spark, data_dir):
    log = txn_log(spark, f"{data_dir}/sf0.01")
    hi = dt.datetime(2025, 11, 15, 12)
    log = log.where(F.col("transaction_date") <= ntz_literal(hi))
    lo = Bounds.of(log).lo
    panel = monthly_training_panel(log, bounds=Bounds(lo, hi)).where("months_back = 3").drop("months_back", "cutoff")
    end = months_before(hi, 2)
    then = training_set(log.where(F.col("transaction_date") <= ntz_literal(end)), Horizon(1, 1, 14), bounds=Bounds(lo, end))
    problems = compare_frames(panel, then.toPandas())
    assert panel.count() > 0 and not problems, problems


def test_receipts_are_copied_into_months_after_the_shuffles(spark, data_dir):
    panel = monthly_training_panel(txn_log(spark, f"{data_dir}/sf0.01"))
    plan = panel._jdf.queryExecution().executedPlan().toString()
    dealt = [re.findall(r"(\w+)#", keys) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)]
    copies = [keys for keys in dealt if "months_back" in keys]
    # Only finished features, a row for each customer and month, are dealt out by month.
    assert copies and all(keys == ["months_back", "customer_no"] for keys in copies)
    assert ["customer_no"] in dealt


def test_a_cutoff_inside_an_hour_divides_its_sales(spark):
    """Made-up sales of one customer, some in the same hour as a cutoff."""
    days = [f"2025-{m:02}-{d:02} 10:{i:02}:00" for m in (1, 2, 3, 4) for d in (5, 20) for i in (10, 40)]
    times = [*days, "2025-03-30 12:20:00", "2025-03-30 12:40:00", "2025-04-30 12:30:00"]
    rows = [(7, i, t, float(i * i % 11)) for i, t in enumerate(times)]
    log = spark.createDataFrame(rows, "customer_no long, basket_id long, t string, a double").select(
        "customer_no", "basket_id", F.to_timestamp_ntz("t").alias("transaction_date"), F.col("a").cast("decimal(18,2)").alias("item_net_amount")
    )
    panel = monthly_training_panel(log).where("months_back = 1").drop("months_back", "cutoff")
    problems = compare_frames(panel, training_set(log).toPandas())
    assert panel.count() == 1 and not problems, problems
