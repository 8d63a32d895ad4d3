"""The staged model run: stored stages, resume after a stop, clear failures."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapselens.config import Horizon
from lapselens.plans.modeling import ModelRun, StageFailed
from lapselens.sources.store import TableStore
from lapselens.sources.transactions import read_transactions

H = Horizon(1, 1, 14)


@pytest.fixture(scope="module")
def finished_run(spark, data_dir):
    import os
    import tempfile

    from lapselens.session import workspace

    base = workspace(spark).replace("file:", "")
    os.makedirs(base, exist_ok=True)
    root = tempfile.mkdtemp(prefix="model-run-", dir=base)
    log_path = f"{data_dir}/sf0.01/txn_lines.parquet"
    run = ModelRun(spark, TableStore(spark, root), lambda: read_transactions(spark, log_path), H)
    run.run(until="report")
    return run


def test_report_and_matrices(finished_run):
    report = {(r["model"], r["metric"]): r for r in finished_run.store.read("evaluation_report").collect()}
    assert set(report) == {("churn_pointwise", "auc"), ("churn_ranker", "auc"), ("clv_gbt", "mse")}
    for key in (("churn_pointwise", "auc"), ("churn_ranker", "auc")):
        assert 0.0 <= report[key]["value"] <= 1.0 and report[key]["n"] > 0
    m = finished_run.matrices()
    splits = {(r["target"], r["split"]): r["count"] for r in m.groupBy("target", "split").count().collect()}
    train = finished_run.training_rows().count()
    for target in ("churn", "clv"):
        assert sum(v for (t, s), v in splits.items() if t == target and s != "predict") == train
    assert m.where((F.col("split") == "predict") & F.col("label").isNotNull()).count() == 0


def test_train_components_are_centred_and_uncorrelated(finished_run):
    pcs = finished_run.pcs
    train = np.array(finished_run.matrix("churn").where(F.col("split") == "train").select(*pcs).collect(), dtype=float)
    assert np.abs(train.mean(axis=0)).max() < 1e-9
    cov = np.cov(train, rowvar=False)
    off = cov - np.diag(np.diag(cov))
    assert np.abs(off).max() < 1e-8 * max(1.0, np.abs(cov).max())
    assert all(np.diag(cov)[i] >= np.diag(cov)[i + 1] - 1e-9 for i in range(len(pcs) - 1))


def test_rerun_resumes_without_rewriting(finished_run):
    before = finished_run.store.current_path("matrices"), finished_run.store.current_path("evaluation_report")
    finished_run.run(until="report")
    assert (finished_run.store.current_path("matrices"), finished_run.store.current_path("evaluation_report")) == before
    first = sorted(tuple(r) for r in finished_run.matrices().collect())
    assert first == sorted(tuple(r) for r in finished_run.matrices().collect())


def test_retraining_reopens_the_later_stages(finished_run):
    assert finished_run.finished("report")
    finished_run.train_clv()
    assert finished_run.finished("clv_gbt") and not finished_run.finished("report")
    old = finished_run.store.current_path("evaluation_report")
    finished_run.run(until="report")
    assert finished_run.store.current_path("evaluation_report") != old


def test_saved_models_score_the_prediction_set(finished_run):
    scores = finished_run.score_customers()
    assert scores.count() == finished_run.prediction_rows().count()
    row = scores.first()
    assert 0 < row["churn_probability"] < 1 and 0 < row["rank_score"] < 1


def test_failure_names_the_stage(spark, scratch):
    def broken():
        raise OSError("input folder unreadable")

    run = ModelRun(spark, TableStore(spark, scratch), broken, H)
    with pytest.raises(StageFailed, match="stage 'features' failed: input folder unreadable"):
        run.run(until="matrices")


def test_other_splits_never_move_train_components(spark, data_dir, scratch):
    log_path = f"{data_dir}/sf0.01/txn_lines.parquet"
    run = ModelRun(spark, TableStore(spark, scratch), lambda: read_transactions(spark, log_path), H)
    run.build_features()

    def train_pcs():
        m, _, _ = run.target_matrix("churn")
        return sorted(tuple(r) for r in m.where(F.col("split") == "train").collect())

    before = train_pcs()
    test_customer = run.split_rows("churn").where(F.col("split") == "test").first()["customer_no"]
    changed = run.training_rows().withColumn(
        "mean_basket",
        F.when(F.col("customer_no") == test_customer, F.col("mean_basket") * 1000 + 7).otherwise(F.col("mean_basket")),
    )
    run.store.write("training_set", changed)
    assert train_pcs() == before


def test_saved_projection_scores_new_rows_like_stored_ones(finished_run):
    rows = {r["customer_no"]: r for r in finished_run.score_rows(finished_run.prediction_rows()).collect()}
    stored = finished_run.score_customers().collect()
    assert len(rows) == len(stored) > 0
    for r in stored:
        assert rows[r["customer_no"]]["churn_probability"] == pytest.approx(r["churn_probability"], abs=1e-9)
        assert rows[r["customer_no"]]["rank_score"] == pytest.approx(r["rank_score"], abs=1e-9)


def test_reasons_add_up_to_the_log_odds(finished_run):
    reasons = finished_run.score_reasons(finished_run.prediction_rows()).toPandas()
    intercept = finished_run.pointwise_model().stages[-1].intercept
    scores = finished_run.score_customers().toPandas().set_index("customer_no")["churn_probability"]
    for customer, own in reasons.groupby("customer_no"):
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 31)) and own["contribution"].is_monotonic_decreasing
        p = scores[customer]
        assert intercept + own["contribution"].sum() == pytest.approx(np.log(p / (1 - p)), abs=1e-6)
