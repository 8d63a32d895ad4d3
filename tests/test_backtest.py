"""The backtest against a separate fit of each month, on a made-up panel."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapselens.models import logistic, panel_logistic
from lapselens.operators import metrics
from lapselens.operators.scaling import fit_scaler_and_axes
from lapselens.plans import backtest
from lapselens.plans.backtest import FEATURES


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    """Five months of 80 customers; the oldest month holds six, too few for a model."""
    noise = lambda c: (F.xxhash64("id", F.lit(c)) % 1000) / 1000
    rows = spark.range(326).withColumn("months_back", (5 - F.floor((F.col("id") + 74) / 80)).cast("int"))
    rows = rows.select("months_back", F.timestamp_seconds(F.lit(0) - F.col("months_back")).alias("cutoff"), *[(noise(c) * (i + 1) + i).alias(c) for i, c in enumerate(FEATURES)], "id")
    chance = F.col(FEATURES[0]) + F.col(FEATURES[1]) / 2 - 1 + (F.xxhash64("id", F.lit("luck")) % 1000) / 1500
    path = f"{tmp_path_factory.mktemp('panel')}/rows"
    rows.withColumn("churned", (chance > -0.6).cast("int")).repartition(5).write.parquet(path)
    return spark.read.parquet(path)


def _fitted_apart(panel, train, test, components=8, penalty=0.1):
    scaler, axes = fit_scaler_and_axes(panel.where(train), FEATURES, components)
    turned = lambda rows: axes.transform(scaler.transform(panel.where(rows), ["churned"]), ["churned"])
    columns = [f"pc_{j}" for j in range(1, components + 1)]
    model = logistic.fit_pointwise(turned(train), columns, "churned", l2=penalty)
    scores = logistic.churn_probability(model, turned(test), ["churned"], "score").withColumn("g", F.lit(1))
    return metrics.roc_auc(scores, ["g"], "churned", "score").first()["auc"], metrics.classification_metrics(scores, ["g"], "churned", "score").first()["log_loss"]


def test_each_month_is_scored_by_a_model_of_older_ones(panel):
    found = {r["months_back"]: r for r in backtest.churn_backtest(panel).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert {k: (r["n_train"], r["n_test"]) for k, r in found.items()} == {1: (246, 80), 2: (166, 80), 3: (86, 80), 4: (6, 80)}
    assert found[4]["auc"] is None and found[4]["log_loss"] is None
    for k in (1, 3):
        auc, loss = _fitted_apart(panel, f"months_back > {k}", f"months_back = {k}")
        assert found[k]["auc"] == pytest.approx(auc, abs=1e-6) and found[k]["log_loss"] == pytest.approx(loss, abs=1e-6)


def test_later_labels_change_no_older_month(panel):
    changed = panel.withColumn("churned", F.when(F.col("months_back") <= 2, F.lit(1) - F.col("churned")).otherwise(F.col("churned")))
    before, after = ({r["months_back"]: r for r in backtest.churn_backtest(p).collect()} for p in (panel, changed))
    assert before[3] == after[3] and before[1]["log_loss"] != after[1]["log_loss"]


def test_settings_are_chosen_without_the_newest_month(panel):
    settings, model = backtest.tuned_churn_model(panel, (4, 8), (0.01, 1.0))
    rows = {(r["components"], r["penalty"]): r for r in settings.collect()}
    (chosen,) = [k for k, r in rows.items() if r["chosen"]]
    assert chosen == min(rows, key=lambda k: (round(rows[k]["validation_log_loss"], 6), k[0], -k[1]))
    auc, loss = _fitted_apart(panel, "months_back >= 3", "months_back = 2", 8, 0.01)
    assert rows[8, 0.01]["validation_log_loss"] == pytest.approx(loss, abs=1e-6) and rows[8, 0.01]["validation_auc"] == pytest.approx(auc, abs=1e-6)
    assert rows[chosen]["test_log_loss"] == pytest.approx(_fitted_apart(panel, "months_back >= 2", "months_back = 1", *chosen)[1], abs=1e-6)
    assert backtest.model_table(panel, model).count() == 31
    nothing, none = backtest.tuned_churn_model(panel.where("months_back > 2"), (4,), (0.1,))
    assert none is None and not nothing.first()["chosen"] and nothing.first()["validation_auc"] is None


def _jobs(spark, name, run):
    """How many Spark jobs ``run`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_all_parts_of_the_panel_are_fitted_side_by_side(spark, panel):
    months = panel_logistic.monthly_scatter(panel, [*FEATURES, "churned"])
    model = panel_logistic.prepare(months, 2, FEATURES, "churned", 8, 0.1)
    spread = panel.repartition(6).localCheckpoint()
    assert _jobs(spark, "fit", lambda: panel_logistic.fit(spread, {0: model}, FEATURES, "churned", turns=1)) == 1


def test_all_parts_of_the_panel_are_summed_side_by_side(spark, panel):
    spread = panel.repartition(6).localCheckpoint()
    assert _jobs(spark, "sums", lambda: panel_logistic.monthly_scatter(spread, FEATURES)) == 1
