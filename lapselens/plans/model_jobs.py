"""Runnable model-preparation, training and evaluation jobs over a folder of tables.

They share one model run per input folder, stored in the session's shared
working folder. A job that needs earlier stages runs the missing ones first
(finished stages are reused); a job that trains or reports always refits and
writes a new version of its own output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.models import boosting, logistic
from lapselens.models.alive import fit_alive, parameter_table, visit_history
from lapselens.models.ranker import fit_ranker
from lapselens.operators import metrics
from lapselens.operators.correlation import correlation_pairs as pair_correlations
from lapselens.operators.correlation import top_correlations as strongest_pairs
from lapselens.operators.drift import feature_drift as feature_distances
from lapselens.operators.splits import random_split as seeded_split
from lapselens.operators.splits import stratified_split as class_split
from lapselens.plans import backtest, retraining
from lapselens.plans.jobs import DEFAULT, job_store, merged_log, monthly_training_panel, txn_log
from lapselens.plans.modeling import ModelRun
from lapselens.sources.transactions import bind_log

log = logging.getLogger(__name__)


def model_run(spark: SparkSession, tables_dir: str) -> ModelRun:
    store = job_store(spark, tables_dir, "model-run")
    return ModelRun(spark, store, lambda: txn_log(spark, tables_dir), DEFAULT)


def _with_features(spark: SparkSession, tables_dir: str) -> ModelRun:
    run = model_run(spark, tables_dir)
    run.run(until="features")
    return run


def _with_matrices(spark: SparkSession, tables_dir: str) -> ModelRun:
    run = model_run(spark, tables_dir)
    run.run(until="matrices")
    return run


# Preparation


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _with_features(spark, tables_dir)
    return seeded_split(run.training_rows(), run.key, run.settings.seed).select(run.key, "split")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _with_features(spark, tables_dir)
    return class_split(run.training_rows(), run.key, "churned", run.settings.seed).select(run.key, "churned", "split")


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _with_features(spark, tables_dir)
    rows = run.split_rows("churn")
    return run.fit_scaler(rows).transform(rows, [run.key, "split"])


def _churn_axes(run: ModelRun):
    rows = run.stored_split_rows("churn")
    scaler, axes = run.fit_axes(rows)
    return scaler.transform(rows, [run.key, "split"]), axes


def pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _with_features(spark, tables_dir)
    _, axes = _churn_axes(run)
    return axes.variance_table(spark)


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _with_features(spark, tables_dir)
    z, axes = _churn_axes(run)
    return axes.transform(z, [run.key, "split"])


def correlation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _with_features(spark, tables_dir)
    return pair_correlations(run.training_rows(), run.features)


def top_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _with_features(spark, tables_dir)
    return strongest_pairs(pair_correlations(run.training_rows(), run.features), run.features, 5)


def etl_model_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the feature tables and model matrices (a new version replaces the old)."""
    run = model_run(spark, tables_dir)
    run.run(stages=("features", "matrices"), resume=False)
    return run.matrices()


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far today's customers differ from the training customers, feature by feature."""
    run = _with_features(spark, tables_dir)
    return feature_distances(run.training_rows(), run.prediction_rows(), run.features)


# Models


def churn_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _with_matrices(spark, tables_dir)
    train = run.matrix("churn").where(F.col("split") == "train")
    return logistic.weights_table(spark, logistic.fit_pointwise(train, run.pcs, "label"), run.pcs)


def churn_ranker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the pairwise scorer; train and validation pair loss and accuracy are logged."""
    run = _with_matrices(spark, tables_dir)
    m = run.matrix("churn")
    weights = fit_ranker(m.where(F.col("split") == "train"), run.pcs, "label")
    scored = m.where(F.col("split").isin("train", "validation")).select("split", "label", weights.score().alias("score"))
    for r in metrics.pairwise_metrics(scored, ["split"], "label", "score").collect():
        log.info("ranker %s: pair loss %s, pair accuracy %s over %s pairs", r["split"], r["pair_loss"], r["pair_accuracy"], r["pairs"])
    return weights.table(spark)


def clv_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-round train and validation RMSE of the CLV trees, with the chosen round."""
    run = _with_matrices(spark, tables_dir)
    m = run.matrix("clv")
    fit = boosting.fit_early_stopped(
        "regressor", m.where(F.col("split") == "train"), m.where(F.col("split") == "validation"), run.pcs, "label", run.clv_settings
    )
    return fit.curve_table(spark, "rmse")


def churn_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test churn probabilities of the depth-limited classifier at its best validation round."""
    run = _with_matrices(spark, tables_dir)
    m = run.matrix("churn")
    fit = boosting.fit_early_stopped(
        "classifier", m.where(F.col("split") == "train"), m.where(F.col("split") == "validation"), run.pcs, "label", boosting.CHURN_SETTINGS
    )
    test = m.where(F.col("split") == "test")
    preds = boosting.predict(fit.model, test, [run.key], "churn_probability", "classifier")
    return preds.withColumn("best_round", F.lit(fit.best_round))


def churn_gbt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation log loss of the second churn classifier after every round."""
    run = _with_matrices(spark, tables_dir)
    m = run.matrix("churn")
    fit = boosting.fit_early_stopped(
        "classifier", m.where(F.col("split") == "train"), m.where(F.col("split") == "validation"), run.pcs, "label", boosting.CHURN_HISTORY_SETTINGS
    )
    return fit.curve_table(spark, "log_loss")


def train_churn_pointwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _with_matrices(spark, tables_dir)
    run.train_pointwise()
    run.finish("churn_pointwise")
    return run.store.read("scores_churn_pointwise")


def train_churn_ranker(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _with_matrices(spark, tables_dir)
    run.train_ranker()
    run.finish("churn_ranker")
    return run.store.read("scores_churn_ranker")


def train_clv_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _with_matrices(spark, tables_dir)
    run.train_clv()
    run.finish("clv_gbt")
    return run.store.read("scores_clv_gbt")


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = model_run(spark, tables_dir)
    run.run(until="clv_gbt")
    run.build_report()
    return run.store.read("evaluation_report")


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = model_run(spark, tables_dir)
    run.run(until="clv_gbt")
    run.store.write("customer_scores", run.score_customers())
    return run.store.read("customer_scores")


def full_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage, resuming after the last finished one; the test metrics."""
    run = model_run(spark, tables_dir)
    run.run(until="report", resume=True)
    return run.store.read("evaluation_report")


def churn_score_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What pushes each current customer's churn score up or down, by the saved pointwise model."""
    run = model_run(spark, tables_dir)
    run.run(until="churn_pointwise")
    run.store.write("score_reasons", run.score_reasons(run.prediction_rows()))
    return run.store.read("score_reasons")


def nightly_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores after the feed's delivery, by the models saved before it, with each customer's change."""
    run = model_run(spark, tables_dir)
    run.run(until="clv_gbt")
    merged = bind_log(merged_log(spark, tables_dir), run.roles)
    run.store.write("current_rows", run.current_rows(merged))
    now = run.score_rows(run.store.read("current_rows"))
    before = run.score_customers().select(run.key, F.col("churn_probability").alias("previous_probability"))
    change = F.col("churn_probability") - F.col("previous_probability")
    run.store.write("nightly_scores", now.join(before.hint("merge"), run.key, "left").withColumn("change", change))
    return run.store.read("nightly_scores")


def retrain_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New models trained after the feed's delivery, each put into service only if it does better."""
    old = model_run(spark, tables_dir)
    old.run(until="clv_gbt")
    store = job_store(spark, tables_dir, "retrain")
    new = ModelRun(spark, store, lambda: bind_log(merged_log(spark, tables_dir), old.roles), DEFAULT)
    return retraining.retrain(old, new)


def _stored_panel(spark: SparkSession, tables_dir: str):
    """The monthly training panel, written once for the passes that fit on it."""
    store = job_store(spark, tables_dir, "panel")
    if not store.exists("panel"):
        store.write("panel", monthly_training_panel(spark, tables_dir))
    return store, store.read("panel")


def churn_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every past month, how well a model of the months before it foresaw who lapsed."""
    return backtest.churn_backtest(_stored_panel(spark, tables_dir)[1])


def tune_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components and penalty of the churn model, chosen by a later month; the chosen model is saved."""
    store, panel = _stored_panel(spark, tables_dir)
    settings, model = backtest.tuned_churn_model(panel)
    if model is not None:
        store.write("tuned_churn_model", backtest.model_table(panel, model))
    store.write("tuned_settings", settings)
    return store.read("tuned_settings")


def alive_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every customer still is one; the fitted parameters are saved as a table."""
    store = job_store(spark, tables_dir, "alive")
    store.write("visits", visit_history(txn_log(spark, tables_dir)))
    history = store.read("visits")
    model = fit_alive(history)
    store.write("parameters", parameter_table(model, history))
    return history.withColumn("alive_probability", model.probability())
