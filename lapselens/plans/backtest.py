"""The churn model tested over time, and its settings chosen by a later month."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.config import Horizon, feature_columns
from lapselens.models import panel_logistic
from lapselens.models.panel_logistic import MONTH, PanelModel
from lapselens.operators import metrics

FEATURES = feature_columns(Horizon())
LABEL = "churned"
COMPONENTS, PENALTY = 8, 0.1


def _measured(panel: DataFrame, models: dict[int, PanelModel], month_of: dict[int, int]) -> DataFrame:
    """(model, auc, log_loss) over the test rows of every model."""
    scores = panel_logistic.scored(panel, models, month_of, FEATURES, LABEL)
    auc = metrics.roc_auc(scores, ["model"], "label", "score").select("model", "auc")
    return auc.join(metrics.classification_metrics(scores, ["model"], "label", "score").select("model", "log_loss"), "model")


def churn_backtest(panel: DataFrame) -> DataFrame:
    """How well each month's lapsed customers were foreseen by a model of all earlier months.

    One row per month that has older ones. Scaling, axes and model are fitted on the older
    months only. ``auc`` and ``log_loss`` are null with fewer than eight train rows or one
    class among them, ``auc`` also with one class among the test rows. ``panel`` is the
    monthly training panel; it is read several times, so pass a stored one.
    """
    months = panel_logistic.monthly_scatter(panel, [*FEATURES, LABEL])
    found = sorted(months)[:-1]
    models = {k: panel_logistic.prepare(months, k + 1, FEATURES, LABEL, COMPONENTS, PENALTY) for k in found}
    models = panel_logistic.fit(panel, {k: m for k, m in models.items() if m}, FEATURES, LABEL)
    counts = panel.groupBy(MONTH, "cutoff").agg(F.count("*").alias("n_test"), F.count_if(F.col(LABEL) == 1).alias("n_lapsed"))
    older = {k: sum(s.n for m, s in months.items() if m > k) for k in found}
    n_train = F.element_at(F.lit(list(older.values()) or [0]).cast("array<bigint>"), F.array_position(F.lit(found or [0]), F.col(MONTH)).cast("int"))
    measured = _measured(panel, models, {k: k for k in models}).withColumnRenamed("model", MONTH)
    tested = counts.where(F.col(MONTH).isin(found)).withColumn("n_train", n_train).join(measured, MONTH, "left")
    return tested.select(MONTH, "cutoff", "n_train", "n_test", "n_lapsed", "auc", "log_loss")


def tuned_churn_model(panel: DataFrame, components: tuple[int, ...] = (4, 8, 16, 30), penalties: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0)) -> tuple[DataFrame, PanelModel | None]:
    """Every setting with its measures, and the chosen model.

    Settings are fitted on months 3 and older and compared by their log loss on month 2, to
    six decimals; ties go to fewer components, then to the larger penalty. The chosen one is
    fitted again with month 2 and measured on month 1, which takes no part in the choice.
    """
    months = panel_logistic.monthly_scatter(panel, [*FEATURES, LABEL])
    settings = list(product(components, penalties))
    models = {i: panel_logistic.prepare(months, 3, FEATURES, LABEL, *s) for i, s in enumerate(settings)}
    models = panel_logistic.fit(panel, {i: m for i, m in models.items() if m}, FEATURES, LABEL) if 2 in months else {}
    measured = {r["model"]: r for r in _measured(panel, models, dict.fromkeys(models, 2)).collect()} if models else {}
    best = min(measured, key=lambda i: (round(measured[i]["log_loss"], 6), settings[i][0], -settings[i][1]), default=None)
    final, test = None, None
    if best is not None:
        final = panel_logistic.fit(panel, {0: panel_logistic.prepare(months, 2, FEATURES, LABEL, *settings[best])}, FEATURES, LABEL)[0]
        test = _measured(panel, {0: final}, {0: 1}).first()
    rows = []
    for i, setting in enumerate(settings):
        seen = measured.get(i)
        tested = (test["log_loss"], test["auc"]) if i == best and test else (None, None)
        rows.append((*setting, *((seen["log_loss"], seen["auc"]) if seen else (None, None)), i == best, *tested))
    schema = "components INT, penalty DOUBLE, validation_log_loss DOUBLE, validation_auc DOUBLE, chosen BOOLEAN, test_log_loss DOUBLE, test_auc DOUBLE"
    return panel.sparkSession.createDataFrame(rows, schema), final


def model_table(panel: DataFrame, model: PanelModel) -> DataFrame:
    """A panel model as rows: the intercept, then each feature's mean and its weight on the log-odds."""
    pulls = model.axes @ model.weights[1:]
    rows = [("intercept", None, float(model.weights[0])), *((c, float(m), float(w)) for c, m, w in zip(FEATURES, model.center, pulls))]
    return panel.sparkSession.createDataFrame(rows, "term STRING, mean DOUBLE, weight DOUBLE")
