"""The model run: feature tables → model matrices → three models → report.

Every stage reads what earlier stages stored and writes its own output as a
new table version (or saved model) in the run's store before the next stage
starts. Stored tables cut the lineage, so a lost executor costs at most the
current stage, and a finished stage is marked so that a rerun resumes at the
first unfinished one. A failure names its stage.

Stages:

1. ``features``: receipt totals (the one pass over the line items), then the
   training and prediction tables built from them.
2. ``matrices``: per target ('churn' labelled by ``churned``, 'clv' by
   ``clv``) every training customer gets a split (stratified for churn,
   random for CLV) and every prediction customer the split 'predict'; the 30
   features are standardized and projected on the principal axes, both
   fitted on that target's train rows only. Written partitioned by target and
   split.
3. ``churn_pointwise``, ``churn_ranker``, ``clv_gbt``: fit on train rows,
   save the model, write predictions for every stored row.
4. ``report``: test AUC of both churn models and test MSE of the CLV model,
   from the saved models.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.config import Horizon, ModelSettings, Roles, SeriesOptions, feature_columns
from lapselens.models import boosting, logistic
from lapselens.models.ranker import RankerWeights, fit_ranker
from lapselens.operators import metrics
from lapselens.functions.moments import Scatter, scatter
from lapselens.operators.scaling import PrincipalAxes, Standardizer, fit_scaler_and_axes, from_projection_table, projection_table, scaler_and_axes
from lapselens.operators.baskets import basket_totals
from lapselens.operators.features import stored_snapshot_features
from lapselens.operators.splits import random_split, stratified_split
from lapselens.operators.windows import Bounds
from lapselens.plans.training import prediction_set, training_set
from lapselens.sources.store import TableStore

log = logging.getLogger(__name__)

STAGES = ("features", "matrices", "churn_pointwise", "churn_ranker", "clv_gbt", "report")
# Stored tables and models that each stage reads.
STAGE_INPUTS = {
    "features": (),
    "matrices": ("training_set", "prediction_set"),
    "churn_pointwise": ("matrices",),
    "churn_ranker": ("matrices",),
    "clv_gbt": ("matrices",),
    "report": ("matrices", "model_churn_pointwise", "model_churn_ranker", "model_clv_gbt"),
}
TARGET_LABELS = {"churn": "churned", "clv": "clv"}


class StageFailed(RuntimeError):
    """A stage of the model run failed; the message names it."""


def pc_columns(k: int) -> list[str]:
    return [f"pc_{j}" for j in range(1, k + 1)]


@dataclass
class ModelRun:
    spark: SparkSession
    store: TableStore
    load_log: Callable[[], DataFrame]
    horizon: Horizon = Horizon()
    settings: ModelSettings = ModelSettings()
    options: SeriesOptions = SeriesOptions()
    roles: Roles = Roles()
    clv_settings: boosting.BoostingSettings = boosting.CLV_SETTINGS

    @property
    def key(self) -> str:
        return self.roles.customer

    @property
    def features(self) -> list[str]:
        return feature_columns(self.horizon, self.options)

    @property
    def pcs(self) -> list[str]:
        k = self.settings.n_components
        return pc_columns(k) if k else self.features

    # Stage 1

    def build_features(self) -> None:
        """Receipt totals once, then the training and prediction tables from them.

        The line items are read and shuffled once, into the stored receipt
        table; both tables and all their windows read that table instead of
        rescanning the line items. The behaviour features of both windows are
        computed together and stored, so the receipts are shuffled once for them.
        """
        log_df = self.load_log()
        self.store.write("receipts", basket_totals(log_df, self.roles))
        receipts = self.store.read("receipts")
        # Receipt times are the line times, so the bounds come from the smaller table.
        bounds = Bounds.of(receipts, self.roles)
        self.store.write("snapshots", stored_snapshot_features(receipts, self.horizon, self.roles, self.options, bounds))
        shared = {"bounds": bounds, "receipts": receipts, "snapshots": self.store.read("snapshots")}
        ts = training_set(log_df, self.horizon, self.roles, self.options, **shared)
        ps = prediction_set(log_df, self.horizon, self.roles, self.options, **shared)
        self.store.write("training_set", ts)
        self.store.write("prediction_set", ps)
        if self.store.read("training_set").limit(1).count() == 0:
            raise ValueError(
                "the training table is empty: the history window holds no customer with complete features"
            )

    def current_rows(self, log_df: DataFrame) -> DataFrame:
        """The prediction table of a newer log, whose receipt totals are stored first."""
        self.store.write("current_receipts", basket_totals(log_df, self.roles))
        receipts = self.store.read("current_receipts")
        bounds = Bounds.of(receipts, self.roles)
        snapshots = stored_snapshot_features(receipts, self.horizon, self.roles, self.options, bounds, ("predict",))
        return prediction_set(log_df, self.horizon, self.roles, self.options, bounds=bounds, receipts=receipts, snapshots=snapshots)

    def training_rows(self) -> DataFrame:
        return self.store.read("training_set")

    def prediction_rows(self) -> DataFrame:
        return self.store.read("prediction_set")

    # Stage 2

    def split_rows(self, target: str, ts: DataFrame | None = None) -> DataFrame:
        """Training customers with ``split`` and ``label`` for one target."""
        ts = ts if ts is not None else self.training_rows()
        label = TARGET_LABELS[target]
        if target == "churn":
            split = stratified_split(ts, self.key, label, self.settings.seed, self.settings.test_share)
        else:
            split = random_split(ts, self.key, self.settings.seed, self.settings.test_share)
        return split.select(self.key, "split", F.col(label).cast("double").alias("label"), *self.features)

    def fit_scaler(self, rows: DataFrame) -> Standardizer:
        return Standardizer.fit(rows.where(F.col("split") == "train"), self.features)

    def fit_axes(self, rows: DataFrame) -> tuple[Standardizer, PrincipalAxes | None]:
        return fit_scaler_and_axes(rows.where(F.col("split") == "train"), self.features, self.settings.n_components)

    def stored_split_rows(self, target: str) -> DataFrame:
        """Split rows of one target, written once so the fits and projections read them back.

        The seeded split ranks rows with windows and joins; storing its result
        cuts that lineage instead of recomputing it for every fit and write.
        """
        name = f"split_rows_{target}"
        self.store.write(name, self.split_rows(target))
        return self.store.read(name)

    def target_matrix(self, target: str) -> tuple[DataFrame, Standardizer | None, PrincipalAxes | None]:
        rows = self.stored_split_rows(target)
        train = rows.where(F.col("split") == "train")
        d = len(self.features)
        sc = scatter(train, [*self.features, "label"])
        if target == "churn" and sc.low[d] == sc.high[d]:
            raise ValueError("the churn train split holds one class only; a churn model needs both")
        features_sc = Scatter(sc.n, sc.mean[:d], sc.m2[:d, :d], sc.low[:d], sc.high[:d])
        scaler, axes = scaler_and_axes(self.features, features_sc, self.settings.n_components, self.settings.standardize)
        predict = self.prediction_rows().select(
            self.key, F.lit("predict").alias("split"), F.lit(None).cast("double").alias("label"), *self.features
        )
        everything = rows.unionByName(predict)
        keep = [self.key, "split", "label"]
        z = scaler.transform(everything, keep) if scaler else everything.select(*keep, *self.features)
        if axes is not None:
            z = axes.transform(z, keep)
        return z.select(self.key, F.lit(target).alias("target"), "split", "label", *self.pcs), scaler, axes

    def build_matrices(self) -> None:
        parts = []
        for target in self.settings.targets:
            matrix, scaler, axes = self.target_matrix(target)
            parts.append(matrix)
            self.store.write(f"projection_{target}", projection_table(self.spark, self.features, scaler, axes))
            if axes is not None:
                self.store.write(f"pca_variance_{target}", axes.variance_table(self.spark))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        self.store.write("matrices", out, partition_by=["target", "split"])

    def projected(self, target: str, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """The model inputs of new feature rows, by the scaling and axes saved for ``target``."""
        kept = [self.key, *keep]
        for part in from_projection_table(self.store.read(f"projection_{target}")):
            rows = part.transform(rows, kept) if part else rows
        return rows.select(*kept, *self.pcs)

    def matrices(self) -> DataFrame:
        stored = self.store.read("matrices")
        return stored.select(self.key, "target", "split", "label", *self.pcs)

    def matrix(self, target: str) -> DataFrame:
        return self.matrices().where(F.col("target") == target)

    # Stage 3

    def train_pointwise(self) -> None:
        m = self.matrix("churn")
        model = logistic.fit_pointwise(m.where(F.col("split") == "train"), self.pcs, "label")
        path = self.store.new_version_path("model_churn_pointwise")
        logistic.save(model, path)
        self.store.commit(path)
        preds = logistic.churn_probability(model, m, [self.key, "split", "label"])
        report = metrics.classification_metrics(
            preds.where(F.col("split").isin("train", "validation")), ["split"], "label", "churn_probability"
        )
        for r in report.collect():
            log.info("pointwise %s: accuracy %.4f, log loss %.4f", r["split"], r["accuracy"], r["log_loss"])
        self.store.write("scores_churn_pointwise", preds.drop("label"))

    def train_ranker(self) -> None:
        m = self.matrix("churn")
        weights = fit_ranker(m.where(F.col("split") == "train"), self.pcs, "label")
        self.store.write("model_churn_ranker", weights.table(self.spark))
        preds = m.select(self.key, "split", "label", weights.score().alias("rank_score"))
        report = metrics.pairwise_metrics(
            preds.where(F.col("split").isin("train", "validation")), ["split"], "label", "rank_score"
        )
        for r in report.collect():
            log.info("ranker %s: pair loss %s, pair accuracy %s", r["split"], r["pair_loss"], r["pair_accuracy"])
        self.store.write("scores_churn_ranker", preds.drop("label"))

    def train_clv(self) -> None:
        m = self.matrix("clv")
        fit = boosting.fit_early_stopped(
            "regressor",
            m.where(F.col("split") == "train"),
            m.where(F.col("split") == "validation"),
            self.pcs,
            "label",
            self.clv_settings,
        )
        path = self.store.new_version_path("model_clv_gbt")
        boosting.save(fit.model, path)
        self.store.commit(path)
        self.store.write("curve_clv_gbt", fit.curve_table(self.spark, "rmse"))
        preds = boosting.predict(fit.model, m, [self.key, "split"], "clv_prediction", "regressor")
        self.store.write("scores_clv_gbt", preds)

    # Loading saved models

    def pointwise_model(self):
        path = self.store.current_path("model_churn_pointwise")
        if path is None:
            raise StageFailed("no saved pointwise churn model; run the churn_pointwise stage first")
        return logistic.load(path)

    def ranker_weights(self) -> RankerWeights:
        return RankerWeights.from_table(self.store.read("model_churn_ranker"), self.pcs)

    def clv_model(self):
        path = self.store.current_path("model_clv_gbt")
        if path is None:
            raise StageFailed("no saved CLV model; run the clv_gbt stage first")
        return boosting.load(path)

    # Stage 4

    def evaluation_report(self) -> DataFrame:
        churn_test = self.matrix("churn").where(F.col("split") == "test")
        clv_test = self.matrix("clv").where(F.col("split") == "test")
        pointwise = logistic.churn_probability(self.pointwise_model(), churn_test, ["label"], "score")
        ranked = churn_test.select("label", self.ranker_weights().score().alias("score"))
        clv = boosting.predict(self.clv_model(), clv_test, ["label"], "score", "regressor")
        aucs = metrics.roc_auc(
            pointwise.withColumn("model", F.lit("churn_pointwise")).unionByName(
                ranked.withColumn("model", F.lit("churn_ranker"))
            ),
            ["model"],
            "label",
            "score",
        ).select("model", F.lit("auc").alias("metric"), F.col("auc").alias("value"), (F.col("n_pos") + F.col("n_neg")).alias("n"))
        mse = metrics.regression_error(clv.withColumn("model", F.lit("clv_gbt")), ["model"], "label", "score").select(
            "model", F.lit("mse").alias("metric"), F.col("mse").alias("value"), "n"
        )
        return aucs.unionByName(mse)

    def build_report(self) -> None:
        self.store.write("evaluation_report", self.evaluation_report())

    def score_customers(self) -> DataFrame:
        return self._scores(*(self.matrix(target).where(F.col("split") == "predict") for target in ("churn", "clv")))

    def score_rows(self, rows: DataFrame) -> DataFrame:
        """Scores of new feature rows by the saved scaling, axes and models; nothing is fitted."""
        return self._scores(self.projected("churn", rows), self.projected("clv", rows))

    def _scores(self, churn: DataFrame, clv: DataFrame) -> DataFrame:
        p = logistic.churn_probability(self.pointwise_model(), churn, [self.key])
        r = churn.select(self.key, self.ranker_weights().score().alias("rank_score"))
        c = boosting.predict(self.clv_model(), clv, [self.key], "clv_prediction", "regressor")
        return p.join(r.hint("merge"), self.key).join(c.hint("merge"), self.key).select(self.key, "churn_probability", "rank_score", "clv_prediction")

    def score_reasons(self, rows: DataFrame) -> DataFrame:
        """How far each feature of each customer pushes its churn score up (towards lapsing) or down.

        The score's log-odds are the model's intercept plus the contributions of a
        customer's features, which are ranked from the strongest push up. Equal
        ones keep the order of the features.
        """
        scaler, axes = from_projection_table(self.store.read("projection_churn"))
        if scaler is None or axes is None:
            raise ValueError("reasons need a model run that standardizes its features and projects them on principal axes")
        weights = self.pointwise_model().stages[-1].coefficients.toArray()
        pulls = [float(sum(w * axis[i] for w, axis in zip(weights, axes.axes))) for i in range(len(self.features))]
        reasons = F.array(
            *[
                F.struct((-z * F.lit(pull)).alias("down"), F.lit(i).alias("i"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                for i, (c, z, pull) in enumerate(zip(self.features, scaler.expressions(), pulls))
            ]
        )
        ranked = rows.select(self.key, F.posexplode(F.array_sort(reasons)).alias("at", "r"))
        return ranked.select(self.key, "r.feature", "r.value", (-F.col("r.down")).alias("contribution"), (F.col("at") + 1).cast("int").alias("rank"))

    # Orchestration

    def stage_action(self, stage: str) -> Callable[[], None]:
        return {
            "features": self.build_features,
            "matrices": self.build_matrices,
            "churn_pointwise": self.train_pointwise,
            "churn_ranker": self.train_ranker,
            "clv_gbt": self.train_clv,
            "report": self.build_report,
        }[stage]

    def _marker(self, stage: str) -> str:
        """Names the versions that the stage reads, so it counts as unfinished once one of them is replaced."""
        read = "|".join(str(self.store.current_path(table)) for table in STAGE_INPUTS[stage])
        return f"_done_{stage}_{hashlib.sha1(read.encode()).hexdigest()[:12]}"

    def finished(self, stage: str) -> bool:
        return self.store.marked(self._marker(stage))

    def finish(self, stage: str) -> None:
        self.store.mark(self._marker(stage))

    def run(self, until: str = "report", resume: bool = True, stages: tuple[str, ...] | None = None) -> None:
        """Run the stages up to ``until``; with ``resume``, skip stages already finished."""
        wanted = stages or STAGES[: STAGES.index(until) + 1]
        for stage in STAGES:
            if stage not in wanted:
                continue
            if resume and self.finished(stage):
                continue
            log.info("stage %s: start", stage)
            try:
                self.stage_action(stage)()
            except Exception as exc:
                raise StageFailed(f"stage {stage!r} failed: {exc}") from exc
            self.finish(stage)
            log.info("stage %s: done", stage)
