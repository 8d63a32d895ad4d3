"""Pointwise churn model: ridge-penalised logistic regression.

Minimises the mean log loss plus ``l2 · ‖w‖²`` with an unpenalised
intercept. Spark's penalty is ``regParam / 2 · ‖w‖²``, so ``regParam = 2·l2``;
``standardization=False`` keeps the penalty on the coefficients as given.
The objective is strictly convex and L-BFGS runs to a tight tolerance, so
the weights are the unique minimiser to well within 1e-6.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_pointwise(train: DataFrame, features: list[str], label: str = "label", l2: float = 0.1) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="_x")
    lr = LogisticRegression(
        featuresCol="_x",
        labelCol=label,
        regParam=2.0 * l2,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
    )
    return Pipeline(stages=[assembler, lr]).fit(train.select(*features, F.col(label).cast("double").alias(label)))


def weights_table(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    """One row per term: 'intercept' and each feature."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [(f, float(w)) for f, w in zip(features, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term STRING, weight DOUBLE")


def churn_probability(model: PipelineModel, df: DataFrame, keep: list[str], name: str = "churn_probability") -> DataFrame:
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability")[1].alias(name))


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
