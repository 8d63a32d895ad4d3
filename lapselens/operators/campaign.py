"""Sizing a retention campaign from churn scores, and turning the scores into probabilities."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapselens.operators.metrics import CHURN_MODELS, valid_scores
from lapselens.sources.store import TableStore


def churn_lift(scored: DataFrame, store: TableStore) -> DataFrame:
    """How many lapsing customers each tenth of the customers, by falling score, would reach.

    A customer counts once per model, with its latest score. Per (model,
    split) the customers are ranked by score, ties by the smaller number, and
    cut into ten equal parts. The ranking is a distributed sort, stored once:
    the place of a row is its place in its sorted part plus the lengths of the
    parts before, so neither a large group nor a common score lands in one task.
    """
    groups = ["model", "split"]
    latest = scored.groupBy("model", "customer_no").agg(F.max_by(F.struct("split", "actual", "score"), F.struct("scored_at", "score", "split", "actual")).alias("s"))
    ranked = latest.select("model", "s.*", "customer_no").orderBy(*groups, F.col("score").desc(), "customer_no")
    store.write("ranked", ranked.withColumn("at", F.monotonically_increasing_id()))
    ranked = store.read("ranked").withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*groups)
    parts = ranked.groupBy(*groups, "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.count_if(F.col("actual") == 1).alias("hits"))
    parts = parts.select(
        *groups,
        "part",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"),
        F.sum("n").over(every).alias("n"),
        F.sum("hits").over(every).alias("hits"),
    )
    place = F.col("at") + F.col("shift")
    tenths = ranked.join(parts, [*groups, "part"]).withColumn("decile", F.ceil(place * 10 / F.col("n")).cast("int"))
    lapsed, customers = F.count_if(F.col("actual") == 1), F.count(F.lit(1))
    found = tenths.groupBy(*groups, "decile").agg(
        customers.alias("customers"), lapsed.alias("lapsed"), F.min("score").alias("min_score"), F.max("n").alias("n"), F.nullif(F.max("hits"), F.lit(0)).alias("hits")
    )
    reached = F.sum("lapsed").over(Window.partitionBy(*groups).orderBy("decile").rowsBetween(Window.unboundedPreceding, 0))
    lift = F.col("lapsed") / F.col("customers") / (F.col("hits") / F.col("n"))
    return found.select(*groups, "decile", "customers", "lapsed", "min_score", lift.alias("lift"), (reached / F.col("hits")).alias("captured_share"))


def calibrate_churn_scores(scored: DataFrame, models: tuple[str, ...] = CHURN_MODELS) -> DataFrame:
    """Each customer's probability of lapsing, from a score that only ranks customers.

    Per model, the probability is the non-decreasing function of the score that
    fits the validation customers best by least squares (isotonic regression).
    It is a straight line between neighbouring validation scores and constant
    beyond them; without validation customers it is null. A customer counts once
    per model, with its latest finite score. Equal scores are counted together
    before the fit, whose result has a step for each change of probability.
    """
    finite = valid_scores(scored, models).where(F.abs("score") < F.lit(float("inf")))
    latest = finite.groupBy("model", "customer_no").agg(F.max_by(F.struct("split", "actual", "score"), F.struct("scored_at", "score", "split", "actual")).alias("s"))
    latest = VectorAssembler(inputCols=["score"], outputCol="_x").transform(latest.select("model", "customer_no", "s.*"))

    def calibrated(model: str) -> DataFrame:
        rows = latest.where(F.col("model") == model)
        lapsed = F.when(F.col("actual") == 1, 1.0).otherwise(0.0)
        seen = rows.where(F.col("split") == "validation").groupBy("score", "_x").agg(F.avg(lapsed).alias("y"), F.count(F.lit(1)).cast("double").alias("n"))
        if seen.isEmpty():
            return rows.withColumn("lapse_probability", F.lit(None).cast("double"))
        fit = IsotonicRegression(featuresCol="_x", labelCol="y", weightCol="n", predictionCol="lapse_probability").fit(seen)
        return fit.transform(rows)

    return reduce(DataFrame.unionByName, map(calibrated, models)).select("model", "customer_no", "split", "score", "lapse_probability")
