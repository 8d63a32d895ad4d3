"""Whether two feature tables still look alike, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.operators.ordering import sliced_running_sums


def feature_drift(train: DataFrame, predict: DataFrame, features: list[str], digits: int = 6) -> DataFrame:
    """Means of each feature in both tables and the largest distance between its distributions.

    The distance is the largest difference, over all values v, between the
    tables' shares of rows with the feature at most v: 0 for equal
    distributions, 1 if one table lies wholly below the other. Values are
    rounded first, so noise in the last digits can't separate equal ones. A
    table without rows gives a null mean and null distances.
    """
    names = train.sparkSession.createDataFrame([(f,) for f in features], "feature STRING")
    pair = lambda f: F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), digits).alias("value"))
    long = lambda df, is_train: df.select(F.inline(F.array(*[pair(f) for f in features])), F.lit(is_train).alias("t"))
    counts = long(train, 1).unionByName(long(predict, 0)).groupBy("feature", "value").agg(
        F.sum("t").alias("n_train"), F.sum(1 - F.col("t")).alias("n_predict")
    )
    totals = counts.groupBy("feature").agg(
        *[F.sum(n).alias(f"all_{n}") for n in ("n_train", "n_predict")],
        *[(F.sum(F.col("value") * F.col(n)) / F.nullif(F.sum(n), F.lit(0))).alias(m) for n, m in (("n_train", "train_mean"), ("n_predict", "predict_mean"))],
    )
    running = sliced_running_sums(counts, ["feature"], "value", ["n_train", "n_predict"])
    share = lambda n: F.col(f"upto_{n}") / F.nullif(F.col(f"all_{n}"), F.lit(0))
    # One row per feature: its size is that of the feature list, not of the data.
    joined = running.join(F.broadcast(totals), "feature")
    largest = joined.groupBy("feature").agg(F.max(F.abs(share("n_train") - share("n_predict"))).alias("distance"))
    return names.join(totals, "feature", "left").join(largest, "feature", "left").select("feature", "train_mean", "predict_mean", "distance")
