"""Model evaluation over scored rows.

Every metric is grouped (per model and split, say) and computed with
aggregates and small windows; no metric gathers one group's rows in one task.

Exact ROC area and pair accuracy need, for each positive, the number of
negatives scoring below it. Scores are first counted per distinct value;
then a small table of per-bucket negative counts (bucket = a coarse,
monotone slice of the score) gives each bucket its offset, and the distinct
scores are ranked inside their own bucket only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapselens.functions.pairs import DEGREE, pair_loss_column

CHURN_MODELS = ("churn_pointwise", "churn_ranker")
CLV_MODEL = "clv_gbt"


def valid_scores(scored: DataFrame, models: tuple[str, ...] | None = None, score: str = "score") -> DataFrame:
    """Rows whose score is neither null nor NaN, optionally of some models."""
    ok = F.col(score).isNotNull() & ~F.isnan(F.col(score))
    if models is not None:
        ok = ok & F.col("model").isin(*models)
    return scored.where(ok)


def _score_counts(df: DataFrame, groups: list[str], label: str, score: str) -> DataFrame:
    y = F.col(label)
    return df.groupBy(*groups, score).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y != 1).alias("_neg")
    )


def negatives_below(counts: DataFrame, groups: list[str], score: str, buckets_per_unit: int = 4096) -> DataFrame:
    """Add ``_below``: negatives in the same group with a strictly lower score.

    ``counts`` has one row per (group, distinct score) with ``_neg``.
    """
    bucket = F.floor(F.col(score) * F.lit(float(buckets_per_unit))).cast("long")
    c = counts.withColumn("_bucket", bucket)
    per_bucket = c.groupBy(*groups, "_bucket").agg(F.sum("_neg").alias("_bneg"))
    ordered = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*groups, "_bucket", F.coalesce(F.sum("_bneg").over(ordered), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_inside", F.coalesce(F.sum("_neg").over(inside), F.lit(0)))
    return c.join(offsets.hint("merge"), [*groups, "_bucket"]).withColumn("_below", F.col("_offset") + F.col("_inside")).drop(
        "_bucket", "_offset", "_inside"
    )


def roc_auc(df: DataFrame, groups: list[str], label: str = "actual", score: str = "score") -> DataFrame:
    """Exact ROC area per group, ties counting one half; null when a class is empty."""
    counts = negatives_below(_score_counts(df, groups, label, score), groups, score)
    pos, neg = F.sum("_pos"), F.sum("_neg")
    wins = F.sum(F.col("_pos") * (F.col("_below") + F.lit(0.5) * F.col("_neg")))
    return counts.groupBy(*groups).agg(
        pos.alias("n_pos"),
        neg.alias("n_neg"),
        F.when((pos > 0) & (neg > 0), wins / (pos.cast("double") * neg)).alias("auc"),
    )


def roc_auc_binned(df: DataFrame, groups: list[str], label: str = "actual", score: str = "score", side: int = 31) -> DataFrame:
    """ROC area from a curve with at most ``side`` squared thresholds, 961 by default.

    The thresholds are quantiles of each group's scores, so a cell holds about as many rows
    wherever the scores lie. Pairs inside one cell count one half, as on the trapezoid
    curve through the cell corners. A row finds its cell among every ``side``-th threshold
    first, then among those in between. ``groups`` names at least one column.
    """
    steps = [i / (side * side) for i in range(1, side * side + 1)]
    cuts = df.groupBy(*groups).agg(F.percentile_approx(score, steps, 20_000).alias("_cuts"))
    coarse = F.transform(F.sequence(F.lit(1), F.lit(side)), lambda i: F.element_at("_cuts", (i * side).cast("int")))
    cuts = cuts.withColumn("_coarse", coarse)
    cuts = cuts.withColumnsRenamed({g: f"_of_{g}" for g in groups})
    df = df.join(cuts, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups])
    below = lambda values: F.size(F.filter(values, lambda t: t < F.col(score)))
    df = df.withColumn("_part", F.least(below(F.col("_coarse")), F.lit(side - 1)))
    cell = F.col("_part") * side + below(F.slice("_cuts", F.col("_part") * side + 1, F.lit(side)))
    y = F.col(label)
    cells = df.groupBy(*groups, cell.alias("_cell")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y != 1).alias("_neg")
    )
    before = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_below", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    pos, neg = F.sum("_pos"), F.sum("_neg")
    wins = F.sum(F.col("_pos") * (F.col("_below") + F.lit(0.5) * F.col("_neg")))
    return cells.groupBy(*groups).agg(
        pos.alias("n_pos"),
        neg.alias("n_neg"),
        F.when((pos > 0) & (neg > 0), wins / (pos.cast("double") * neg)).alias("auc"),
    )


def classification_metrics(df: DataFrame, groups: list[str], label: str = "actual", score: str = "score", eps: float = 1e-7) -> DataFrame:
    """Rows, accuracy at 0.5 and mean log loss with probabilities clipped to [eps, 1-eps]."""
    y = F.col(label).cast("double")
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1.0 - eps))
    hit = ((F.col(score) > 0.5) == (F.col(label) == 1)).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"), F.avg(loss).alias("log_loss")
    )


def pairwise_metrics(df: DataFrame, groups: list[str], label: str = "actual", score: str = "score") -> DataFrame:
    """Pairs, pair accuracy (positive strictly higher) and mean pair loss, without pairs.

    Pair loss is ln(1 + exp(-(s⁺ - s⁻))) averaged over all pairs, from class
    moments of the score (scores in [0, 1]).
    """
    counts = negatives_below(_score_counts(df, groups, label, score), groups, score)
    pos, neg = F.sum("_pos"), F.sum("_neg")
    accuracy = counts.groupBy(*groups).agg(
        (pos * neg).alias("pairs"),
        F.when(pos * neg > 0, F.sum(F.col("_pos") * F.col("_below")) / (pos.cast("double") * neg)).alias("pair_accuracy"),
    )
    s = F.col(score)
    is_pos = F.col(label) == 1
    moments = df.groupBy(*groups).agg(
        *[F.avg(F.when(is_pos, F.pow(s, float(a)))).alias(f"_p{a}") for a in range(DEGREE + 1)],
        *[F.avg(F.when(~is_pos, F.pow(s, float(a)))).alias(f"_n{a}") for a in range(DEGREE + 1)],
    )
    loss = pair_loss_column(lambda a: F.col(f"_p{a}"), lambda a: F.col(f"_n{a}"))
    moments = moments.select(*groups, loss.alias("_loss"))
    joined = accuracy.join(moments.hint("merge"), groups)
    return joined.select(
        *groups, "pairs", "pair_accuracy", F.when(F.col("pairs") > 0, F.col("_loss")).alias("pair_loss")
    )


def regression_error(df: DataFrame, groups: list[str], label: str = "actual", score: str = "score") -> DataFrame:
    """Rows, mean squared error and its root."""
    err = F.pow(F.col(label) - F.col(score), 2)
    return df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse")).withColumn(
        "rmse", F.sqrt("mse")
    )


def value_at_risk_topk(scored: DataFrame, k: int = 100, churn_model: str = "churn_pointwise", clv_model: str = CLV_MODEL) -> DataFrame:
    """The ``k`` customers with the largest churn score × predicted CLV.

    Each model's score is that customer's latest-scored valid row. Ties in
    value go to the smaller customer number. Ranking uses a bounded top-k
    (``orderBy().limit()`` plans as TakeOrderedAndProject), not a full sort.
    """
    rows = valid_scores(scored, (churn_model, clv_model))
    latest = rows.groupBy("customer_no").agg(
        F.max_by(F.when(F.col("model") == churn_model, F.col("score")), F.when(F.col("model") == churn_model, F.col("scored_at"))).alias("churn_score"),
        F.max_by(F.when(F.col("model") == clv_model, F.col("score")), F.when(F.col("model") == clv_model, F.col("scored_at"))).alias("clv_score"),
    )
    both = latest.where(F.col("churn_score").isNotNull() & F.col("clv_score").isNotNull())
    valued = both.withColumn("value_at_risk", F.col("churn_score") * F.col("clv_score"))
    top = valued.orderBy(F.col("value_at_risk").desc(), F.col("customer_no").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("value_at_risk").desc(), F.col("customer_no").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_no", "churn_score", "clv_score", "value_at_risk")


def by_model_split(fn, scored: DataFrame, models: tuple[str, ...]) -> DataFrame:
    """Apply a grouped metric to valid scored rows per (model, split)."""
    return fn(valid_scores(scored, models), ["model", "split"])
