"""Model invariants: optimality, agreement with explicit pairs, persistence."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapselens.models import boosting, logistic
from lapselens.models.ranker import RankerWeights, fit_ranker, pair_objective_at

FEATURES = ["x1", "x2", "x3"]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(120, 3))
    logit = 1.5 * x[:, 0] - x[:, 1] + 0.3
    y = (rng.random(120) < 1 / (1 + np.exp(-logit))).astype(float)
    rows = [(i, float(a), float(b), float(c), float(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, x3 double, label double"), x, y


def test_logistic_gradient_vanishes(spark, data):
    df, x, y = data
    model = logistic.fit_pointwise(df, FEATURES, "label", l2=0.1)
    lr = model.stages[-1]
    w, b = lr.coefficients.toArray(), lr.intercept
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) / len(y) + 0.2 * w
    grad_b = np.mean(p - y)
    assert np.abs(grad_w).max() < 1e-6 and abs(grad_b) < 1e-6
    assert w[0] > 0 and w[1] < 0


def _explicit_pairs(x, y, theta, l2=0.1):
    s = 1 / (1 + np.exp(-(x @ theta[1:] + theta[0])))
    pos, neg = s[y == 1], s[y == 0]
    d = pos[:, None] - neg[None, :]
    return float(np.mean(np.log1p(np.exp(-d))) + l2 * theta[1:] @ theta[1:])


def test_ranker_matches_explicit_pairs(spark, data):
    df, x, y = data
    weights = fit_ranker(df, FEATURES, "label")
    theta = np.array([weights.intercept, *weights.weights])
    f, gnorm = pair_objective_at(df, FEATURES, weights)
    assert f == pytest.approx(_explicit_pairs(x, y, theta), abs=2.5e-5)
    assert f < _explicit_pairs(x, y, np.zeros(4))
    assert gnorm < 1e-3
    # the numerical gradient of the explicit objective is near zero too
    eps = 1e-5
    num = [(_explicit_pairs(x, y, theta + eps * e) - _explicit_pairs(x, y, theta - eps * e)) / (2 * eps) for e in np.eye(4)]
    assert np.linalg.norm(num) < 1e-3
    assert weights.weights[0] > 0


def test_ranker_weights_round_trip(spark, data):
    df, _, _ = data
    weights = fit_ranker(df, FEATURES, "label")
    again = RankerWeights.from_table(weights.table(spark), FEATURES)
    a = df.select("id", weights.score().alias("s")).orderBy("id").collect()
    b = df.select("id", again.score().alias("s")).orderBy("id").collect()
    assert a == b and all(0 < r["s"] < 1 for r in a)


def test_saved_models_predict_identically(spark, data, scratch):
    df, _, _ = data
    model = logistic.fit_pointwise(df, FEATURES, "label")
    logistic.save(model, f"{scratch}/lr")
    p1 = logistic.churn_probability(model, df, ["id"]).orderBy("id").collect()
    p2 = logistic.churn_probability(logistic.load(f"{scratch}/lr"), df, ["id"]).orderBy("id").collect()
    assert p1 == p2
    settings = boosting.BoostingSettings(0.1, 3, 0.8, max_iter=8, patience=3, seed=7)
    fit = boosting.fit_early_stopped("regressor", df, df, FEATURES, "label", settings)
    boosting.save(fit.model, f"{scratch}/gbt")
    q1 = boosting.predict(fit.model, df, ["id"], "p", "regressor").orderBy("id").collect()
    q2 = boosting.predict(boosting.load(f"{scratch}/gbt"), df, ["id"], "p", "regressor").orderBy("id").collect()
    assert q1 == q2


def test_every_tree_is_shrunk(spark, data):
    df, x, y = data
    fit = boosting.fit_early_stopped("regressor", df, df, FEATURES, "label", boosting.BoostingSettings(0.01, 2, max_iter=1))
    assert fit.model.start == pytest.approx(y.mean()) and fit.ended_by == "limit"
    # One tree moves each row by a hundredth of its leaf's mean residual.
    leaf = boosting._leaves(x, fit.model.feature[0], fit.model.cut[0], fit.model.left[0])
    for n in np.unique(leaf):
        assert fit.model.value[0][n] == pytest.approx(0.01 * (y[leaf == n] - y.mean()).mean())


def test_first_split_is_the_best_one(spark, data):
    df, x, y = data
    fit = boosting.fit_early_stopped("regressor", df, df, FEATURES, "label", boosting.BoostingSettings(1.0, 1, max_iter=1, max_bins=500))
    spread = lambda part: ((part - part.mean()) ** 2).sum() if len(part) else 0.0
    best = min(spread(y[x[:, j] <= c]) + spread(y[x[:, j] > c]) for j in range(3) for c in x[:, j])
    assert len(y) * fit.train_curve[0] ** 2 == pytest.approx(best)


def test_patience_ends_the_fit_and_beats_the_mean(spark, data):
    df, x, y = data
    train, held = df.where("id % 3 <> 0"), df.where("id % 3 = 0")
    fit = boosting.fit_early_stopped("regressor", train, held, FEATURES, "label", boosting.BoostingSettings(0.1, 4, 0.7, max_iter=2000, patience=50))
    curve = fit.validation_curve
    assert fit.ended_by == "patience" and len(curve) == fit.best_round + 50 == np.argmin(curve) + 51
    assert len(fit.model.value) == fit.best_round
    ids = np.arange(len(y))
    assert min(curve) < np.sqrt(np.mean((y[ids % 3 == 0] - y[ids % 3 != 0].mean()) ** 2))


def test_classifier_loss_is_binary_log_loss(spark, data):
    df, _, _ = data
    settings = boosting.BoostingSettings(0.1, 2, max_iter=3, patience=10, seed=1)
    fit = boosting.fit_early_stopped("classifier", df, df, FEATURES, "label", settings)
    assert fit.best_round == 3
    probs = boosting.predict(fit.model, df, ["label"], "p", "classifier").collect()
    manual = np.mean([-(r["label"] * math.log(r["p"]) + (1 - r["label"]) * math.log(1 - r["p"])) for r in probs])
    assert fit.train_curve[-1] == pytest.approx(manual, rel=1e-6)


@pytest.mark.parametrize("kind", ["regressor", "classifier"])
def test_one_task_and_many_give_the_same_trees(spark, monkeypatch, kind):
    rows = spark.range(24_000).select("id", *[((F.xxhash64("id", F.lit(c)) % 100_000) / 1000).alias(c) for c in FEATURES])
    signal = F.col("x1") * 2 - F.abs("x2") + F.col("x3") * F.col("x1") / 50
    df = rows.withColumn("label", signal if kind == "regressor" else (signal > 0).cast("double"))
    train, held = df.where("id % 4 <> 0"), df.where("id % 4 = 0")
    settings = boosting.BoostingSettings(0.3, 5, 0.7, 0.7, 64, max_iter=4, max_leaves=12, leaf_penalty=0.5)
    monkeypatch.setattr(boosting, "FRESH_ROUNDS", 3)
    one = boosting.fit_early_stopped(kind, train, held, FEATURES, "label", settings)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 1500)  # sixteen blocks
    many = boosting.fit_early_stopped(kind, train.repartition(7), held, FEATURES, "label", settings)
    assert (one.model.feature == many.model.feature).all() and (one.model.cut == many.model.cut).all()
    assert np.allclose(one.model.value, many.model.value) and max((one.model.feature >= 0).sum(1)) == 11
    # Both curves cover every row of their split.
    for fit in (one, many):
        for part, curve in ((train, fit.train_curve), (held, fit.validation_curve)):
            p = np.array(boosting.predict(fit.model, part, ["label"], "p", kind).collect(), dtype=float)
            error = np.sqrt(np.mean((p[:, 0] - p[:, 1]) ** 2)) if kind == "regressor" else -np.mean(np.log(np.abs(1 - p[:, 0] - p[:, 1])))
            assert fit.best_round == 4 and curve[-1] == pytest.approx(error)


def _best_first(x, g, h, leaves):
    """Split the leaf with the largest gain until there are ``leaves``; returns groups of rows."""

    def best(rows):
        use = lambda r: g[r].sum() ** 2 / h[r].sum()
        found = [(use(rows[x[rows, j] <= c]) + use(rows[x[rows, j] > c]) - use(rows), j, c) for j in range(x.shape[1]) for c in np.unique(x[rows, j])[:-1]]
        return max(found, default=(-1, 0, 0))

    parts = [np.arange(len(x))]
    while len(parts) < leaves:
        gain, i = max((best(p)[0], i) for i, p in enumerate(parts))
        rows = parts.pop(i)
        _, j, c = best(rows)
        parts += [rows[x[rows, j] <= c], rows[x[rows, j] > c]]
    return {frozenset(p.tolist()) for p in parts}


@pytest.mark.parametrize("leaves", [2, 5, 9, 20])
def test_leaf_limit_keeps_the_splits_of_best_first_growth(spark, data, leaves):
    df, x, y = data
    settings = boosting.BoostingSettings(1.0, None, max_bins=500, max_iter=1, max_leaves=leaves)
    model = boosting.fit_early_stopped("regressor", df.withColumn("target", F.col("x1") * F.col("x2")), df.withColumn("target", F.lit(0.0)), FEATURES, "target", settings).model
    leaf = boosting._leaves(x, model.feature[0], model.cut[0], model.left[0])
    target = x[:, 0] * x[:, 1]
    assert {frozenset(np.nonzero(leaf == n)[0].tolist()) for n in np.unique(leaf)} == _best_first(x, target - target.mean(), np.ones(len(x)), leaves)


def test_penalty_shrinks_leaves_towards_zero(spark):
    # Labels 0, 0, 0, 1, 1, 1: p is 0.5, so each side has a summed gradient of 1.5 and a curvature of 0.75.
    df = spark.createDataFrame([(float(i), float(i > 2)) for i in range(6)], "x double, label double")
    for penalty, value in ((0.0, 2.0), (1.0, (1.5 - 1.0) / 0.75), (1.5, 0.0)):
        settings = boosting.BoostingSettings(1.0, 1, max_iter=1, leaf_penalty=penalty)
        model = boosting.fit_early_stopped("classifier", df, df, ["x"], "label", settings).model
        scores = model.score(np.arange(6.0)[:, None])
        assert scores == pytest.approx([-value] * 3 + [value] * 3)


def _jobs(spark, name, run):
    """How many Spark jobs ``run`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_a_round_over_many_blocks_is_one_job_a_level_and_one_for_the_scores(spark, data, monkeypatch):
    df, _, _ = data
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 60)
    fit = lambda rounds: boosting.fit_early_stopped("regressor", df, df, FEATURES, "label", boosting.BoostingSettings(0.1, 2, max_iter=rounds))
    few, many = (_jobs(spark, f"rounds-{n}", lambda: fit(n)) for n in (2, 6))
    assert many - few == 4 * (2 + 1)


def test_rows_go_on_from_the_node_that_they_have_reached():
    x = np.random.default_rng(3).integers(0, 9, size=(200, 3))
    tree = boosting.Tree()
    left = tree.split(0, 1, 4, (0.1, 0.2))
    reached = tree.leaves(x)
    tree.split(left + 1, 2, 3, (0.3, 0.4))
    assert (tree.leaves(x, reached) == tree.leaves(x)).all() and len(np.unique(tree.leaves(x))) == 3
