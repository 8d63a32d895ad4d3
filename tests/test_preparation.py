"""Splits, standardization, principal axes and correlations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapselens.operators.correlation import correlation_pairs, top_correlations
from lapselens.operators.scaling import PrincipalAxes, Standardizer
from lapselens.operators.splits import largest_remainder, random_split, split_sizes, stratified_split

MATRIX = [(1, 1, 2, 5, 1), (2, 2, 4, 3, 0), (3, 3, 6, 4, 0), (4, 4, 8, 1, 0), (5, 5, 10, 2, 1)]
COLS = ["a", "b", "c", "d"]


@pytest.fixture()
def matrix(spark):
    return spark.createDataFrame(MATRIX, "id long, a long, b long, c long, d long")


def test_split_sizes():
    assert split_sizes(100) == (42, 28, 30)
    for n in range(1, 300):
        tr, va, te = split_sizes(n)
        assert tr + va + te == n and te == -(-3 * n // 10) and va == -(-4 * (n - te) // 10)


def test_largest_remainder():
    assert largest_remainder(10, {0: 7, 1: 3}, 3) == {0: 2, 1: 1}
    assert sum(largest_remainder(101, {0: 50, 1: 51}, 31).values()) == 31


def test_splits_are_fixed_by_key_and_seed(spark):
    df = spark.range(997).withColumnRenamed("id", "customer_no").withColumn("churned", (F.col("customer_no") % 4 == 0).cast("int"))
    a = {r[0]: r[1] for r in random_split(df, "customer_no").select("customer_no", "split").collect()}
    b = {r[0]: r[1] for r in random_split(df.repartition(7).orderBy(F.rand(1)), "customer_no").select("customer_no", "split").collect()}
    assert a == b and len(a) == 997
    counts = {s: list(a.values()).count(s) for s in ("train", "validation", "test")}
    assert (counts["train"], counts["validation"], counts["test"]) == split_sizes(997)
    s = stratified_split(df, "customer_no", "churned").groupBy("split", "churned").count().collect()
    shares = {}
    for r in s:
        shares.setdefault(r["split"], {})[r["churned"]] = r["count"]
    for part in shares.values():
        assert abs(part[1] / (part[0] + part[1]) - 250 / 997) < 0.01
    s2 = {r[0]: r[1] for r in stratified_split(df.repartition(5), "customer_no", "churned").select("customer_no", "split").collect()}
    s1 = {r[0]: r[1] for r in stratified_split(df, "customer_no", "churned").select("customer_no", "split").collect()}
    assert s1 == s2


def test_standardize_and_pca_example(spark, matrix):
    st = Standardizer.fit(matrix, COLS)
    z = st.transform(matrix, ["id"])
    assert [r["a"] for r in z.orderBy("id").collect()] == pytest.approx([-1.414214, -0.707107, 0, 0.707107, 1.414214], abs=1e-6)
    axes = PrincipalAxes.fit(z, COLS, 2)
    assert list(axes.variance_share) == pytest.approx([0.687825, 0.264686], abs=1e-6)
    assert list(axes.singular_values) == pytest.approx([3.708975, 2.300807], abs=1e-6)
    pc1 = [r["pc_1"] for r in axes.transform(z, ["id"]).orderBy("id").collect()]
    assert pc1 == pytest.approx([-2.549542, -0.755463, -0.315407, 1.68286, 1.937552], abs=1e-6)


def test_pca_agrees_with_numpy_up_to_sign(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6))
    df = spark.createDataFrame([tuple(float(v) for v in row) for row in x], ", ".join(f"x{i} double" for i in range(6)))
    axes = PrincipalAxes.fit(df, [f"x{i}" for i in range(6)], 3)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    for j in range(3):
        v = vecs[:, order[j]]
        assert abs(abs(np.dot(v, axes.axes[j])) - 1) < 1e-8
        assert axes.variance_share[j] == pytest.approx(vals[order[j]] / vals.sum(), rel=1e-8)
        assert max(axes.axes[j], key=abs) > 0


def test_fit_ignores_other_splits(spark, matrix):
    rows = matrix.withColumn("split", F.when(F.col("id") <= 4, "train").otherwise("test"))
    changed = rows.withColumn("a", F.when(F.col("split") == "test", F.lit(1000)).otherwise(F.col("a")))
    fit = lambda df: Standardizer.fit(df.where("split = 'train'"), COLS)
    assert fit(rows) == fit(changed)


def test_too_few_rows_for_components(spark, matrix):
    with pytest.raises(ValueError, match="principal components"):
        PrincipalAxes.fit(matrix.limit(2), COLS, 3)


def test_correlations(spark, matrix):
    pairs = {(r["col_a"], r["col_b"]): r["abs_corr"] for r in correlation_pairs(matrix, COLS).collect()}
    assert len(pairs) == 6
    assert pairs[("a", "b")] == pytest.approx(1.0) and pairs[("a", "c")] == pytest.approx(0.8)
    assert pairs[("c", "d")] == pytest.approx(0.288675, abs=1e-6) and pairs[("a", "d")] == pytest.approx(0.0, abs=1e-9)
    top = [(r["col_a"], r["col_b"]) for r in top_correlations(correlation_pairs(matrix, COLS), COLS, 3).collect()]
    assert top == [("a", "b"), ("a", "c"), ("b", "c")]
    const = matrix.withColumn("d", F.lit(1))
    assert {r["abs_corr"] for r in correlation_pairs(const, COLS).where("col_b = 'd'").collect()} == {None}


def test_correlations_with_holes_use_pairwise_rows(spark, matrix):
    holes = matrix.withColumn("c", F.when(F.col("id") == 3, F.lit(None)).otherwise(F.col("c")))
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_pairs(holes, COLS).collect()}
    a = np.array([1, 2, 4, 5.0])
    c = np.array([5, 3, 1, 2.0])
    assert got[("a", "c")] == pytest.approx(np.corrcoef(a, c)[0, 1], abs=1e-12)
    assert got[("a", "b")] == pytest.approx(1.0)
    full = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_pairs(matrix, COLS).collect()}
    assert full[("a", "c")] == pytest.approx(-0.8)
