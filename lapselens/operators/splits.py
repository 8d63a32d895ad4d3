"""Seeded train / validation / test splits with exact sizes.

Membership is a function of the key and a seed only: rows are ranked by
``xxhash64(key, seed)`` (ties by key), so repartitioning, reordering or
rerunning never moves a row. The rank is computed without a global sort in
one task: rows are counted per hash prefix (at most ``2**bits`` buckets per
class, a proven bound, so the offsets table is broadcast), each bucket gets
its offset, and rows are ranked inside their bucket only.

Sizes: test takes ⌈p·n⌉ rows; validation takes ⌈(p + 0.1)·r⌉ of the r rows
left; train takes the rest (100 rows give 42 / 28 / 30). The stratified
version gives each class ⌊t·m_c/m⌋ rows of every cut and hands the
leftovers to the largest remainders, so class shares are kept.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")


def split_sizes(n: int, test_share: float = 0.3, extra_validation: float = 0.1) -> tuple[int, int, int]:
    """(train, validation, test) row counts, computed in exact fractions."""
    p = Fraction(str(test_share))
    n_test = math.ceil(p * n)
    rest = n - n_test
    n_val = math.ceil((p + Fraction(str(extra_validation))) * rest)
    return rest - n_val, n_val, n_test


def largest_remainder(total: int, sizes: dict, take: int) -> dict:
    """Split ``take`` rows over classes in proportion to ``sizes`` (summing to ``total``)."""
    if total == 0:
        return {c: 0 for c in sizes}
    exact = {c: Fraction(take * m, total) for c, m in sizes.items()}
    out = {c: math.floor(v) for c, v in exact.items()}
    left = take - sum(out.values())
    order = sorted(sizes, key=lambda c: (-(exact[c] - out[c]), str(c)))
    for c in order[:left]:
        out[c] += 1
    return out


def hash_positions(df: DataFrame, key: str, seed: int, by: list[str] | None = None, bits: int = 12) -> DataFrame:
    """Add ``_pos``: 0-based rank of each row by (xxhash64(key, seed), key) within ``by``."""
    by = by or []
    h = F.xxhash64(F.col(key), F.lit(seed))
    x = df.withColumn("_h", h).withColumn("_hb", F.shiftrightunsigned(F.col("_h"), 64 - bits))
    counts = x.groupBy(*by, "_hb").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*by).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_hb", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*by, "_hb").orderBy("_h", key)
    x = x.withColumn("_in", F.row_number().over(inside))
    x = x.join(F.broadcast(offsets), [*by, "_hb"])
    return x.withColumn("_pos", F.col("_off") + F.col("_in") - 1).drop("_h", "_hb", "_off", "_in")


def random_split(df: DataFrame, key: str, seed: int = 42, test_share: float = 0.3, n: int | None = None) -> DataFrame:
    """Add ``split`` with the exact 3-way sizes; membership by seeded key hash."""
    n = df.count() if n is None else n
    _, n_val, n_test = split_sizes(n, test_share)
    pos = F.col("_pos")
    split = F.when(pos < n_test, "test").when(pos < n_test + n_val, "validation").otherwise("train")
    return hash_positions(df, key, seed).withColumn("split", split).drop("_pos")


def stratified_quotas(class_sizes: dict, test_share: float = 0.3) -> dict:
    """Per class: (test rows, validation rows)."""
    n = sum(class_sizes.values())
    _, n_val, n_test = split_sizes(n, test_share)
    test = largest_remainder(n, class_sizes, n_test)
    rest = {c: class_sizes[c] - test[c] for c in class_sizes}
    val = largest_remainder(n - n_test, rest, n_val)
    return {c: (test[c], val[c]) for c in class_sizes}


def stratified_split(df: DataFrame, key: str, label: str, seed: int = 42, test_share: float = 0.3) -> DataFrame:
    """Add ``split`` keeping each class's share in every part.

    Class sizes are one small aggregate (one row per class); the quotas are
    applied per class to the seeded hash rank within that class.
    """
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if None in sizes:
        raise ValueError(f"{label} has nulls; a class is needed for every row")
    quotas = stratified_quotas(sizes, test_share)
    pos = F.col("_pos")
    test_q = F.lit(0)
    val_q = F.lit(0)
    for c, (t, v) in quotas.items():
        test_q = F.when(F.col(label) == F.lit(c), F.lit(t)).otherwise(test_q)
        val_q = F.when(F.col(label) == F.lit(c), F.lit(v)).otherwise(val_q)
    split = F.when(pos < test_q, "test").when(pos < test_q + val_q, "validation").otherwise("train")
    return hash_positions(df, key, seed, by=[label]).withColumn("split", split).drop("_pos")
