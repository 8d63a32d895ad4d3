"""Pairwise Pearson correlation of feature columns.

Correlation is taken over the rows where both values of a pair are present.

- When no row has a null in the columns (the usual case for a training
  table of complete rows), one pass of Spark ML's ``Correlation`` builds the
  Gram matrix of all columns at once (O(d²) per row in native linear
  algebra) and the d × d result, model-sized, becomes one row per pair.
- Otherwise each row is unpivoted into one (pair, x, y) entry per pair whose
  values are both present, and one aggregate keyed by the pair computes the
  centred sums ``regr_sxx``, ``regr_syy`` and ``regr_sxy``; it combines
  map-side, so only a few rows per pair and task are shuffled.

A constant column, or fewer than two rows, gives null (``try_divide``; NaN
from the Gram path is mapped to null), never a division error.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR_SCHEMA = "col_a STRING, col_b STRING, corr DOUBLE"


def _complete_rows(df: DataFrame, columns: list[str]) -> tuple[int, int]:
    """(rows, rows with a null in any column), in one aggregate."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("holes")).first()
    return row["n"], row["holes"]


def _gram_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    vec = VectorAssembler(inputCols=columns, outputCol="_x").transform(df.select(*[F.col(c).cast("double").alias(c) for c in columns]))
    matrix = Correlation.corr(vec, "_x").first()[0].toArray()
    rows = []
    for i, j in combinations(range(len(columns)), 2):
        v = float(matrix[i, j])
        rows.append((columns[i], columns[j], None if math.isnan(v) else v))
    return df.sparkSession.createDataFrame(rows, PAIR_SCHEMA)


def _pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = list(combinations(columns, 2))
    entries = [
        F.struct(F.lit(i).alias("p"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for i, (a, b) in enumerate(pairs)
    ]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    x, y = F.col("x"), F.col("y")
    sums = long.groupBy("p").agg(
        F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias("corr")
    )
    names = df.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "p INT, col_a STRING, col_b STRING")
    return names.join(sums.hint("merge"), "p", "left").select("col_a", "col_b", "corr")


def correlation_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per unordered pair (col_a listed before col_b): corr and |corr|."""
    n, holes = _complete_rows(df, columns)
    if holes == 0 and n >= 2:
        long = _gram_correlations(df, columns)
    else:
        long = _pairwise_correlations(df, columns)
    clean = F.when(F.isnan("corr"), F.lit(None)).otherwise(F.col("corr"))
    return long.select("col_a", "col_b", clean.alias("corr")).withColumn("abs_corr", F.abs("corr"))


def top_correlations(pairs: DataFrame, columns: list[str], n: int = 5) -> DataFrame:
    """The ``n`` pairs with the largest |corr| (rounded to 9 decimals), ties in column order."""
    order = {c: i for i, c in enumerate(columns)}
    position = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    ranked = pairs.where(F.col("abs_corr").isNotNull()).withColumn("_r", F.round("abs_corr", 9))
    ranked = ranked.withColumn("_a", position[F.col("col_a")]).withColumn("_b", position[F.col("col_b")])
    key = [F.col("_r").desc(), F.col("_a"), F.col("_b")]
    top = ranked.orderBy(*key).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*key)).cast("int").alias("rank"), "col_a", "col_b", "corr", "abs_corr"
    )
