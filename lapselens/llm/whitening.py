"""Embeddings turned and scaled so that their components are uncorrelated and of variance one.

Vectors are first rounded to whole steps, so that counts and sums are exact whatever the
order in which they are added. The distinct ones, centred and indexed, form a distributed
block matrix. Its transpose times itself is the scatter matrix, which is as small as the
vectors are long and is decomposed on the driver. All rows, in a block matrix of their own,
are then multiplied by the whitening matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.llm.scratch import Scratch

ROWS_PER_BLOCK = 4096
# Bits of monotonically_increasing_id below the number of the partition.
WITHIN = (1 << 33) - 1
# Directions with a smaller share of the largest variance have none: rounding makes up the rest.
FLAT = 1e-12
RESULT = {"component": "int", "n": "bigint", "deviation": "decimal(38,0)", "whitened": "double", "explained": "double", "identity_error": "double"}


def _indexed(rows: DataFrame, scratch: Scratch, name: str) -> tuple[DataFrame, int]:
    """Store ``rows`` with a gapless ``index`` from 0, and count them.

    The driver gets one number per partition.
    """
    numbered = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33).cast("int"))
    stored = scratch.store(numbered, name)
    sizes = {r["part"]: r["count"] for r in stored.groupBy("part").count().collect()}
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1))])
    starts = F.lit(before.tolist()).cast("array<bigint>")
    index = F.get(starts, F.col("part")) + F.col("row").bitwiseAND(F.lit(WITHIN))
    return stored.withColumn("index", index).drop("row", "part"), int(before[-1])


def _matrix(rows: DataFrame, mean: np.ndarray) -> BlockMatrix:
    """The centred vectors ``x`` of indexed rows as a block matrix."""
    centred = F.zip_with("x", F.lit(mean.tolist()), lambda x, m: x.cast("double") - m)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(ROWS_PER_BLOCK, len(mean))


def _scatter(matrix: BlockMatrix, n: int) -> np.ndarray:
    """The transpose of a matrix times the matrix.

    The product is a single block, so the rows are first dealt into splits that are
    multiplied apart and then summed. Only the JVM's method takes their number.
    """
    splits = max(1, min(-(-n // ROWS_PER_BLOCK), 4096))
    across = matrix.transpose()
    product = across._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _principal(scatter: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances in falling order and their unit directions, as columns."""
    values, vectors = np.linalg.eigh(scatter / n)
    return np.maximum(values[::-1], 0), vectors[:, ::-1]


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """One row per vector and component, for the ``components`` directions of largest variance.

    Entries are rounded down to multiples of 1 / ``steps`` and counted in these steps; all
    columns are in them. Statistics cover each distinct rounded vector once, however many
    copies it has.

    Columns: vec_id, component (from 1), n (distinct vectors), deviation (squared distance
    from the mean times n squared, exact, as decimal; null beyond 38 digits), whitened, explained (the direction's
    share of the variance) and identity_error (how far the covariance of the whitened
    vectors is from the identity). Vectors that are null, empty or hold a null, NaN or
    infinite entry give no row. Each length of vectors is a space of its own. A direction
    without variance has a null ``whitened`` and doesn't count in ``identity_error``.
    Repeated rows and null ids are kept; an empty table gives an empty result. Other
    columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    sound = F.expr("size(v) > 0 and forall(v, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))")
    given = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")).where(sound)
    rounded = scratch.store(given.select("vec_id", F.transform("v", lambda c: F.floor(c * steps)).alias("x")), "rounded")
    lengths = sorted(r[0] for r in rounded.select(F.size("x")).distinct().collect())
    parts = [_whitened(scratch, rounded.where(F.size("x") == d), d, components) for d in lengths]
    if not parts:
        return rounded.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in RESULT.items()])
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _whitened(scratch: Scratch, rows: DataFrame, length: int, components: int) -> DataFrame:
    """The result for the vectors of one length."""
    distinct, n = _indexed(rows.select("x").distinct(), scratch, f"distinct-{length}")
    each = [F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(length)]
    sums = [int(s) for s in distinct.agg(F.array(*each)).first()[0]]
    mean = np.array([s / n for s in sums])

    fitted = _matrix(distinct, mean)
    variances, directions = _principal(_scatter(fitted, n), n)
    kept = min(components, length)
    firm = int((variances[:kept] > FLAT * max(variances[0], 1e-300)).sum())
    whitening = directions[:, :firm] / np.sqrt(variances[:firm])
    error = None
    everything, _ = _indexed(rows, scratch, f"rows-{length}")
    if firm:
        sc = scratch.spark.sparkContext
        turn = BlockMatrix(sc.parallelize([((0, 0), Matrices.dense(length, firm, whitening.ravel("F").tolist()))], 1), length, firm)
        covariance = _scatter(fitted.multiply(turn), n) / n
        error = float(np.abs(covariance - np.eye(firm)).max())
        product = _matrix(everything, mean).multiply(turn).toIndexedRowMatrix().rows
        projected = product.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("index bigint, whitened array<double>")
    exact = F.zip_with("x", F.lit([str(s) for s in sums]).cast("array<decimal(38,0)>"), lambda x, s: x.cast("decimal(38,0)") * n - s)
    deviation = F.aggregate(exact, F.lit(0).cast("decimal(38,0)"), lambda total, d: F.try_add(total, F.try_multiply(d, d)).cast("decimal(38,0)"))
    measured = everything.select("index", "vec_id", deviation.alias("deviation"))
    joined = measured.join(projected.hint("merge"), "index") if firm else measured.withColumn("whitened", F.array().cast("array<double>"))
    shares = (variances / max(variances.sum(), 1e-300)).tolist()
    component = F.explode(F.sequence(F.lit(1), F.lit(kept))).alias("component")
    return joined.select("vec_id", component, "deviation", "whitened").select(
        "vec_id",
        "component",
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        F.get("whitened", F.col("component") - 1).alias("whitened"),
        F.get(F.lit(shares), F.col("component") - 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
