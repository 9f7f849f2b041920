"""Whitening of embeddings with Spark's distributed block matrices.

Rows are centred, numbered and laid into a block matrix. The matrix times its own
transpose gives the scatter of all dimensions, whose eigenvectors are found locally:
the scatter has one row and column per dimension, however many vectors there are.
A second block product projects every row on the leading components and scales each
to variance one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpath.llm.tables import read_table
from cartpath.session import checkpoint_dir

COMPONENTS = 32
# Entries of one matrix block: 1 MiB of doubles.
BLOCK_ENTRIES = 1 << 17
# Eigenvalues below this share of the largest one are rounding noise.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``vectors`` holds one unit eigenvector per column, by falling eigenvalue."""

    rows: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    total_variance: float


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    good = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce(good, F.lit(False))


def embedding_rows(table: DataFrame, steps: int, shift: int = 0, *columns: Column | str) -> DataFrame:
    """``vec_id``, ``columns`` and ``x``: each usable ``embedding`` on an integer grid.

    The grid has ``steps`` to one and starts at ``shift``. Integers make sums and products
    exact. Vectors that are null or hold a null or non-finite entry are dropped.
    """
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps) + shift)
    return table.where(finite(F.col("embedding"))).select("vec_id", *columns, grid.alias("x"))


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``index``, 0 to n-1 without gaps. The result is written to the checkpoint folder,
    so a lost executor can't number rows anew."""
    checkpoint_dir(rows.sparkSession)
    marked = rows.withColumn("_mark", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_mark", 33)
    sizes = marked.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    # One row per input partition, so this window is small.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_mark").bitwiseAND((1 << 33) - 1)
    return marked.withColumn("_part", part).join(F.broadcast(before), "_part").withColumn("index", place).drop("_mark", "_part", "_before")


def block_matrix(rows: DataFrame, size: int) -> BlockMatrix:
    """Blocks of ``rows(index, values)``, each as wide as a whole row of ``size`` entries."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("values").alias("values")), "values")
    return IndexedRowMatrix(vectors, numCols=size).toBlockMatrix(max(1, BLOCK_ENTRIES // size), size)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times the matrix.

    The product is a single block. Spark's option to split the shared dimension lets many
    tasks sum up parts of it; Python's ``multiply`` doesn't pass that option on.
    """
    row_blocks = -(-matrix.numRows() // matrix.rowsPerBlock)
    splits = min(row_blocks, 4 * SparkSession.active().sparkContext.defaultParallelism)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def project(matrix: BlockMatrix, weights: np.ndarray) -> DataFrame:
    """``index`` and ``values`` of every row of the matrix times ``weights``."""
    size, width = weights.shape
    block = ((0, 0), DenseMatrix(size, width, weights.ravel("F")))
    right = BlockMatrix(SparkSession.active().sparkContext.parallelize([block], 1), size, width, size, width)
    product = matrix.multiply(right).toIndexedRowMatrix()
    rows = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return MLUtils.convertVectorColumnsToML(rows, "vector").select("index", F.col("vector").alias("values"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float]:
    """Whiten ``vectors(x array<bigint>)``; other columns travel along.

    Returns the rows with ``deviation`` (exact decimal: the sum over dimensions of
    ``(n * x - sum)^2``) and ``whitened`` (an array of up to ``components`` doubles), the
    fitted whitening and the largest difference between the covariance of the whitened
    rows and the identity. Vectors of another length than the most frequent one (the longer
    of two) are dropped. Components without variance are left out. Repeated rows count as
    often as they occur; an empty table gives no rows.
    """
    lengths = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = numbered(vectors.where(F.size("x") == (lengths["size"] if lengths else 0)))
    sums = {r["pos"]: (r["n"], int(r["s"])) for r in rows.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("s")).collect()}
    if not sums:
        nothing = rows.select("*", F.lit(None).cast("decimal(38,0)").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened"))
        return nothing.drop("index").limit(0), Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0), 0.0
    size, n = len(sums), sums[0][0]
    totals = [sums[i][1] for i in range(size)]
    off = F.zip_with("x", F.lit(totals), lambda x, s: x * n - s)
    square = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    centred = block_matrix(rows.select("index", F.transform(off, lambda d: d / F.lit(float(n))).alias("values")), size)
    covariance = scatter(centred) / n
    values, found = np.linalg.eigh((covariance + covariance.T) / 2)
    values, found = values[::-1], found[:, ::-1]
    kept = int((values[:components] > max(values[0], 0.0) * LEAST_SHARE).sum())
    fitted = Whitening(n, totals, values[:kept], found[:, :kept], float(np.trace(covariance)))
    if not kept:
        return rows.select("*", square.alias("deviation"), F.array().cast("array<double>").alias("whitened")).drop("index"), fitted, 0.0
    projected = project(centred, fitted.vectors / np.sqrt(fitted.values)).select("index", vector_to_array("values").alias("values")).checkpoint()
    error = float(np.abs(scatter(block_matrix(projected, kept)) / n - np.eye(kept)).max())
    whitened = rows.withColumn("deviation", square).join(projected.withColumnRenamed("values", "whitened"), "index").drop("index")
    return whitened, fitted, error


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on up to 32 whitened components, one row per component.

    Vectors are put on a grid of 64 steps to one, shifted by a million, so sums are exact.
    """
    rows, fitted, error = whiten(embedding_rows(read_table(spark, folder, "embeddings"), 64, 1_000_000))
    shares = [float(v / fitted.total_variance) for v in fitted.values] or [0.0]
    return rows.select("vec_id", F.lit(fitted.rows).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened", F.element_at(F.lit(shares), F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error")
    )
