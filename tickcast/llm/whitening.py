"""Embedding whitening: uncorrelated components of unit variance.

Rows are centred and indexed into a distributed block matrix. Its transpose
times itself is the scatter matrix, which is as small as one vector squared and
is decomposed locally; multiplying the blocks by the scaled directions projects
every row.

Left out are rows whose vector is null, holds a null or non-finite entry, or
differs in length from most others (the longer of equally common lengths).
Repeated rows count as often as they occur. A component without variance, as in
a table of equal vectors, is 0 for every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.session import materialize

COMPONENTS = 8
# Entries of one block; about 8 bytes each.
BLOCK_CELLS = 1 << 20
LEAST_BLOCK_ROWS = 1_024
# Spark's driver keeps the position of every block, so larger tables get larger blocks.
MOST_SMALL_BLOCKS = 100_000
# Row blocks that one task multiplies for the scatter matrix.
BLOCKS_PER_TASK = 16
# Eigenvalues below this share of the total variance are rounding errors.
NO_VARIANCE = 1e-13


@dataclass
class Whitening:
    """Whitened rows and the statistics that they were made with."""

    rows: DataFrame  # the input's columns, and `whitened` (array of double)
    count: int
    sums: list  # of each dimension over all rows; exact for whole numbers
    variances: list[float]  # of each component before scaling, largest first
    total_variance: float


def _usable_rows(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows with a usable vector, and the length of these vectors."""
    usable = vectors.where(F.col(column).isNotNull() & ~F.exists(
        column, lambda x: x.isNull() | F.isnan(x.cast("double"))
        | (F.abs(x.cast("double")) == float("inf"))))
    common = (usable.groupBy(F.size(column).alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    length = common["length"] if common else 0
    return usable.where(F.size(column) == length), length


def _number_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as ``row`` structs and number them from 0 without gaps (``index``)."""
    written = materialize(rows.select(F.struct("*").alias("row"),
                                      F.monotonically_increasing_id().alias("place")), path)
    task, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    counts = written.groupBy(task.alias("task")).agg(F.count("*").alias("rows"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    # One row per task that wrote the table.
    return (written.join(F.broadcast(starts), task == F.col("task"))
            .select((F.col("start") + within).alias("index"), "row"))


def _multiply(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """Product of two block matrices, its sums over ``splits`` groups of inner blocks.

    Without splits, one task would read all blocks behind a block of the result.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model,
                                             splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def whiten(vectors: DataFrame, column: str, work_dir: str,
           components: int = COMPONENTS) -> Whitening:
    """Project the vectors in ``column`` on their main directions, each scaled to variance 1.

    Variances have the number of rows as divisor. The directions come in falling
    order of variance, at most ``components`` of them; their signs are arbitrary.
    Written intermediate tables go to ``work_dir``.
    """
    usable, width = _usable_rows(vectors, column)
    numbered = _number_rows(usable, f"{work_dir}/rows")
    entries = numbered.select(F.posexplode(f"row.`{column}`").alias("dimension", "x"))
    totals = sorted(entries.groupBy("dimension").agg(F.sum("x"), F.count("*")).collect())
    if not totals:
        return Whitening(usable.withColumn("whitened", F.array().cast("array<double>")), 0, [],
                         [], 0.0)
    sums, count = [total for _, total, _ in totals], totals[0][2]

    means = F.lit([float(total / count) for total in sums])
    centred = numbered.select("index", array_to_vector(F.zip_with(
        f"row.`{column}`", means, lambda x, mean: x.cast("double") - mean)).alias("vector"))
    block_rows = max(1, min(BLOCK_CELLS // width,
                            max(LEAST_BLOCK_ROWS, count // MOST_SMALL_BLOCKS)))
    block_columns = min(width, LEAST_BLOCK_ROWS)
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), count,
                              width).toBlockMatrix(block_rows, block_columns)
    splits = -(-count // (block_rows * BLOCKS_PER_TASK))
    scatter = _multiply(blocks.transpose(), blocks, splits).toLocalMatrix().toArray()

    values, directions = np.linalg.eigh(scatter / count)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    total = float(np.trace(scatter)) / count
    varies = values > NO_VARIANCE * total
    scaled = np.where(varies, directions / np.sqrt(np.where(varies, values, 1)), 0)
    parts = [((at // block_columns, 0),
              DenseMatrix(len(part), len(values), part.ravel(order="F").tolist()))
             for at in range(0, width, block_columns)
             for part in [scaled[at:at + block_columns]]]
    whitening = BlockMatrix(vectors.sparkSession.sparkContext.parallelize(parts, 1),
                            block_columns, len(values), width, len(values))
    projected = callMLlibFunc("getIndexedRows", blocks.multiply(whitening).toIndexedRowMatrix()
                              ._java_matrix_wrapper._java_model)
    whitened = materialize(
        numbered.join(projected.select("index", vector_to_array("vector").alias("whitened")),
                      "index"), f"{work_dir}/whitened")
    kept = [F.col(f"row.`{name}`").alias(name) for name in vectors.columns if name != "whitened"]
    return Whitening(whitened.select(*kept, "whitened"), count, sums,
                     [float(v) if v_ else 0.0 for v, v_ in zip(values, varies)], total)


def identity_error(whitening: Whitening) -> float:
    """Largest difference of the whitened rows' covariance matrix from the identity.

    Components without variance are left out.
    """
    at = [i for i, variance in enumerate(whitening.variances) if variance]
    pairs = [(i, j) for i in at for j in at if i <= j]
    if not pairs:
        return 0.0
    found = whitening.rows.select(*[
        F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
