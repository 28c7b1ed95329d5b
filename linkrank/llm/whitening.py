"""Whitening of embedding vectors: directions of equal variance, strongest first.

The vectors are numbered, centred and laid out as a distributed block matrix of
some thousand rows a block. Its transpose times itself is the scatter, a small
square matrix whose eigenvectors are found in one place; the blocks times those
directions, scaled to variance one, are the whitened vectors. No step holds more
than a few blocks in a task, and the driver sees only matrices as wide as a vector.

Defined cases: rows whose vector is null, empty or holds a null, NaN or infinite
entry are left out, and so are vectors that are not of the commonest length
(ties: the longer). Repeated rows count each. Directions without variance, as
with equal vectors or a single one, are not given. An empty table gives an empty
result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.settle import PART, settle

ROWS, COLUMNS = 4096, 1024  # of one block
GROUP = 16  # blocks that one task multiplies


@dataclass
class Whitened:
    """``rows``: the given rows that have a vector, with ``index`` and ``whitened``, an array by component."""

    rows: DataFrame
    n: int
    sums: list[int]             # of every dimension
    explained: list[float]      # share of the whole variance, by component
    directions: np.ndarray      # unit eigenvectors, one a column


def complete(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is there and has nothing but finite entries."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return df.where(F.col(vector).isNotNull() & (F.size(vector) > 0)
                    & ~F.exists(vector, lambda c: F.coalesce(bad(c), F.lit(True))))


def of_one_length(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has the commonest length."""
    length = df.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return df.where(F.size(vector) == (length["d"] if length else 0))


def numbered(df: DataFrame) -> DataFrame:
    """``df``, written once, with a gapless ``index`` from 0."""
    rows = settle(df.withColumn("index", F.monotonically_increasing_id()))
    rows = rows.withColumn(PART, F.shiftright("index", 33))
    # One row for every task that wrote rows.
    sizes = sorted(map(tuple, rows.groupBy(PART).count().collect()))
    starts = np.cumsum([0] + [n for _, n in sizes]).tolist()
    offsets = df.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(sizes, starts)], f"{PART} long, first long")
    return rows.join(F.broadcast(offsets), PART).withColumn(
        "index", F.col("first") + F.col("index").bitwiseAND(2**33 - 1)).drop(PART, "first")


def block_matrix(rows: DataFrame, vector: str) -> BlockMatrix:
    """The arrays in ``vector`` as a matrix, by ``index``."""
    vectors = rows.select("index", array_to_vector(vector).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).toBlockMatrix(ROWS, COLUMNS)


def times(a: BlockMatrix, b: BlockMatrix, splits: int = 1) -> BlockMatrix:
    """The product; ``splits`` tasks share the sum behind each block of it."""
    product = a._java_matrix_wrapper.call("multiply", b._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, a.rowsPerBlock, b.colsPerBlock)


def whiten(df: DataFrame, vector: str, components: int) -> Whitened:
    """Project the vectors on their ``components`` strongest directions, each scaled to variance one.

    Integer vectors are centred exactly before anything is multiplied.
    """
    spark = df.sparkSession
    rows = numbered(of_one_length(complete(df, vector), vector))
    first = rows.select(F.size(vector)).first()
    if first is None:
        empty = rows.withColumn("whitened", F.array().cast("array<double>"))
        return Whitened(empty, 0, [], [], np.empty((0, 0)))
    d = first[0]
    n, *sums = rows.agg(F.count("*"), *[F.sum(F.get(vector, F.lit(i))) for i in range(d)]).first()
    centred = rows.select("index", F.zip_with(
        vector, F.lit(sums), lambda x, s: (n * x - s).cast("double") / n).alias("centred"))
    matrix = block_matrix(centred, "centred")
    scatter = times(matrix.transpose(), matrix, splits=-(-n // (ROWS * GROUP))).toLocalMatrix().toArray()
    values, directions = np.linalg.eigh(scatter / n)
    values, directions = values[::-1], directions[:, ::-1]
    kept = int((values[:components] > max(values[0], 0) * d * np.finfo(float).eps).sum())
    scaled = _from_local(spark, directions[:, :kept] / np.sqrt(values[:kept])) if kept else None
    if scaled is None:
        whitened = rows.withColumn("whitened", F.array().cast("array<double>"))
    else:
        projected = times(matrix, scaled).toIndexedRowMatrix().rows.map(
            lambda row: (row.index, row.vector.toArray().tolist()))
        whitened = rows.join(spark.createDataFrame(projected, "index long, whitened array<double>"), "index")
    return Whitened(whitened, n, sums, (values[:kept] / values.sum()).tolist(), directions[:, :kept])


def _from_local(spark: SparkSession, matrix: np.ndarray) -> BlockMatrix:
    """A matrix as wide as a vector, cut into blocks that fit the columns of the large one."""
    parts = [((i // COLUMNS, 0), Matrices.dense(len(part), part.shape[1], part.ravel(order="F")))
             for i in range(0, len(matrix), COLUMNS) for part in [matrix[i:i + COLUMNS]]]
    return BlockMatrix(spark.sparkContext.parallelize(parts, 1), COLUMNS, matrix.shape[1], *matrix.shape)


def identity_error(rows: DataFrame, components: int) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, over all rows."""
    at = lambda i: F.get("whitened", F.lit(i))
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = rows.agg(F.count("*"), *[F.covar_pop(at(i), at(j)) for i, j in pairs]).first()[1:]
    return max((abs(c - (i == j)) for (i, j), c in zip(pairs, found)), default=0.0)
