"""Whitened embeddings: scatter and projection as products of Spark MLlib block matrices.

Vectors are cut into blocks of ``BLOCK_ROWS`` rows.  The scatter matrix is the product
of the transposed block matrix with itself, split over its blocks; only the result,
as wide as one vector, reaches the driver, where it is decomposed.  A second product
projects every row.  What the driver learns of the rows themselves is the number of
blocks, one per 4,096 rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.storage import Workspace
from tidemark.sources.tables import read_table

BLOCK_ROWS = 4096
#: Blocks that one task multiplies when the scatter matrix is summed up.
BLOCKS_PER_TASK = 16
#: Entries are counted in steps of 1/64, from an origin that keeps the counts positive.
STEPS, ORIGIN = 64, 1_000_000
_MATRIX = (
    "struct<type: tinyint, numRows: int, numCols: int, colPtrs: array<int>, rowIndices: array<int>, "
    "values: array<double>, isTransposed: boolean>"
)
_RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(rows: np.ndarray) -> dict:
    """A dense matrix as MLlib stores it, row after row."""
    return {
        "type": 1, "numRows": rows.shape[0], "numCols": rows.shape[1], "colPtrs": None, "rowIndices": None,
        "values": rows.ravel(), "isTransposed": True,
    }


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per row, the exact sum of (n * x - S)^2; null where it exceeds a long."""
    most = max((int(np.abs(x).max()) if x.size else 0) * n, max(map(abs, sums)))
    if 4 * most * most * x.shape[1] < 2**63:
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    centred = n * x.astype(object) - np.array(sums, object)
    far = int(np.abs(centred).max())
    if far * far * x.shape[1] < 2**63:
        return (centred.astype(np.int64) ** 2).sum(axis=1).tolist()
    return [d if d < 2**63 else None for d in (centred**2).sum(axis=1)]


def _to_block(n: int, sums: list[int]):
    """Up to ``BLOCK_ROWS`` rows as two centred matrices: all of them, and the first of each vector."""

    def build(rows: pa.Table) -> pa.Table:
        x = np.array(rows.column("x").combine_chunks().flatten()).reshape(len(rows), len(sums))
        whole, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])
        centred = np.zeros((BLOCK_ROWS, len(sums)))
        centred[: len(rows)] = (x - whole) - rest / n
        first = np.zeros((BLOCK_ROWS, 1))
        first[: len(rows), 0] = rows.column("first").to_numpy()
        block = {
            "block": rows.column("block")[0].as_py(), "ids": rows.column("id").to_pylist(),
            "deviations": _deviations(x, n, sums), "every": _matrix(centred), "fit": _matrix(centred * first),
        }
        return pa.Table.from_pylist([block], _ARROW_BLOCK)

    return build


_ARROW_MATRIX = pa.struct(
    [
        ("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()), ("colPtrs", pa.list_(pa.int32())),
        ("rowIndices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_()),
    ]
)
_ARROW_BLOCK = pa.schema(
    [
        ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("deviations", pa.list_(pa.int64())),
        ("every", _ARROW_MATRIX), ("fit", _ARROW_MATRIX),
    ]
)


class _Blocks:
    """Matrices of ``BLOCK_ROWS`` rows each, stored by block number in the shared folder."""

    def __init__(self, work: Workspace, path: str, column: str, count: int, width: int):
        self.work, self.path, self.column, self.count, self.width = work, path, column, count, width

    def table(self) -> DataFrame:
        """Read as MLlib matrices."""
        schema = StructType([StructField("block", LongType()), StructField(self.column, MatrixUDT())])
        return self.work.spark.read.schema(schema).parquet(self.path)

    def laid_out(self, row: str, column: str, columns: int) -> BlockMatrix:
        """As one block matrix, with each block at the given place."""
        blocks = self.table().select(F.expr(f"struct({row}, {column})"), self.column)
        rows = math.ceil(self.count / columns) * BLOCK_ROWS
        java = callMLlibFunc("createBlockMatrix", blocks, BLOCK_ROWS, self.width, rows, columns * self.width)
        return BlockMatrix(java, BLOCK_ROWS, self.width)

    def scatter(self) -> np.ndarray:
        """The transposed matrix times itself: products of single blocks, summed up."""
        tall = self.laid_out("block", "0L", 1)
        tasks = math.ceil(self.count / BLOCKS_PER_TASK)
        java = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, tasks)
        found = BlockMatrix(java, self.width, self.width).toLocalMatrix().toArray()
        return (found + found.T) / 2

    def times(self, factor: np.ndarray, name: str) -> _Blocks:
        """Every block times ``factor``.

        MLlib deals the blocks of a product to tasks by a square grid, so they are laid out as a
        square too, and ``factor`` stands once for each of its columns.
        """
        spark, side = self.work.spark, math.ceil(math.sqrt(self.count))
        wide, (height, width) = self.laid_out(f"block div {side}", f"block % {side}", side), factor.shape
        copies = spark.range(side).select(F.struct("id", "id")).crossJoin(
            spark.createDataFrame([(DenseMatrix(height, width, factor.T.ravel()),)], StructType([StructField("m", MatrixUDT())]))
        )
        java = callMLlibFunc("createBlockMatrix", copies, height, width, side * height, side * width)
        product = wide.multiply(BlockMatrix(java, height, width))
        blocks = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model).toDF("place", "matrix")
        path = self.work.folder(name)
        blocks.select(F.expr(f"place._1 * {side} + place._2").alias("block"), "matrix").write.parquet(path)
        return _Blocks(self.work, path, "matrix", self.count, width)


def _per_component(n: int, explained: list[float], error: float):
    """Blocks of projected rows as one row per vector and component."""

    def unfold(batches):
        k = len(explained)
        for batch in batches:
            for ids, deviations, matrix in zip(*(batch.column(c) for c in ("ids", "deviations", "matrix")), strict=True):
                size = len(ids.values)
                values = np.array(matrix["values"].values)
                values = values.reshape(-1, k) if matrix["isTransposed"].as_py() else values.reshape(k, -1).T
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values.take(pa.array(np.repeat(np.arange(size), k))),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                        pa.array(np.full(size * k, n)),
                        deviations.values.take(pa.array(np.repeat(np.arange(size), k))),
                        pa.array(values[:size].ravel()),
                        pa.array(np.tile(explained, size)),
                        pa.array(np.full(size * k, error)),
                    ],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return unfold


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", most: int = 16) -> DataFrame:
    """Coordinates of every vector on the strongest ``most`` components, each scaled to variance one.

    Entries are first rounded down to steps of 1/64.  Mean and covariance come from each
    distinct vector once, so copies do not pull them.  Returns one row per vector and
    component: the id, ``component`` (1 is the strongest), ``n`` (distinct vectors),
    ``deviation`` (the exact squared distance from the mean, times the square of
    ``n`` and in steps; null beyond the range of a long), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the covariance
    of the whitened vectors is from the identity at most).

    Vectors that are null, empty or hold null or non-finite entries are left out, and so are
    those of another length than most have (the greater length on ties): they belong to
    another space.  Components without variance cannot be scaled and are left out, so a
    table without two different vectors gives no rows.  Repeated rows and ids are all returned;
    other columns are ignored.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession, "whitening")
    wrong = "exists(v, c -> c IS NULL OR isnan(c) OR abs(c) = double('infinity'))"
    sound = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    rows = work.store(
        sound.where(f"size(v) > 0 AND NOT {wrong}").selectExpr(
            "id", f"transform(v, c -> floor({STEPS} * c) + {ORIGIN}) AS x", "spark_partition_id() AS part",
            f"monotonically_increasing_id() & {2**33 - 1}L AS place",
        )
    )
    empty = spark.createDataFrame([], f"{id_column} long, {_RESULT}")
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return empty
    width = width["width"]
    rows = rows.where(F.size("x") == width)
    # Places of the rows in one long matrix, counted on from the parts before.
    parts = rows.groupBy("part").agg(F.max("place").alias("last"))
    starts = parts.selectExpr("part", "coalesce(sum(last + 1) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start")
    placed = rows.join(starts, "part").selectExpr("id", "x", "start + place AS row")
    fit = work.store(placed.groupBy("x").agg(F.min("row").alias("row")))
    n, *sums = fit.agg(F.count("*"), *(F.sum(F.col("x")[i].cast("decimal(20,0)")) for i in range(width))).first()
    sums = [int(s) for s in sums]
    blocks = (
        placed.join(fit.selectExpr("row", "true AS first"), "row", "left")
        .selectExpr("id", "x", "coalesce(first, false) AS first", f"row div {BLOCK_ROWS} AS block")
        .groupBy("block")
        .applyInArrow(_to_block(n, sums), f"block long, ids array<long>, deviations array<long>, every {_MATRIX}, fit {_MATRIX}")
    )
    path = work.folder("blocks")
    # Block numbers may have gaps where vectors of other lengths were.
    blocks.write.parquet(path)
    blocks = spark.read.schema("block long, ids array<long>, deviations array<long>").parquet(path)
    count = blocks.agg(F.max("block")).first()[0] + 1
    every, fitted = (_Blocks(work, path, column, count, width) for column in ("every", "fit"))
    values, components = np.linalg.eigh(fitted.scatter() / n)
    values, components = values[::-1], components[:, ::-1]
    k = int(np.count_nonzero(values[:most] > width * np.finfo(float).eps * values.sum()))
    if not k:
        return empty
    whitening = components[:, :k] / np.sqrt(values[:k])
    error = float(np.abs(fitted.times(whitening, "fitted").scatter() / n - np.eye(k)).max())
    projected = spark.read.schema(f"block long, matrix {_MATRIX}").parquet(every.times(whitening, "projected").path)
    return (
        blocks.join(projected, "block")
        .mapInArrow(_per_component(n, (values[:k] / values.sum()).tolist(), error), f"id long, {_RESULT}")
        .withColumnRenamed("id", id_column)
    )


def whitened_embeddings(spark, data_dir: str) -> DataFrame:
    """The whole ``embeddings`` table on its sixteen strongest components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
