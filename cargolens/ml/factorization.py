"""Training of factorization machines (Rendle 2010) on wide, sparse rows.

The fit is that of MLlib's ``FMRegressor`` with ``adamW``: the same start, gradients of
the squared error over all rows, and steps. MLlib takes rows one at a time, which for
tens of factors costs about 30 microseconds a row and step. Here rows are laid out once
in blocks of a few thousand, and tasks work on whole blocks with numpy. Features that
many rows of a block have are multiplied as a dense matrix, the others entry by entry.

Only the coefficients and the sum of their gradients pass through the driver. Their
size is that of the vocabularies, not of the rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.linalg import DenseMatrix, DenseVector, Vectors
from pyspark.ml.regression import FMRegressionModel, FMRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
# Features of at least one in so many rows of a block are dense there, up to a number that bounds memory.
DENSE_SHARE = 64
MOST_DENSE = 1024
# Entries of a group that are added one after another; longer groups are summed in pieces.
PIECE = 32


def _layout(groups: np.ndarray, items: np.ndarray, x: np.ndarray) -> list[tuple]:
    """How to sum ``x * matrix[items]`` for each of ``groups`` in few whole-array steps.

    Step ``i`` adds the ``i``-th entry of all groups that have one. Pieces of long groups
    are summed by a further level, until every group has one sum.
    """
    levels = []
    while True:
        order = np.argsort(groups, kind="stable")
        groups, items, x = groups[order], items[order], x[order]
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        slot = (np.arange(len(groups)) - np.repeat(starts, np.diff(starts, append=len(groups)))) % PIECE
        piece = np.cumsum(slot == 0) - 1
        longest_first = np.argsort(-np.bincount(piece), kind="stable")
        place = np.argsort(longest_first)[piece]
        order = np.lexsort((place, slot))
        owners = groups[slot == 0][longest_first]
        levels.append((owners.astype(np.int32), np.bincount(slot), items[order].astype(np.int32), x[order].astype(np.float32)))
        if len(owners) == len(starts):
            return levels
        groups, items, x = owners, np.arange(len(owners)), np.ones(len(owners))


def _sums(matrix: np.ndarray, levels: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The groups of a layout and the weighted sum of matrix rows for each."""
    for owners, sizes, items, x in levels:
        total, start = np.zeros((len(owners), matrix.shape[1]), np.float32), 0
        for size in sizes:
            part = matrix.take(items[start : start + size], 0)
            part *= x[start : start + size, None]
            total[:size] += part
            start += size
        matrix = total
    return owners, matrix


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            label, ids, x = batch.slice(start, BLOCK_ROWS).columns
            rows = np.repeat(np.arange(len(label), dtype=np.int32), pc.list_value_length(ids).to_numpy())
            ids, x = ids.flatten().to_numpy(), x.flatten().to_numpy()
            counts = np.bincount(ids)
            dense = np.argsort(-counts, kind="stable")[:MOST_DENSE]
            dense = dense[counts[dense] * DENSE_SHARE >= len(label)]
            column = np.full(len(counts), -1, np.int32)
            column[dense] = np.arange(len(dense))
            column, x = column[ids], x.astype(np.float32)
            often, rare = column >= 0, column < 0
            cells = rows[often] * np.int32(len(dense)) + column[often]
            sparse = _layout(rows[rare], ids[rare], x[rare]), _layout(ids[rare], rows[rare], x[rare])
            block = label.to_numpy(), rows, ids, x, dense, cells, x[often], *sparse
            yield pa.record_batch([pa.array([pickle.dumps(block)], pa.binary())], ["block"])


def _gradient(blocks: Iterable[bytes], factors: np.ndarray, linear: np.ndarray, intercept: float) -> np.ndarray:
    """Summed gradient of the squared error: a row for each feature (its factors, then its
    linear weight) and a last row that holds the intercept's, and the number of rows."""
    out = np.zeros((len(factors) + 1, factors.shape[1] + 1))
    squares, own = np.einsum("ij,ij->i", factors, factors), np.zeros(len(factors))
    for block in blocks:
        label, rows, ids, x, dense, cells, filled, by_row, by_feature = pickle.loads(block)
        matrix = np.zeros((len(label), len(dense)), np.float32)
        matrix.ravel()[cells] = filled
        mixed = matrix @ factors[dense]
        found, sums = _sums(factors, by_row)
        mixed[found] += sums
        single = np.bincount(rows, (linear[ids] - 0.5 * squares[ids] * x) * x, len(label))
        slope = 2 * (intercept + single + 0.5 * np.einsum("ij,ij->i", mixed, mixed) - label)
        pull = slope[rows] * x
        steep = mixed * slope[:, None].astype(np.float32)
        out[dense, :-1] += matrix.T @ steep
        found, sums = _sums(steep, by_feature)
        out[found, :-1] += sums
        out[:-1, -1] += np.bincount(ids, pull, len(factors))
        own += np.bincount(ids, pull * x, len(factors))
        out[-1, :2] += slope.sum(), len(label)
    out[:-1, :-1] -= factors * own[:, None]
    return out


def fit_factorization_machine(
    train: DataFrame, features: str, label: str, out: str, width: int, factor_size: int,
    iterations: int, step: float, decay: float, seed: int,
) -> FMRegressionModel:
    """Fit ``label`` on sparse vectors ``features`` of ``width`` elements; the model writes ``out``."""
    spark = train.sparkSession
    one = spark.createDataFrame([(Vectors.sparse(width, [0], [1.0]), 0.0)], [features, label])
    # A step too small to count: the model that MLlib starts from.
    start = FMRegressor(
        featuresCol=features, labelCol=label, factorSize=factor_size, maxIter=1, stepSize=1e-300, regParam=0.0, solver="adamW", seed=seed
    ).fit(one)
    coef = np.zeros((width + 1, factor_size + 1))
    coef[:-1, :-1] = start.factors.toArray()

    vector = F.unwrap_udt(features)
    dense = F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    entries = train.select(F.col(label).cast("double"), F.coalesce(vector["indices"], dense).alias("ids"), vector["values"].alias("x"))
    blocks = entries.mapInArrow(_blocks, "block binary").rdd.map(lambda row: bytes(row[0])).persist(StorageLevel.MEMORY_AND_DISK)
    # Each task sends one gradient, so there are no more tasks than keep the cores busy.
    tasks = blocks.coalesce(2 * spark.sparkContext.defaultParallelism)
    mean, spread = np.zeros_like(coef), np.zeros_like(coef)
    for i in range(1, iterations + 1):
        now = spark.sparkContext.broadcast((coef[:-1, :-1].astype(np.float32), coef[:-1, -1].copy(), float(coef[-1, 0])))
        total = tasks.mapPartitions(lambda part, now=now: [_gradient(part, *now.value)]).treeReduce(add)
        now.destroy()
        count, total[-1, 1:] = total[-1, 1], 0.0
        slope = total / count
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope * slope
        coef -= step * (mean / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.999**i)) + 1e-8) + decay * coef
    blocks.unpersist()

    factors = DenseMatrix(width, factor_size, coef[:-1, :-1].ravel(order="F"))
    fitted = FMRegressionModel(FMRegressionModel._new_java_obj(
        "org.apache.spark.ml.regression.FMRegressionModel", start.uid, float(coef[-1, 0]), DenseVector(coef[:-1, -1]), factors
    ))
    return fitted.setFeaturesCol(features).setPredictionCol(out)
