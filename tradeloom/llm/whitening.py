"""Whitening of embeddings: rotated to their principal components and scaled to unit variance.

Entries are first rounded down to a grid of whole steps, so that counts and sums
are exact integers on any cluster.  The components are fitted on the distinct
vectors, so copies carry no extra weight.  The covariance matrix is never built:
the Jacobi-Davidson solver only asks for its product with a few vectors, and each
product is one pass over the centred vectors, summed by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.common import stored, text_slices
from tradeloom.llm.eigenpairs import leading_eigenpairs

#: Grid steps per unit of an entry.
STEPS_PER_UNIT = 64
#: Tasks that add up the partial sums of all others.
ADDING_TASKS = 4
#: Components with a smaller share of the variance are rounding errors of an empty direction.
LEAST_SHARE = 1e-13


class Whitening(NamedTuple):
    """A fitted transformation of vectors with ``dims`` entries; ``sums`` and ``n`` describe the distinct vectors."""

    dims: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def grid_vectors(embeddings: DataFrame, dims: int) -> DataFrame:
    """vec_id and ``point``: the whole steps of every usable vector as packed 32-bit integers.

    A vector is usable if it has ``dims`` entries, all finite and below 2**31 steps in size.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lengths = pc.fill_null(pc.list_value_length(rows.column("embedding")), 0).to_numpy(zero_copy_only=False)
            rows = rows.filter(pa.array(lengths == dims))
            values = pc.fill_null(rows.column("embedding").flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
            steps = np.floor(STEPS_PER_UNIT * values.reshape(-1, dims))
            usable = (np.abs(steps) < 2.0**31).all(axis=1)
            points = steps[usable].astype("<i4").tobytes()
            cuts = np.arange(usable.sum() + 1, dtype=np.int32) * (4 * dims)
            packed = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(points)])
            yield pa.RecordBatch.from_arrays([rows.column("vec_id").filter(pa.array(usable)), packed], ["vec_id", "point"])

    return embeddings.selectExpr("cast(vec_id as bigint) as vec_id", "embedding").mapInArrow(pack, "vec_id bigint, point binary")


def matrix(points: pa.Array, dims: int) -> np.ndarray:
    """Packed points as rows of a matrix of 64-bit integers."""
    return np.frombuffer(b"".join(points.to_pylist()), "<i4").reshape(-1, dims).astype(np.int64)


def distinct_blocks(vectors: DataFrame) -> DataFrame:
    """Every distinct point once, joined to ``points`` of a few megabytes, in a written table."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "point"):
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(rows.column("point").to_pylist())])], ["points"])

    return stored(vectors.select("point").distinct().mapInArrow(join, "points binary"), "distinct-vectors")


def sum_over(blocks: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks of rows; tasks add up theirs, and a few tasks add those."""

    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], ["total", "type"])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for row in batch.to_pylist():
                yield np.frombuffer(row["total"], row["type"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for value in batch.column("points"):
                yield np.asarray(part(matrix(pa.array([value.as_py()]), dims))).ravel()

    columns = "total binary, type string"
    partial = blocks.mapInArrow(lambda batches: add(parts(batches)), columns).repartition(ADDING_TASKS)
    sums = partial.mapInArrow(lambda batches: add(unpacked(batches)), columns).toArrow()
    return sum(unpacked(sums.to_batches()), np.zeros(1, np.int64)).reshape(shape) if sums.num_rows else np.zeros(shape, np.int64)


def fit_whitening(embeddings: DataFrame, components: int = 16) -> Whitening | None:
    """Learn the leading components of the vectors in column ``embedding``; None if no vector is usable.

    Vectors of other than the most common length (the longer at a tie) cannot be compared and are left out,
    as are those with null or non-finite entries.  Empty directions yield no component, so equal vectors have
    none at all.
    """
    lengths = embeddings.groupBy(F.size("embedding").alias("dims")).count().where("dims > 0").orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return None
    dims = lengths["dims"]
    blocks = distinct_blocks(grid_vectors(embeddings, dims))
    totals = sum_over(blocks, dims, lambda x: np.append(x.sum(axis=0), len(x)), (dims + 1,))
    sums, n = totals[:-1], int(totals[-1])
    if not n:
        return None
    mean = sums / n
    variance = float(sum_over(blocks, dims, lambda x: np.square(x - mean).sum(), (1,))[0]) / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return sum_over(blocks, dims, part, block.shape) / n

    if not variance:
        return Whitening(dims, n, sums, np.zeros((dims, 0)), np.zeros(0), np.zeros(0), 0.0)
    values, vectors = leading_eigenpairs(product, dims, components)
    real = values > LEAST_SHARE * variance
    values, vectors = values[real], vectors[:, real]

    def second_moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ vectors / np.sqrt(values)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    moments = sum_over(blocks, dims, second_moments, (len(values) + 1, len(values))) / n
    covariance = moments[:-1] - np.outer(moments[-1], moments[-1])
    error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(dims, n, sums, vectors, values, values / variance, error)


def whiten(embeddings: DataFrame, fitted: Whitening) -> DataFrame:
    """The whitened form of every usable vector: vec_id, deviation and the array ``whitened``.

    ``deviation`` is the exact squared distance from the mean times n squared, in grid steps; null where it
    exceeds 64 bits.  Repeated rows each give a row, and so do rows without vec_id.  Other columns are ignored.
    """
    scaled, mean = fitted.components / np.sqrt(fitted.variances), fitted.sums / fitted.n

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "point"):
            x = matrix(rows.column("point"), fitted.dims)
            # Whole numbers wrap around, so the sum is exact whenever it fits.
            deviation = np.square(fitted.n * x - fitted.sums).sum(axis=1)
            fits = fitted.n**2 * np.square(x - mean).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            white = (x - mean) @ scaled
            cuts = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), pa.array(deviation, mask=~fits), pa.ListArray.from_arrays(pa.array(cuts), pa.array(white.ravel()))],
                ["vec_id", "deviation", "whitened"],
            )

    return grid_vectors(embeddings, fitted.dims).mapInArrow(transform, "vec_id bigint, deviation bigint, whitened array<double>")
