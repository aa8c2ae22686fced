"""Embedding vectors as matrices inside Spark tasks, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    return rows.where(F.forall(vector, lambda x: F.abs(x) < float("inf")))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """A column of vectors as one matrix; all must have the same length."""
    if not len(vectors):
        return np.empty((0, 0))
    lengths = np.unique(np.diff(vectors.offsets.to_numpy()))
    if len(lengths) > 1:
        raise ValueError(f"vectors of {len(lengths)} different lengths, such as {lengths[0]} and {lengths[-1]}")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), lengths[0])


def floors(matrix: np.ndarray, scale: int) -> np.ndarray:
    """``scale`` times each entry, rounded down, as 64-bit integers."""
    scaled = np.floor(matrix.astype(np.float64) * scale)
    if scaled.size and np.abs(scaled).max() >= 2.0**62:
        raise OverflowError("a vector's entry is too large for 64-bit integers")
    return scaled.astype(np.int64)


def summed(rows: DataFrame, vector: str, dims: int, parts: Callable[[np.ndarray], list[np.ndarray]]) -> list[np.ndarray]:
    """The arrays that ``parts`` makes of a matrix of vectors, summed over all rows of ``rows``.

    Each task adds up its own batches, and Spark adds up the tasks, so the caller gets arrays of
    fixed size, whatever the number of rows or tasks. Integers are summed as integers.
    """
    empty = parts(np.zeros((0, dims), np.int64))
    kind = "long" if all(x.dtype.kind == "i" for x in empty) else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.concatenate([x.ravel() for x in empty])
        for batch in batches:
            if len(batch):
                total += np.concatenate([x.ravel() for x in parts(as_matrix(batch.column(0)))])
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(total))), "value": pa.array(total)})

    found = rows.select(vector).mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    flat = np.zeros(sum(x.size for x in empty), empty[0].dtype if kind == "long" else np.float64)
    flat[found["place"]] = found["value"]
    ends = np.cumsum([x.size for x in empty])
    return [values.reshape(x.shape) for values, x in zip(np.split(flat, ends[:-1]), empty)]
