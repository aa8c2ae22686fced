"""Whitening of embedding vectors: principal components with unit variance.

The components are right singular vectors of the matrix of centred vectors, found by
Golub-Kahan-Lanczos bidiagonalisation: products with the matrix and with its transpose take
turns, and every new vector is made orthogonal to all before it on its own side. A step works on
a block of vectors at once, so a few passes over the data do. The left vectors have an entry for
each row and are never stored: each is the matrix times a short vector that the tasks are sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.llm.staging import staged
from civitas.llm.vectors import as_matrix, summed, whole_vectors
from civitas.sources.tables import read_table

#: Vectors are rounded down to this part of one, and moved up, before anything is fitted.
STEPS = 64
SHIFT = 1_000_000
N_COMPONENTS = 16
EPS = np.finfo(float).eps


def orthonormal(block: np.ndarray, size: float) -> np.ndarray:
    """Orthonormal vectors that span the columns of ``block``, without directions that are rounding errors beside ``size``."""
    left, lengths, _ = np.linalg.svd(block, full_matrices=False)
    return left[:, lengths > 100 * EPS * size]


def scaling(products: np.ndarray, size: float) -> np.ndarray:
    """Makes vectors with these inner products orthonormal when they are multiplied by it; drops those that are nothing beside ``size``."""
    squares, turn = np.linalg.eigh((products + products.T) / 2)
    kept = squares > 100 * EPS * size**2
    return turn[:, kept] / np.sqrt(squares[kept])


def singular_vectors(total: Callable[[Callable], list[np.ndarray]], dims: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of a distributed matrix, and their right singular vectors as columns.

    ``total(parts)`` sums the arrays that ``parts`` makes of a group of rows over all rows. There are
    at most ``wanted`` values, and none that is zero beside the largest.
    """
    values, vectors = np.empty(0), np.empty((dims, 0))
    # Right vectors; the short vectors that give left ones when the matrix is multiplied by them; its transpose times the left ones.
    right, short, back = vectors, vectors, vectors
    size = np.sqrt(total(lambda rows: [(rows * rows).sum(keepdims=True)])[0].item())
    block = orthonormal(np.random.default_rng(seed).normal(size=(dims, min(wanted, dims))), 1)
    while block.size and size:
        # The matrix times the block, less what the former left vectors hold of it.
        step = block - short @ (back.T @ block)
        inner, square = total(lambda rows: [(rows @ short).T @ (rows @ step), (rows @ step).T @ (rows @ step)])
        step = (step - short @ inner) @ scaling(square - inner.T @ inner, size)
        # The transpose times the new left vectors, whose inner products tell what rounding left to correct.
        product, inner, square = total(lambda rows: [rows.T @ (rows @ step), (rows @ short).T @ (rows @ step), (rows @ step).T @ (rows @ step)])
        unit = scaling(square - inner.T @ inner, 1)
        latest = (product - back @ inner) @ unit
        right, short, back = np.hstack([right, block]), np.hstack([short, (step - short @ inner) @ unit]), np.hstack([back, latest])
        # Left vectors times the matrix times right ones: zero but for the blocks on the diagonal and beside it.
        left, values, turn = np.linalg.svd(back.T @ right, full_matrices=False)
        vectors = right @ turn.T
        missed = np.linalg.norm(back @ left - vectors * values, axis=0)[:wanted]
        if not missed.size or missed.max() <= 10 * dims * EPS * values[0]:
            break
        block = orthonormal(latest - right @ (right.T @ latest), size)
        block = orthonormal(block - right @ (right.T @ block), 1)
    kept = values[:wanted] > np.sqrt(100 * EPS) * values[:1]
    return values[:wanted][kept], vectors[:, :wanted][:, kept]


@dataclass
class Whitening:
    """What is needed to whiten vectors: made by :func:`fit`."""

    #: How many different vectors there were, and their sums for each dimension.
    n: int
    sums: np.ndarray
    #: Variance along each component, and the components as columns.
    variances: np.ndarray
    components: np.ndarray
    #: The sum of the variances of all dimensions.
    variance: float = 0.0
    #: How far the covariance of the whitened vectors is from the identity at most.
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the difference of each entry from its mean; exact."""
        if x.size and float(self.n) * np.abs(x).max() >= 2.0**62:
            raise OverflowError("too many or too large vectors for 64-bit integers")
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """The vectors along the components, in standard deviations."""
        return (self.deviations(x) / self.n) @ self.components / np.sqrt(self.variances)


def on_grid(rows: DataFrame) -> DataFrame:
    """The rows with a whole vector, and that vector as integers ``x``, from which everything else is computed."""
    return whole_vectors(rows).withColumn("x", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT))


def fit(vectors: DataFrame, n_components: int = N_COMPONENTS) -> Whitening | None:
    """Learn to whiten from the different vectors among ``vectors`` (``embedding``); None if there are none.

    All vectors count, each once, however often it occurs. Rows without a vector or with an entry that
    is null or not finite are left out. Directions without variance give no component.
    """
    # Repeats meet within their tasks first, so that a very common vector is no burden to one task.
    different = staged(on_grid(vectors).select("x").distinct(), "vectors")
    first = different.first()
    if first is None or not first.x:
        return None
    dims = len(first.x)
    n, sums = summed(different, "x", dims, lambda x: [np.array([len(x)]), x.sum(0)])
    fitted = Whitening(int(n[0]), sums, np.empty(0), np.empty((dims, 0)))

    def total(parts: Callable[[np.ndarray], list[np.ndarray]]) -> list[np.ndarray]:
        return summed(different, "x", dims, lambda x: parts(fitted.deviations(x) / fitted.n))

    values, fitted.components = singular_vectors(total, dims, n_components)
    fitted.variances = values**2 / fitted.n

    def spread(x: np.ndarray) -> list[np.ndarray]:
        centred, white = fitted.deviations(x) / fitted.n, fitted.whiten(x)
        return [(centred * centred).sum(keepdims=True), white.sum(0), white.T @ white]

    squares, means, products = (a / fitted.n for a in summed(different, "x", dims, spread))
    fitted.variance = squares.item()
    if len(values):
        fitted.identity_error = float(np.abs(products - np.outer(means, means) - np.eye(len(values))).max())
    return fitted


def whiten(vectors: DataFrame, n_components: int = N_COMPONENTS) -> DataFrame:
    """Whiten every row of ``vectors`` (``vec_id``, ``embedding``).

    Returns a row for each vector and component, numbered from 1 by falling variance: ``vec_id``,
    ``component``, ``n`` (different vectors), ``deviation`` (the squared distance from the mean times
    n squared), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of whitened vectors is from the identity at most).

    Rows without a vector, or with an entry that is null or not finite, give no row; repeated rows and
    ids give rows of their own. If all vectors are equal, or there are none, the result is empty.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit(vectors, n_components)
    if fitted is None or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    k = len(fitted.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = as_matrix(batch.column("x"))
            deviations = fitted.deviations(x)
            if (deviations.astype(float) ** 2).sum(1).max() >= 2.0**62:
                raise OverflowError("a squared distance is too large for 64-bit integers")
            repeat = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(repeat)),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(repeat), fitted.n)),
                "deviation": pa.array((deviations**2).sum(1)[repeat]),
                "whitened": pa.array(fitted.whiten(x).ravel()),
                "explained": pa.array(np.tile(fitted.variances / fitted.variance, len(x))),
                "identity_error": pa.array(np.full(len(repeat), fitted.identity_error)),
            })

    return on_grid(vectors).select(F.col("vec_id").cast("long"), "x").mapInArrow(apply, schema)


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding below ``root``, whitened."""
    return whiten(read_table(spark, root, "embeddings"))
