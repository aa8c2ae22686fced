"""Compression of embedding vectors to a byte for each part of a vector.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest entry in
a small codebook for its position. Finding that entry slices each dimension: the entries' sorted
coordinates carry masks with a bit for each entry up to there, so two look-ups give all entries
within a radius in that dimension. Intersecting the slices leaves few entries to measure. The
radius is the distance to an entry that is near in one dimension, so the nearest one is among them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.llm.staging import staged
from civitas.llm.vectors import as_matrix, floors, summed, whole_vectors
from civitas.operators.joins import spread_join
from civitas.sources.tables import read_table

#: Vectors are rounded down to this part of one.
STEPS = 256
N_PARTS = 16
#: Entries of a codebook; a mask of 64 bits has one for each.
N_ENTRIES = 64
ROUNDS = 2


class NearestEntry:
    """Finds the nearest of up to 64 ``entries``, by squared distance; of equally near ones the first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, 0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.masks = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def _radius(self, points: np.ndarray) -> np.ndarray:
        """A distance within which each point has an entry."""
        nearest = None
        for d in range(points.shape[1]):
            above = np.searchsorted(self.sorted[:, d], points[:, d])
            for at in (np.maximum(above - 1, 0), np.minimum(above, len(self.entries) - 1)):
                squares = ((points - self.entries[self.order[at, d]]) ** 2).sum(1)
                nearest = squares if nearest is None else np.minimum(nearest, squares)
        return np.sqrt(nearest).astype(np.int64) + 1

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """For each point a mask of the entries that may be the nearest."""
        radius, found = self._radius(points), None
        for d in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius)
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, "right")
            within = self.masks[high, d] ^ self.masks[low, d]
            found = within if found is None else found & within
        return found

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry of each point, and its squared distance."""
        if not len(points):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        bits = np.unpackbits(self.candidates(points).astype("<u8").view(np.uint8).reshape(len(points), 8), axis=1, bitorder="little")
        point, entry = np.nonzero(bits)
        squares = ((points[point] - self.entries[entry]) ** 2).sum(1)
        # Distance and number in one value: the least is the nearest, and of those the first.
        least = np.minimum.reduceat(squares * N_ENTRIES + entry, np.searchsorted(point, np.arange(len(points))))
        return least % N_ENTRIES, least // N_ENTRIES


def in_parts(matrix: np.ndarray, n_parts: int) -> np.ndarray:
    """Vectors as integers, with their equal consecutive parts along the second axis."""
    if matrix.shape[1] % n_parts:
        raise ValueError(f"{matrix.shape[1]} dimensions can't be cut into {n_parts} equal parts")
    whole = floors(matrix, STEPS)
    if whole.size and N_ENTRIES * matrix.shape[1] * (2.0 * np.abs(whole).max()) ** 2 >= 2.0**62:
        raise OverflowError("a vector's entry is too large to measure distances in 64-bit integers")
    return whole.reshape(len(matrix), n_parts, matrix.shape[1] // n_parts)


def assign(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part of each vector, and the squared distances."""
    found = [NearestEntry(entries).find(parts[:, i]) for i, entries in enumerate(codebooks)]
    return np.stack([entry for entry, _ in found], 1), np.stack([square for _, square in found], 1)


def train_codebooks(vectors: DataFrame, n_parts: int = N_PARTS, rounds: int = ROUNDS) -> np.ndarray:
    """Fit the codebooks to all of ``vectors`` (``vec_id``, ``embedding``): part, entry, place in the part.

    They start as the parts of the 64 vectors with the smallest ids, or of all if there are fewer. In each
    round every entry becomes the mean, rounded down, of the parts that it is nearest to.
    """
    rows = whole_vectors(vectors)
    first = rows.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(N_ENTRIES).toArrow()
    start = as_matrix(first.column("embedding").combine_chunks())
    if not start.size:
        return np.empty((n_parts, 0, 0), np.int64)
    codebooks = in_parts(start, n_parts).transpose(1, 0, 2)
    part = np.arange(n_parts)
    for _ in range(rounds):

        def members(matrix: np.ndarray) -> list[np.ndarray]:
            parts = in_parts(matrix, n_parts)
            entries, _ = assign(parts, codebooks)
            counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
            np.add.at(counts, (part, entries), 1)
            np.add.at(sums, (part, entries), parts)
            return [counts, sums]

        counts, sums = summed(rows, "embedding", start.shape[1], members)
        codebooks = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The code of every row of ``vectors`` (``vec_id``, ``embedding``, ``label``), and what it loses.

    Returns ``vec_id``, ``label``, ``code`` (two hexadecimal digits for each part) and ``error`` (the
    squared distance to the vector that the code stands for). Rows without a vector, or with an entry that is
    null or not finite, give no row; repeated rows and ids give rows of their own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            entries, squares = assign(in_parts(as_matrix(batch.column("embedding")), len(codebooks)), codebooks)
            digits, size = entries.astype(np.uint8).tobytes().hex(), 2 * len(codebooks)
            codes = [digits[i : i + size] for i in range(0, len(digits), size)]
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "label": batch.column("label"), "code": pa.array(codes, pa.string()), "error": pa.array(squares.sum(1))})

    rows = whole_vectors(vectors).select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding")
    return rows.mapInArrow(encode, "vec_id long, label int, code string, error long")


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the sum of ``error`` over all rows with the same label; rows without a label belong together."""
    keyed = codes.withColumn("_label", F.struct(F.col("label").isNull().alias("none"), F.coalesce("label", F.lit(0)).alias("label")))
    totals = keyed.groupBy("_label").agg(F.sum("error").alias("label_error"))
    return spread_join(keyed, totals, "_label", "vec_id").drop("_label")


def run_vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding below ``root``, with a digest of the codebooks."""
    vectors = read_table(spark, root, "embeddings")
    codebooks = train_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    codes = with_label_errors(staged(encode_vectors(vectors, codebooks), "vector-codes"))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
