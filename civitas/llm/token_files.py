"""Token ids of all documents as one long sequence, stored in packed blocks and read back.

The sequence lies in a Parquet dataset, so that any storage that Spark can write to will do and lost tasks
leave nothing behind. Each row is a segment: the packed ids of some consecutive documents
(see :mod:`civitas.llm.packing`), and where each of them starts. Segments are numbered by the part that
one task wrote and their place in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civitas.llm.bpe import Vocabulary, default_vocabulary, kept_encoder
from civitas.llm.packing import pack, unpack
from civitas.llm.texts import text_groups
from civitas.session import fresh_dir
from civitas.sources.tables import read_table

#: Follows the last id of each document.
END_ID = 0
SEGMENTS = "part int, first long, n_ids long, doc_ids array<long>, starts array<long>, ids binary"


def write_token_ids(documents: DataFrame, vocabulary: Vocabulary, path: str, end_id: int = END_ID) -> None:
    """Encode every row of ``documents`` (``doc_id``, ``text``) and write all ids in ascending ``doc_id`` order to the new folder ``path``.

    Each document's ids are followed by ``end_id``, so a null or empty text has that one alone. Rows with one
    ``doc_id`` are ordered by their texts; rows without a ``doc_id`` come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = kept_encoder(vocabulary), 0
        for batch in batches:
            for group in text_groups(batch.column("text")):
                ids, bounds = encoder.encode(group)
                ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_pydict({
                    "part": batch.column("part").slice(group.first, 1),
                    "first": pa.array([first]),
                    "n_ids": pa.array([len(ids)]),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(group)], pa.int32()), batch.column("doc_id").slice(group.first, len(group))),
                    "starts": pa.array([bounds[:-1]], pa.list_(pa.int64())),
                    "ids": pa.array([pack(ids)], pa.binary()),
                })
                first += len(ids)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # The hash spreads the rows of a common doc_id over several parts.
    ordered = rows.withColumn("hash", F.xxhash64("text")).repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash", "text")
    # Packed ids don't get smaller by compression.
    segments = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(encode, SEGMENTS)
    segments.write.option("compression", "none").parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents written to ``path``: ``doc_id``, ``start`` (how many ids come before it in the whole sequence), ``n_tokens`` and ``ids``.

    ``ids`` are unsigned 32-bit integers, least byte first, with the end id.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = unpack(row["ids"].as_py()).astype("<u4")
                starts = row["starts"].values.to_numpy()
                bounds = np.append(starts, len(ids))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].values,
                    "start": pa.array(starts + row["first"].as_py()),
                    "n_tokens": pa.array(np.diff(bounds)),
                    "ids": pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)]),
                })

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # A row for each task that wrote: their number depends on settings, not on the documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("size")).select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    placed = segments.join(F.broadcast(parts), "part").withColumn("first", F.col("first") + F.col("before"))
    return placed.select("first", "doc_ids", "starts", "ids").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Where the ids of every document below ``root`` lie in the files written for them, and a checksum of what is read there."""
    path = fresh_dir(spark, "token-ids")
    write_token_ids(read_table(spark, root, "documents"), default_vocabulary(), path)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
