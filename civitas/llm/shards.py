"""Sharding by jump consistent hashing: a document's shard follows from its key alone.

No table of shards is kept. When one shard is appended, only the documents that move into
it change place, which is their fair share of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civitas.sources.tables import read_table

N_SHARDS = 16


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each 64-bit key among ``n_shards``, from 0.

    Each key draws a series of jumps to ever higher shards; its shard is the last one below
    ``n_shards``.
    """
    keys = keys.astype(np.uint64)
    shard, jump = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    jumping = np.arange(len(keys))
    while len(jumping):
        shard[jumping] = jump[jumping]
        keys[jumping] = keys[jumping] * np.uint64(2862933555777941757) + np.uint64(1)
        jump[jumping] = ((shard[jumping] + 1) * ((1 << 31) / ((keys[jumping] >> np.uint64(33)) + np.uint64(1)).astype(float))).astype(np.int64)
        jumping = jumping[jump[jumping] < n_shards]
    return shard


def with_shards(rows: DataFrame, key: str, n_shards: int, name: str) -> DataFrame:
    """``rows`` with the shard of column ``key``, hashed, as column ``name``."""

    @F.pandas_udf("int")
    def shard(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in keys:
            yield pd.Series(jump_hash(batch.to_numpy().view(np.uint64), n_shards))

    return rows.withColumn(name, shard(F.xxhash64(key)))


def assign_shards(documents: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Place every row of ``documents`` (``doc_id``, ``text``) in one of ``n_shards`` shards.

    Returns ``doc_id``, ``size`` (bytes of the text, and 1), ``text_crc32``, ``law``, ``shard``,
    ``slot`` (its place in the shard, from 0 without gaps) and ``grown_shard`` (its shard with
    one more shard). A null text counts as empty. Rows with one ``doc_id`` share a shard and
    get slots of their own.

    Slots are counted in parts of a shard, so that no task orders a whole shard.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = with_shards(with_shards(rows, "doc_id", n_shards, "shard"), "doc_id", n_shards + 1, "grown_shard")
    rows = rows.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(parts)))
    # A row for each part of a shard: their number depends on settings, not on the documents.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    placed = rows.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(firsts), ["shard", "part"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard")


def write_shards(documents: DataFrame, path: str, n_shards: int = N_SHARDS) -> None:
    """Write ``documents`` with all columns below the new folder ``path``, a subfolder for each shard."""
    with_shards(documents, "doc_id", n_shards, "shard").write.partitionBy("shard").parquet(path)


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document below ``root``."""
    return assign_shards(read_table(spark, root, "documents"))
