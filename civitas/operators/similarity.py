"""Near-duplicate detection over sets: banded MinHash LSH with exact verification.

1. Identical sets are collapsed first (keyed by a hash of the sorted set), so
   copies of one text become one set with a member list.
2. Each distinct set gets ``bands * rows`` MinHash values; ``rows`` values form a band,
   and two sets become candidates when any band matches exactly. For Jaccard
   similarity s the chance of becoming a candidate is 1 - (1 - s**rows)**bands:
   with 26 bands of 12 it is 0.84 at s = 0.8, 0.9998 at s = 0.9 and 0.0000001 at s = 0.2,
   so that sets with only common words shared hardly ever meet.
3. Candidate pairs are checked with the exact Jaccard index, and only pairs at
   or above the threshold are expanded back to member ids.

Nothing is collected. The keyed
sets are checkpointed once, so the input is read and tokenised a single time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from civitas.session import ensure_checkpoint_dir


def band_keys(hashes: Column, bands: int, rows: int) -> Column:
    """The MinHash bands of a non-empty array of hashed words, each band as one number."""
    factors = np.random.default_rng(7).integers(1, 2**63, size=(bands * rows, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @F.pandas_udf("array<bigint>")
    def keys(sets: pd.Series) -> pd.Series:
        if sets.empty:
            return pd.Series([], dtype=object)
        starts = np.cumsum([0, *map(len, sets)])[:-1]
        flat = np.concatenate(sets.to_numpy()).astype(np.int64).view(np.uint64)
        found = np.zeros((len(sets), bands), dtype=np.uint64)
        for i, (factor, weight) in enumerate(factors):
            lowest = np.minimum.reduceat(flat * factor, starts)
            found[:, i // rows] += (lowest ^ (lowest >> np.uint64(32))) * weight
        return pd.Series(list(found.view(np.int64)))

    return keys(hashes)


def similar_set_pairs(
    members: DataFrame,
    id_col: str,
    set_col: str,
    threshold: float,
    bands: int = 26,
    rows: int = 12,
) -> DataFrame:
    """(id_a, id_b, similarity) for members whose sets have Jaccard index >= ``threshold``, id_a < id_b.

    ``members`` holds one row per id with its set (an array of distinct strings).
    """
    ensure_checkpoint_dir(members.sparkSession)
    # Materialised once: the signature, verification and expansion steps all read it.
    keyed = (
        members.select(
            F.col(id_col).alias("id"),
            F.array_sort(F.array_distinct(F.col(set_col))).alias("ws"),
        )
        .withColumn("set_key", F.sha2(F.to_json("ws"), 256))
        .checkpoint()
    )
    # Candidates are named by a short hash; the sets themselves are compared in the end.
    short = F.xxhash64("set_key").alias("short")
    hashed = F.transform("ws", lambda w: F.xxhash64(w))
    signature = keyed.select(short, band_keys(hashed, bands, rows).alias("keys")).dropDuplicates(["short"])
    buckets = signature.select("short", F.explode("keys").alias("bucket"))
    candidates = (
        buckets.withColumnRenamed("short", "a").join(buckets.withColumnRenamed("short", "b"), "bucket")
        .where(F.col("a") < F.col("b"))
        .select("a", "b")
        .distinct()
        .checkpoint()
    )
    named = candidates.select(F.explode(F.array("a", "b")).alias("short")).distinct()
    sets = keyed.select(short, "set_key", "ws").join(named, "short", "left_semi").dropDuplicates(["set_key"])
    with_sets = (
        candidates.join(sets.select(F.col("short").alias("a"), F.col("set_key").alias("key_a"), F.col("ws").alias("ws_a")), "a")
        .join(sets.select(F.col("short").alias("b"), F.col("set_key").alias("key_b"), F.col("ws").alias("ws_b")), "b")
    )
    similarity = F.size(F.array_intersect("ws_a", "ws_b")) / F.size(F.array_union("ws_a", "ws_b"))
    close = with_sets.select("key_a", "key_b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)

    ids = keyed.select("set_key", "id")
    across = (
        close.join(ids.select(F.col("set_key").alias("key_a"), F.col("id").alias("x")), "key_a")
        .join(ids.select(F.col("set_key").alias("key_b"), F.col("id").alias("y")), "key_b")
        .select("x", "y", "similarity")
    )
    within = (
        ids.alias("p")
        .join(ids.alias("q"), F.col("p.set_key") == F.col("q.set_key"))
        .where(F.col("p.id") < F.col("q.id"))
        .select(F.col("p.id").alias("x"), F.col("q.id").alias("y"), F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity"
    )
