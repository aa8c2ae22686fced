"""Joins on keys that may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "left", parts: int = 16, hot: DataFrame | None = None) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``key``, with each key's rows spread over ``parts`` tasks.

    ``rows`` are divided by a hash of ``spread_by``, and each row of ``lookup``, which should be
    the narrower and smaller side, is repeated for every part. The result is that of the plain join.
    Spark judges the size of ``lookup`` before it is repeated, so it is told not to broadcast it.

    Where ``lookup`` is wide, name the keys with many rows in ``hot``: then only these are spread and
    repeated. ``hot`` is broadcast, so keep it short; each key may be in it once.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")
    repeats = F.sequence(F.lit(0), F.lit(parts - 1))
    if hot is not None:
        marks = F.broadcast(hot.select(key, F.lit(True).alias("_hot")))
        rows, lookup = rows.join(marks, key, "left"), lookup.join(marks, key, "left")
        part, repeats = F.when(F.col("_hot"), part).otherwise(0), F.when(F.col("_hot"), repeats).otherwise(F.array(F.lit(0)))
    left = rows.withColumn("_part", part).drop("_hot")
    right = lookup.withColumn("_part", F.explode(repeats)).drop("_hot").hint("merge")
    return left.join(right, [key, "_part"], how).drop("_part")
