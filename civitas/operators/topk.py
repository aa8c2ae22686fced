"""Top-k selection, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each partition
    keeps its own k best rows, and only those reach the final merge; no global
    sort of the input happens. The ranking window then runs over k rows only.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).alias(rank_col), *df.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    spread_by: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with 1-based rank.

    With ``spread_by`` set, a first pass ranks within ``(group, hash(spread_by) % buckets)``
    and keeps k rows per bucket; the final pass then ranks at most ``buckets * k``
    rows per group. A group with very many rows (a hot key) is thus never
    sorted whole in one task.
    """
    group = list(group)
    if spread_by:
        bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
        first = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("_pre", F.row_number().over(first)).where(F.col("_pre") <= k).drop("_pre")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
