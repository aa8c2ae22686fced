"""Deduplication of repeated records and of repeated review deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def distinct_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key value, for sources whose rows sharing the key are exact copies.

    A hash aggregate on the key alone: the partial (map-side) step already
    removes copies within each input partition before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def latest_deliveries(
    deliveries: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = "review_id",
    order: str = "landed_at",
    count_as: str | None = None,
) -> DataFrame:
    """Keep, per ``key``, the delivery with the greatest ``order`` value.

    Only ``columns`` (default: all) are carried through the shuffle, so a query
    that needs two columns does not move review texts across the network. The
    winner is taken with ``max(struct(order, ...))``, which Spark aggregates
    partially on the map side; deliveries sharing key and order value are
    identical, so ties cannot change the result. ``count_as`` adds the number
    of deliveries of the key, exact repeats included.
    """
    cols = [c for c in (columns or deliveries.columns) if c not in (key, order)]
    aggs = [F.max(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = deliveries.groupBy(key).agg(*aggs)
    out = [F.col(key)] + [F.col(f"_latest.{c}").alias(c) for c in cols]
    if columns is None or order in columns:
        out.append(F.col(f"_latest.{order}").alias(order))
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out)
