"""Numbering all rows of a large table in order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def numbered(df: DataFrame, value: str, key: str, position: str = "position", parts: int = 64) -> DataFrame:
    """``df`` with the 1-based place of each row, the greatest ``value`` first.

    Rows of equal value are ordered by a hash of ``key``, which must be unique. They are sorted in ``parts`` groups for
    each value; only the sizes of these groups, not the rows, are added up in one task.
    """
    rows = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    before = Window.orderBy(F.desc(value), "_part").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy(value, "_part").agg(F.count(F.lit(1)).alias("_size"))
    groups = groups.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    within = F.row_number().over(Window.partitionBy(value, "_part").orderBy(key))
    return rows.withColumn("_within", within).join(groups, [value, "_part"]).withColumn(position, F.col("_before") + F.col("_within")).drop("_part", "_before", "_within")
