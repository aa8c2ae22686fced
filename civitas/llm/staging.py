"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civitas.session import fresh_dir


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a new folder and read them back.

    Later jobs then start from files that survive lost executors, and joins know the size.
    """
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
