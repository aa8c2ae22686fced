"""Access to the source tables, stored as one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUSINESS_RECORDS = "business_records"
REVIEW_RECORDS = "review_records"
REVIEWER_RECORDS = "reviewer_records"
CITY_DEMOGRAPHICS = "city_demographics"
TAX_RANKS = "tax_ranks"
TAX_PAGES = "tax_pages"
JSON_LINES = "json_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` below ``root``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))
