"""Tables embedded in stored web pages.

Each page is parsed within its own row, so the job runs as a single map stage
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.functions.html_text import page_tables
from civitas.schemas import RANK_COLUMNS, TAX_CLIMATE
from civitas.session import fresh_dir
from civitas.sources import tables
from civitas.sources.csv import read_csv, write_csv

def html_tables(pages: DataFrame) -> DataFrame:
    """Every row of every table of every page: page_id, table_idx, row_idx (1-based) and cell texts."""
    found = pages.select("page_id", F.posexplode(page_tables("html")).alias("t", "rows"))
    rows = found.select("page_id", "t", F.posexplode("rows").alias("r", "cells"))
    return rows.select(
        "page_id", (F.col("t") + 1).cast("int").alias("table_idx"), (F.col("r") + 1).cast("int").alias("row_idx"), "cells"
    )


def rank_rows(pages: DataFrame, drop_trailing: int = 1) -> DataFrame:
    """The first table of each page as rank rows: the header row and ``drop_trailing`` note rows
    removed, the seven cells taken by position, ranks as integers."""
    rows = pages.select("page_id", F.get(page_tables("html"), 0).alias("rows"))
    body = rows.select("page_id", F.slice("rows", 2, F.greatest(F.size("rows") - 1 - drop_trailing, F.lit(0))).alias("rows"))
    cells = body.select("page_id", F.posexplode("rows").alias("i", "c")).withColumn("row_idx", (F.col("i") + 1).cast("int"))
    return cells.select(
        "page_id", "row_idx",
        F.get("c", 0).alias("state"),
        *[F.get("c", i + 1).cast("int").alias(name) for i, name in enumerate(RANK_COLUMNS)],
    )


PAGE_RANKS_DDL = "page_id bigint, row_idx int, " + TAX_CLIMATE.ddl


def pages_to_csv(pages: DataFrame, path: str) -> None:
    """Write the rank rows of the pages as CSV with a header and no index column."""
    write_csv(rank_rows(pages), path)


def run_extract_html_tables(spark: SparkSession, root: str) -> DataFrame:
    return html_tables(tables.read_table(spark, root, tables.TAX_PAGES))


def run_pages_to_csv(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "pages_to_csv")
    pages_to_csv(tables.read_table(spark, root, tables.TAX_PAGES), out)
    return read_csv(spark, out, PAGE_RANKS_DDL)
