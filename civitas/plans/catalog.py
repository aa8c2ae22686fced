"""Catalog tables: create from a table spec, drop, and insert query results by column name."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from civitas.plans.summaries import run_state_summary
from civitas.schemas import STATE_SUMMARY, TableSpec
from civitas.session import fresh_dir


def create_table(spark: SparkSession, spec: TableSpec, location: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the spec's columns, stored as Parquet.

    Spark does not enforce NOT NULL or widths on Parquet tables; writes go
    through ``civitas.operators.constraints.enforce`` instead.
    """
    columns = ", ".join(f"`{name}` {type_name}" for name, type_name in spec.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {spec.name} ({columns}) USING parquet{where}")


def drop_table(spark: SparkSession, name: str) -> None:
    """``DROP TABLE IF EXISTS``: a missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def insert_select(df: DataFrame, spec: TableSpec) -> None:
    """Append a query's rows to the table, matching columns by name (``insertInto`` matches by position)."""
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: query lacks columns {missing}")
    df.select(*[df[c].cast(t).alias(c) for c, t in spec.fields]).write.insertInto(spec.name)


def run_publish_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Create a catalog table of its own name in the shared folder and insert the state summary by column name."""
    spec = replace(STATE_SUMMARY, name=f"{STATE_SUMMARY.name}_{uuid.uuid4().hex}")
    create_table(spark, spec, location=fresh_dir(spark, "catalog"))
    insert_select(run_state_summary(spark, root), spec)
    return spark.table(spec.name)
