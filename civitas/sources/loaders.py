"""Shape raw source records into the typed warehouse tables.

Each ``shape_*`` function is a pure projection: one output row per input row,
repeats kept, values copied unchanged (no trimming, case folding or Unicode
normalisation) and cast to the table's types. Constraint enforcement and the
write are separate steps (``civitas.operators.constraints`` and
``civitas.plans.warehouse``), so that analyses can reuse the shapes cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civitas.schemas import BUSINESSES, DEMOGRAPHICS, HOURS_COLUMNS, REVIEWS, TAX_CLIMATE, USERS, WEEKDAYS, TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns by name and cast each to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def shape_businesses(records: DataFrame) -> DataFrame:
    """Business records -> the 18-column businesses table; opening hours become seven columns.

    ``hours_<day>`` is ``hours.<Day>``, NULL when ``hours`` or that day is NULL.
    ``attributes`` and ``categories`` are not part of the table.
    """
    flat = records.select(
        *[c for c in BUSINESSES.columns if c not in HOURS_COLUMNS],
        *[F.col("hours").getField(day).alias(col) for day, col in zip(WEEKDAYS, HOURS_COLUMNS)],
    )
    return conform(flat, BUSINESSES)


def shape_users(records: DataFrame) -> DataFrame:
    """Reviewer records -> the 19-column users table, each field to its own same-named column."""
    return conform(records, USERS)


def shape_reviews(records: DataFrame) -> DataFrame:
    """Review deliveries -> the 9-column reviews table; ``stars`` becomes a double, ``date`` stays text."""
    return conform(records, REVIEWS)


def shape_demographics(records: DataFrame, envelope: str | None = None) -> DataFrame:
    """City demographics -> the 12-column demographics table.

    Accepts flat records or records wrapped as ``{datasetid, recordid, fields}``;
    with ``envelope=None`` a struct column named ``fields`` is detected and unwrapped.
    """
    if envelope is None and "fields" in records.columns and records.schema["fields"].dataType.typeName() == "struct":
        envelope = "fields"
    if envelope:
        records = records.select(f"{envelope}.*")
    return conform(records, DEMOGRAPHICS)


def shape_tax_climate(records: DataFrame) -> DataFrame:
    """Tax ranks (already named) -> the typed tax_climate table."""
    return conform(records, TAX_CLIMATE)
