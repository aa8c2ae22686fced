"""Declared table constraints: enforcement inside the write plan, and violation reports.

Spark's Parquet tables do not enforce ``NOT NULL`` or string widths, so the
rules of :class:`civitas.schemas.TableSpec` are applied in the projection that
feeds the write: a violating row raises and the whole write fails, with no
extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from civitas.schemas import TableSpec
from civitas.session import ensure_checkpoint_dir


class ConstraintViolation(ValueError):
    """A loaded table breaks a declared constraint."""


def enforce(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with every declared not-null and maximum-length rule checked row by row.

    All columns are kept, so the checks survive column pruning only when the
    result is written whole, as the load jobs do.
    """
    out = []
    for name in df.columns:
        col = F.col(name)
        checked = col
        if name in spec.string_columns():
            limit = spec.width(name)
            msg = f"{spec.name}.{name} is longer than {limit} characters"
            checked = F.when(F.char_length(col) > limit, F.raise_error(F.lit(msg))).otherwise(checked)
        if name in spec.not_null:
            msg = f"{spec.name}.{name} is null"
            checked = F.when(col.isNull(), F.raise_error(F.lit(msg))).otherwise(checked)
        out.append(checked.alias(name))
    return df.select(*out)


def violation_report(tables: Iterable[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """One row per (table, column, rule) with the number of rows breaking it, zero included.

    Each table is scanned once: all rules of a table are counted in a single
    aggregation and then unpivoted.
    """
    parts = []
    for spec, df in tables:
        rules = [(c, "not_null", None, F.col(c).isNull()) for c in spec.not_null]
        rules += [
            (c, "max_length", spec.width(c), F.char_length(F.col(c)) > spec.width(c)) for c in spec.string_columns()
        ]
        counts = df.agg(*[F.count_if(cond).alias(f"v{i}") for i, (_, _, _, cond) in enumerate(rules)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(spec.name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    F.lit(limit).cast("int").alias("limit_chars"),
                    F.col(f"v{i}").cast("long").alias("violations"),
                )
                for i, (col, rule, limit, _) in enumerate(rules)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raise_on_violations(report: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if any rule of the report has violations."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in bad)
        raise ConstraintViolation(detail)


def passing_report(tables: Iterable[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """The :func:`violation_report` of tables that may be loaded; raises if any rule is broken."""
    tables = list(tables)
    ensure_checkpoint_dir(tables[0][1].sparkSession)
    report = violation_report(tables).checkpoint()
    raise_on_violations(report)
    return report


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values occurring in two or more rows: the number of rows and of distinct full rows.

    Keys are counted first (only the key column is shuffled); full rows are
    grouped only for the repeated keys, and both counts come from that grouping.
    """
    repeated = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") >= 2)
        .select(key)
    )
    versions = df.join(repeated, key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = versions.groupBy(key).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
    return out.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("copies").cast("long").alias("copies"),
        F.col("distinct_versions").cast("long").alias("distinct_versions"),
    )
