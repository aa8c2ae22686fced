"""Data-quality checks and column profiles."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A SQL statement whose first cell of the first row must equal ``expected``.

    The statement names its tables as ``{name}`` placeholders, filled with the
    DataFrames passed to :func:`run_checks`, so no global view is needed.
    """

    name: str
    sql: str
    expected: object


class QualityCheckFailed(ValueError):
    """A data-quality check returned a value other than the expected one, or no rows."""


# The not-null checks that gate publishing, in the order they run.
NOT_NULL_CHECKS = (
    Check("users_name_not_null", "SELECT count(1) FROM {users} WHERE name IS NULL", 0),
    Check("businesses_name_not_null", "SELECT count(1) FROM {businesses} WHERE name IS NULL", 0),
    Check("reviews_stars_not_null", "SELECT count(1) FROM {reviews} WHERE stars IS NULL", 0),
    Check("tax_state_not_null", "SELECT count(1) FROM {tax_climate} WHERE state IS NULL", 0),
)

# What the loaded tables are expected to hold: ranges, flags and the span of dates.
CONTENT_CHECKS = (
    Check("reviews_lowest_stars", "SELECT min(stars) FROM {reviews}", 1.0),
    Check("reviews_highest_stars", "SELECT max(stars) FROM {reviews}", 5.0),
    Check("businesses_open_flag_valid", "SELECT count_if(is_open NOT IN (0, 1)) = 0 FROM {businesses}", True),
    Check("users_first_year", "SELECT left(min(member_since), 4) FROM {users}", "2005"),
    Check(
        "reviews_last_date",
        "SELECT max(CAST(coalesce(try_to_timestamp(date, 'yyyy-MM-dd'), try_to_timestamp(date, 'yyyy-MM-dd HH:mm:ss')) AS DATE)) FROM {reviews}",
        dt.date(2021, 12, 31),
    ),
    Check("businesses_lowest_stars", "SELECT min(stars) FROM {businesses}", 1.0),
)

CHECK_RESULT_DDL = "check_order int, check_name string, actual bigint, expected bigint, passed boolean"
CHECK_REPORT_DDL = "check_order int, check_name string, actual string, expected string, passed boolean"


def equal_values(actual: object, expected: object) -> bool:
    """Whether two values are equal and of one kind: 1 equals 1.0, but neither '1' nor true."""
    values = (actual, expected)
    if all(isinstance(v, (int, float, Decimal)) and not isinstance(v, bool) for v in values):
        return float(actual) == float(expected) if any(isinstance(v, float) for v in values) else actual == expected
    return type(actual) is type(expected) and actual == expected


def value_text(value: object) -> str | None:
    """A value as text, such as 1.0, true or 2021-12-31; None for a missing one."""
    if value is None or isinstance(value, str):
        return value
    return str(value).lower() if isinstance(value, bool) else str(value)


def check_results(spark: SparkSession, checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> Iterator[tuple[Check, Row | None, bool]]:
    """Run ``checks`` in order up to the first that fails: each check, its first row if any, and whether it passed.

    Each check brings back one row to the driver.
    """
    for check in checks:
        row = next(iter(spark.sql(check.sql, **dict(tables)).limit(1).collect()), None)
        passed = row is not None and equal_values(row[0], check.expected)
        log.info("check %s: actual=%s expected=%s", check.name, row and row[0], check.expected)
        yield check, row, passed
        if not passed:
            return


def run_checks(spark: SparkSession, checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``checks`` as a gate: raise on the first one that fails, so later checks do not run.

    Returns one row per check. If any expects something else than an integer, values are given as texts.
    """
    results, as_numbers = [], all(type(check.expected) is int for check in checks)
    for order, (check, row, passed) in enumerate(check_results(spark, checks, tables), start=1):
        if not passed:
            raise QualityCheckFailed(
                f"data-quality check {check.name} failed: actual {row[0] if row is not None else 'no rows'}, "
                f"expected {check.expected} ({check.sql})"
            )
        values = (row[0], check.expected)
        results.append((order, check.name, *(values if as_numbers else map(value_text, values)), passed))
    return spark.createDataFrame(results, CHECK_RESULT_DDL if as_numbers else CHECK_REPORT_DDL)


def report_checks(spark: SparkSession, checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``checks`` up to the first that fails and return a row for each that ran, a failed one included."""
    results = [
        (order, check.name, value_text(row[0]) if row is not None else None, value_text(check.expected), passed)
        for order, (check, row, passed) in enumerate(check_results(spark, checks, tables), start=1)
    ]
    return spark.createDataFrame(results, CHECK_REPORT_DDL)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per top-level column: position, name, Spark type, non-null count; with the table's row count.

    One aggregation over the table computes every count.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(i + 1).alias("column_position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").cast("long").alias("non_null_count"),
                F.col("_rows").cast("long").alias("row_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))
