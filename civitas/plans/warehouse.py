"""The warehouse: typed tables loaded from sources, checked, summarised, published and exported.

Layout under an output root::

    runs/<run_id>/<table>/      Parquet, written once per run (never appended to)
    runs/<run_id>/exports/<table>/  CSV exports of the two summaries
    _runs/                      one marker row per started run
    _commits/                   one marker row per published run

A run writes all seven tables and both exports under its own folder. They
become the published ones only when the run's commit marker is written, after
every load, quality check and export has succeeded: readers resolve the newest
committed run, so tables and exports change together and a stopped or failed
run is never visible.
Rerunning is safe: a new run never appends to an old one.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from civitas.operators import constraints, quality
from civitas.plans import summaries
from civitas.plans.reviews import landed_on
from civitas.schemas import BUSINESSES, CITY_SUMMARY, DEMOGRAPHICS, LOADED_TABLES, PUBLISHED_TABLES, REVIEWS, STATE_SUMMARY, TAX_CLIMATE, USERS, TableSpec
from civitas.session import fresh_dir
from civitas.sources import tables
from civitas.sources.csv import read_csv, write_csv
from civitas.sources.loaders import shape_businesses, shape_demographics, shape_reviews, shape_tax_climate, shape_users
from civitas.sources.readers import load_json_by_name

log = logging.getLogger(__name__)



@dataclass
class Warehouse:
    """Published tables under ``root``; see the module docstring for the layout."""

    spark: SparkSession
    root: str

    def run_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def _markers(self, kind: str) -> DataFrame | None:
        try:
            return self.spark.read.schema("run_id string, at timestamp").json(f"{self.root}/{kind}")
        except AnalysisException:
            # The marker folder does not exist before the first run.
            return None

    def _mark(self, kind: str, run_id: str) -> None:
        row = [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, "run_id string, at timestamp").coalesce(1).write.mode("append").json(
            f"{self.root}/{kind}"
        )

    def start_run(self) -> str:
        run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]
        self._mark("_runs", run_id)
        return run_id

    def commit(self, run_id: str) -> None:
        self._mark("_commits", run_id)

    def current_run(self) -> str | None:
        commits = self._markers("_commits")
        if commits is None:
            return None
        latest = commits.orderBy(F.desc("at"), F.desc("run_id")).limit(1).collect()
        return latest[0].run_id if latest else None

    def abandoned_runs(self) -> list[str]:
        """Runs that started but never published: their folders are ignored by readers."""
        started = self._markers("_runs")
        if started is None:
            return []
        commits = self._markers("_commits")
        pending = started if commits is None else started.join(commits.select("run_id"), "run_id", "left_anti")
        return sorted(r.run_id for r in pending.select("run_id").collect())

    def stage(self, run_id: str, table: str, df: DataFrame) -> DataFrame:
        path = self.run_path(run_id, table)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def published(self, name: str) -> str:
        """The published run's folder of ``name``: a table, or ``exports``."""
        run_id = self.current_run()
        if run_id is None:
            raise LookupError(f"nothing has been published under {self.root}")
        return self.run_path(run_id, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.published(name))

    def export(self, spec: TableSpec, sep: str = ",") -> DataFrame:
        return read_export(self.spark, self.published("exports"), spec, sep)


def load(df: DataFrame, spec: TableSpec) -> DataFrame:
    """A shaped table with its declared constraints enforced as it is written."""
    return constraints.enforce(df, spec)


def report_repeated_keys(staged: DataFrame, spec: TableSpec) -> int:
    """Log how many key values of a loaded table occur more than once; their rows are kept."""
    if not spec.key:
        return 0
    keys = staged.where(F.col(spec.key).isNotNull()).groupBy(spec.key).count()
    repeated = keys.where(F.col("count") > 1).count()
    if repeated:
        log.warning("%s: %d key value(s) occur more than once; rows kept", spec.name, repeated)
    return repeated


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five source tables shaped as the warehouse tables (constraints not yet enforced)."""
    return {
        BUSINESSES.name: shape_businesses(tables.read_table(spark, root, tables.BUSINESS_RECORDS)),
        USERS.name: shape_users(tables.read_table(spark, root, tables.REVIEWER_RECORDS)),
        REVIEWS.name: shape_reviews(tables.read_table(spark, root, tables.REVIEW_RECORDS)),
        DEMOGRAPHICS.name: shape_demographics(tables.read_table(spark, root, tables.CITY_DEMOGRAPHICS)),
        TAX_CLIMATE.name: shape_tax_climate(tables.read_table(spark, root, tables.TAX_RANKS)),
    }


def export_table(df: DataFrame, path: str, sep: str = ",") -> int:
    """Write ``df`` as delimited text with a header under ``path`` (replacing it); returns the rows written.

    The row count is observed during the write itself, not by a second pass.
    """
    seen = Observation()
    write_csv(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, sep=sep)
    return int(seen.get["rows"])


def export_summaries(
    spark: SparkSession, state: DataFrame, city: DataFrame, out_root: str, sep: str = ","
) -> DataFrame:
    """Export both summaries under ``out_root/<table>/``; one row per table with the rows written."""
    counts = [
        (STATE_SUMMARY.name, export_table(state, f"{out_root}/{STATE_SUMMARY.name}", sep)),
        (CITY_SUMMARY.name, export_table(city, f"{out_root}/{CITY_SUMMARY.name}", sep)),
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_export(spark: SparkSession, out_root: str, spec: TableSpec, sep: str = ",") -> DataFrame:
    return read_csv(spark, f"{out_root}/{spec.name}", spec.schema, sep=sep)


def begin_run(spark: SparkSession, output_root: str) -> tuple[Warehouse, str]:
    """The warehouse at ``output_root`` and a new run in it; runs that never published are reported and ignored."""
    wh = Warehouse(spark, output_root)
    leftovers = wh.abandoned_runs()
    if leftovers:
        log.warning("ignoring %d unpublished run(s) under %s: %s", len(leftovers), output_root, leftovers)
    return wh, wh.start_run()


def stage_summaries(wh: Warehouse, run_id: str, staged: dict[str, DataFrame], sep: str = ",") -> None:
    """Build both summaries from the run's staged tables, add them to ``staged`` and export them."""
    b, d, t = staged[BUSINESSES.name], staged[DEMOGRAPHICS.name], staged[TAX_CLIMATE.name]
    staged[STATE_SUMMARY.name] = wh.stage(run_id, STATE_SUMMARY.name, load(summaries.state_summary(b, d, t), STATE_SUMMARY))
    staged[CITY_SUMMARY.name] = wh.stage(run_id, CITY_SUMMARY.name, load(summaries.city_summary(b, d), CITY_SUMMARY))
    export_summaries(
        wh.spark,
        staged[STATE_SUMMARY.name].orderBy("state"),
        staged[CITY_SUMMARY.name].orderBy("state", "city"),
        wh.run_path(run_id, "exports"),
        sep,
    )


def publish_sources(wh: Warehouse, run_id: str, sources: dict[str, DataFrame], sep: str = ",") -> list[tuple[str, int]]:
    """Load five shaped sources, check and summarise them, and publish all; returns each table's name and row count.

    Loads go into the run's own folder with constraints enforced, the quality gate runs on those staged
    tables, both summaries are built from them and exported; then all seven tables and both exports are
    published at once. A failed load, check or export raises before anything is published, leaving the
    earlier tables and exports as they were.
    """
    staged: dict[str, DataFrame] = {}
    for spec in LOADED_TABLES:
        staged[spec.name] = wh.stage(run_id, spec.name, load(sources[spec.name], spec))
        report_repeated_keys(staged[spec.name], spec)
    quality.run_checks(wh.spark, quality.NOT_NULL_CHECKS, staged)
    stage_summaries(wh, run_id, staged, sep)
    wh.commit(run_id)
    return [(spec.name, staged[spec.name].count()) for spec in PUBLISHED_TABLES]


def full_refresh(spark: SparkSession, input_root: str, output_root: str, sep: str = ",") -> DataFrame:
    """Rebuild the warehouse from the source tables end to end and publish it (see :func:`publish_sources`).

    Returns (table_name, row_count).
    """
    wh, run_id = begin_run(spark, output_root)
    counts = publish_sources(wh, run_id, read_sources(spark, input_root), sep)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_sql(spark: SparkSession, statement: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run a caller's SQL (Spark dialect) with ``views`` registered under their names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=args)


def load_review_slice(spark: SparkSession, deliveries: DataFrame, run_date: dt.date, reviews_path: str) -> DataFrame:
    """Append the reviews that landed on ``run_date`` to the reviews table at ``reviews_path``.

    Only that day's rows are read (a landed_at range the Parquet scan can
    prune on). The slice is written as the table's ``landed_on=<date>``
    partition, so running the same day again replaces its slice instead of
    appending it twice. Returns the slice as written, in the nine columns.
    """
    part = f"{reviews_path}/landed_on={run_date.isoformat()}"
    load(shape_reviews(landed_on(deliveries, run_date)), REVIEWS).write.mode("overwrite").parquet(part)
    return spark.read.parquet(part)


def bulk_load(spark: SparkSession, path: str, fmt: str, table_path: str, spec: TableSpec) -> DataFrame:
    """Append all files at ``path`` to the existing Parquet table at ``table_path``; returns the whole table.

    ``fmt`` is 'json' (one object per line, matched by name) or 'csv' (comma-separated with a header line, in
    column order). All rows are first written aside with the table's types and constraints enforced, so a bad one
    fails the load before the table is touched. Rows are kept as they are, repeats included.
    """
    if fmt not in ("json", "csv"):
        raise ValueError(f"unknown format {fmt!r}")
    rows = load_json_by_name(spark, path, spec) if fmt == "json" else read_csv(spark, path, spec.schema)
    aside = f"{fresh_dir(spark, 'bulk_load')}/{spec.name}"
    load(rows, spec).write.parquet(aside)
    spark.read.schema(spec.schema).parquet(aside).write.mode("append").parquet(table_path)
    return spark.read.schema(spec.schema).parquet(table_path)


def read_reviews_table(spark: SparkSession, reviews_path: str) -> DataFrame:
    """All slices of a reviews table written by :func:`load_review_slice`."""
    return spark.read.parquet(reviews_path).select(*REVIEWS.columns)


def load_tax_climate_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The tax-rank CSV: its header line skipped, the seven fields assigned by position.

    A missing field or a non-integer rank fails the read; a NULL state fails
    the load when the table is written.
    """
    return load(read_csv(spark, path, TAX_CLIMATE.schema, sep=sep), TAX_CLIMATE)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header under ``path`` and read it back with the same schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


# ---- runners over a folder of source tables -------------------------------------------------

def _load_one(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    source = read_sources(spark, root)[spec.name]
    staged = Warehouse(spark, fresh_dir(spark, "load")).stage("load", spec.name, load(source, spec))
    report_repeated_keys(staged, spec)
    return staged


def run_load_businesses(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, BUSINESSES)


def run_load_users(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, USERS)


def run_load_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, REVIEWS)


def run_load_demographics(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, DEMOGRAPHICS)


def run_load_review_slice(spark: SparkSession, root: str, run_date: dt.date = dt.date(2021, 6, 30)) -> DataFrame:
    deliveries = tables.read_table(spark, root, tables.REVIEW_RECORDS)
    return load_review_slice(spark, deliveries, run_date, f"{fresh_dir(spark, 'reviews')}/reviews")


def run_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    texts = tables.read_table(spark, root, tables.REVIEW_RECORDS).select("review_id", "text")
    return csv_round_trip(texts, fresh_dir(spark, "csv_round_trip"))


def run_enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    shaped = read_sources(spark, root)
    specs = (BUSINESSES, USERS, REVIEWS, DEMOGRAPHICS, TAX_CLIMATE)
    return constraints.passing_report([(s, shaped[s.name]) for s in specs])


def run_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    shaped = read_sources(spark, root)
    parts = [constraints.duplicate_keys(shaped[s.name], s.key, s.name) for s in (BUSINESSES, USERS, REVIEWS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_checks(spark, quality.NOT_NULL_CHECKS, read_sources(spark, root))


def run_custom_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.report_checks(spark, quality.CONTENT_CHECKS, read_sources(spark, root))


def run_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    names = (tables.BUSINESS_RECORDS, tables.REVIEW_RECORDS, tables.REVIEWER_RECORDS, tables.CITY_DEMOGRAPHICS, tables.TAX_RANKS)
    parts = [quality.profile_columns(tables.read_table(spark, root, n), n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_export_summaries(spark: SparkSession, root: str, sep: str = ",") -> DataFrame:
    shaped = read_sources(spark, root)
    b, d, t = shaped[BUSINESSES.name], shaped[DEMOGRAPHICS.name], shaped[TAX_CLIMATE.name]
    return export_summaries(spark, summaries.state_summary(b, d, t), summaries.city_summary(b, d), fresh_dir(spark, "exports"), sep)


def run_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    return full_refresh(spark, root, fresh_dir(spark, "warehouse"))


# Default statement of ``run_sql_statement``: review volume and rating per business state.
DEFAULT_STATEMENT = """
SELECT b.state, COUNT(*) AS reviews, AVG(r.stars) AS avg_stars
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
GROUP BY b.state
"""


def run_sql_statement(spark: SparkSession, root: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    return run_sql(spark, statement, read_sources(spark, root))


# Reference SQL (DuckDB dialect, source tables as views).
_USER_COLS = ", ".join(USERS.columns)
_BUSINESS_COLS = (
    "business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open, "
    "hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday, hours.Friday, hours.Saturday, hours.Sunday"
)
_REVIEW_COLS = ", ".join(REVIEWS.columns)


def _duplicates_sql(table: str, source: str, cols: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(c.k AS VARCHAR) AS key_value, CAST(c.copies AS BIGINT) AS copies,
       CAST(v.distinct_versions AS BIGINT) AS distinct_versions
FROM (SELECT {key} AS k, COUNT(*) AS copies FROM {source} WHERE {key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2) c
JOIN (SELECT k, COUNT(*) AS distinct_versions FROM (SELECT DISTINCT {key} AS k, {cols} FROM {source}) GROUP BY k) v
  ON v.k = c.k
"""


DUPLICATE_KEYS_SQL = (
    _duplicates_sql("businesses", "business_records", _BUSINESS_COLS, "business_id")
    + " UNION ALL "
    + _duplicates_sql("users", "reviewer_records", _USER_COLS, "user_id")
    + " UNION ALL "
    + _duplicates_sql("reviews", "review_records", _REVIEW_COLS, "review_id")
)

QUALITY_GATE_SQL = """
SELECT 1 AS check_order, 'users_name_not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS actual,
       CAST(0 AS BIGINT) AS expected, COUNT(*) FILTER (WHERE name IS NULL) = 0 AS passed FROM reviewer_records
UNION ALL
SELECT 2, 'businesses_name_not_null', COUNT(*) FILTER (WHERE name IS NULL), 0, COUNT(*) FILTER (WHERE name IS NULL) = 0
FROM business_records
UNION ALL
SELECT 3, 'reviews_stars_not_null', COUNT(*) FILTER (WHERE stars IS NULL), 0, COUNT(*) FILTER (WHERE stars IS NULL) = 0
FROM review_records
UNION ALL
SELECT 4, 'tax_state_not_null', COUNT(*) FILTER (WHERE state IS NULL), 0, COUNT(*) FILTER (WHERE state IS NULL) = 0
FROM tax_ranks
"""

LOAD_BUSINESSES_SQL = """
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open,
       hours.Monday AS hours_monday, hours.Tuesday AS hours_tuesday, hours.Wednesday AS hours_wednesday,
       hours.Thursday AS hours_thursday, hours.Friday AS hours_friday, hours.Saturday AS hours_saturday,
       hours.Sunday AS hours_sunday
FROM business_records
"""

LOAD_USERS_SQL = f"SELECT {_USER_COLS} FROM reviewer_records"

LOAD_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, CAST(stars AS DOUBLE) AS stars, date, text, useful, funny, cool FROM review_records
"""

LOAD_DEMOGRAPHICS_SQL = """
SELECT total_population, female_population, "count", foreign_born, state_code, average_household_size, city, race,
       male_population, median_age, number_of_veterans, state
FROM city_demographics
"""

LOAD_REVIEW_SLICE_SQL = """
SELECT review_id, user_id, business_id, CAST(stars AS DOUBLE) AS stars, date, text, useful, funny, cool
FROM review_records WHERE CAST(landed_at AS DATE) = DATE '2021-06-30'
"""

CSV_ROUND_TRIP_SQL = "SELECT review_id, text FROM review_records"
