"""Refreshes of the warehouse from raw files: landed JSON lines, demographics records and stored tax pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.plans import warehouse
from civitas.plans.keyed_tables import KeyedTable, replace_by_key
from civitas.schemas import BUSINESSES, DEMOGRAPHICS, REVIEWS, TAX_CLIMATE, USERS
from civitas.session import fresh_dir
from civitas.sources import tables
from civitas.sources.csv import write_csv
from civitas.sources.html_tables import rank_rows
from civitas.sources.json_lines import LANDED_TABLES, landing_rows
from civitas.sources.loaders import shape_demographics, shape_tax_climate

REJECTED = "rejected_lines"
APPLIED = "applied_days"
APPLIED_DDL = "landing_date date, source string, new_ids bigint, updated_ids bigint, rejected_lines bigint"


def newest_ranks(pages: DataFrame) -> DataFrame:
    """The tax ranks on the newest page that has any: the last fetched, and of those the one with the greatest id."""
    ranks = rank_rows(pages)
    newest = pages.join(ranks.select("page_id").distinct(), "page_id", "left_semi").orderBy(F.desc("fetched_at"), F.desc("page_id")).limit(1)
    return ranks.join(newest.select("page_id"), "page_id", "left_semi").select(*TAX_CLIMATE.columns)


def refresh_from_raw_files(spark: SparkSession, lines: DataFrame, demographics: DataFrame, pages: DataFrame, output_root: str) -> DataFrame:
    """Rebuild and publish the whole warehouse at ``output_root`` from raw files.

    Lines that can't be loaded are set aside with their reasons in the run's table ``rejected_lines`` and don't
    stop the run; any other fault does, and leaves everything published before as it was. Returns table_name,
    row_count and rejected_lines for each of the seven tables.
    """
    wh, run_id = warehouse.begin_run(spark, output_root)
    sources, rejected = {}, None
    for source, (spec, _) in LANDED_TABLES.items():
        accepted, bad = landing_rows(lines, source)
        sources[spec.name] = accepted.select(*spec.columns)
        rejected = bad if rejected is None else rejected.unionByName(bad)
    left_out = {r.source: r["count"] for r in wh.stage(run_id, REJECTED, rejected).groupBy("source").count().collect()}
    ranks = wh.run_path(run_id, "tax_ranks_csv")
    write_csv(newest_ranks(pages), ranks)
    sources[DEMOGRAPHICS.name] = shape_demographics(demographics)
    sources[TAX_CLIMATE.name] = warehouse.load_tax_climate_csv(spark, ranks)
    by_table = {spec.name: left_out.get(source, 0) for source, (spec, _) in LANDED_TABLES.items()}
    counts = [(name, rows, by_table.get(name, 0)) for name, rows in warehouse.publish_sources(wh, run_id, sources)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint, rejected_lines bigint")


def keyed_tables(wh: warehouse.Warehouse) -> dict[str, KeyedTable]:
    """The stored businesses, users and reviews, by the source of their lines."""
    return {source: KeyedTable(wh, spec.name, spec.key, spec.schema) for source, (spec, _) in LANDED_TABLES.items()}


def day_counts(accepted: DataFrame, rejected: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """For each landing day of one source: ids met for the first time, ids met before, and lines rejected.

    ``accepted`` and ``rejected`` have ``landing_date`` and ``source``; ``known`` has the ids stored before.
    """
    days = accepted.select("landing_date", "source", key).distinct()
    first = days.groupBy(key).agg(F.min("landing_date").alias("first_date")).join(known.withColumn("stored", F.lit(True)), key, "left")
    met = days.join(first, key).withColumn("new", F.col("stored").isNull() & (F.col("landing_date") == F.col("first_date")))
    ids = met.select("landing_date", "source", F.col("new").cast("int").alias("new_ids"), (~F.col("new")).cast("int").alias("updated_ids"), F.lit(0).alias("rejected_lines"))
    bad = rejected.select("landing_date", "source", F.lit(0).alias("new_ids"), F.lit(0).alias("updated_ids"), F.lit(1).alias("rejected_lines"))
    sums = [F.sum(name).cast("long").alias(name) for name in ("new_ids", "updated_ids", "rejected_lines")]
    return ids.unionByName(bad).groupBy("landing_date", "source").agg(*sums)


def daily_refresh(spark: SparkSession, lines: DataFrame, demographics: DataFrame, tax_ranks: DataFrame, output_root: str) -> DataFrame:
    """Merge the lines of all landing days not applied yet into the stored tables, renew both summaries, and publish.

    ``lines`` may hold any days, such as one new day or all so far: applied ones are skipped, so applying a day
    again changes nothing. New days must be later than those applied. Of an id's lines the last one wins, by day,
    file and line number. Rejected lines go to the run's table ``rejected_lines``.
    Returns, for every day and source applied so far: new_ids, updated_ids and rejected_lines.
    """
    wh = warehouse.Warehouse(spark, output_root)
    applied = wh.table(APPLIED) if wh.current_run() else spark.createDataFrame([], APPLIED_DDL)
    lines = lines.withColumn("landing_date", landing_date())
    # A row for each day, not for each line.
    done = {r.landing_date for r in applied.select("landing_date").distinct().collect()}
    days = {r.landing_date for r in lines.select("landing_date").distinct().collect()} - done
    if not days:
        return applied
    if done and min(days) < max(done):
        raise ValueError(f"the lines of {min(days)} came after those of {max(done)} had been applied")
    wh, run_id = warehouse.begin_run(spark, output_root)
    pending, staged, rejected, counts = lines.where(F.col("landing_date").isin(days)).drop("landing_date"), {}, None, applied
    for source, table in keyed_tables(wh).items():
        spec, _ = LANDED_TABLES[source]
        accepted, bad = (rows.withColumn("landing_date", landing_date()).withColumn("source", F.lit(source)) for rows in landing_rows(pending, source))
        counts = counts.unionByName(day_counts(accepted, bad, table.read().select(spec.key), spec.key))
        rejected = bad if rejected is None else rejected.unionByName(bad)
        last = accepted.groupBy(spec.key).agg(F.max(F.struct("landing_date", "file_path", "line_no", *[c for c in spec.columns if c != spec.key])).alias("last"))
        last = last.select(*[F.col(c) if c == spec.key else F.col(f"last.{c}") for c in spec.columns])
        staged[spec.name] = table.merge(run_id, warehouse.load(last, spec), replace_by_key(spec.key))
    wh.stage(run_id, REJECTED, rejected.drop("landing_date"))
    staged[DEMOGRAPHICS.name] = wh.stage(run_id, DEMOGRAPHICS.name, warehouse.load(shape_demographics(demographics), DEMOGRAPHICS))
    staged[TAX_CLIMATE.name] = wh.stage(run_id, TAX_CLIMATE.name, warehouse.load(shape_tax_climate(tax_ranks), TAX_CLIMATE))
    warehouse.stage_summaries(wh, run_id, staged)
    counts = wh.stage(run_id, APPLIED, counts.coalesce(1))
    wh.commit(run_id)
    return counts


def landing_date():
    """The day in a landing file's path."""
    return F.regexp_extract("file_path", r"^landing/[^/]+/([^/]+)/", 1).cast("date")


def run_refresh_from_raw_files(spark: SparkSession, root: str) -> DataFrame:
    read = [tables.read_table(spark, root, name) for name in (tables.JSON_LINES, tables.CITY_DEMOGRAPHICS, tables.TAX_PAGES)]
    return refresh_from_raw_files(spark, *read, fresh_dir(spark, "warehouse"))


def run_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Catch up on all days but the last, then apply the last one as a daily run does."""
    lines, *others = (tables.read_table(spark, root, name) for name in (tables.JSON_LINES, tables.CITY_DEMOGRAPHICS, tables.TAX_RANKS))
    output = fresh_dir(spark, "warehouse")
    last: dt.date | None = lines.agg(F.max(landing_date())).first()[0]
    if last:
        daily_refresh(spark, lines.where(landing_date() < F.lit(last)), *others, output)
    return daily_refresh(spark, lines, *others, output)
