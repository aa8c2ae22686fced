"""State and city summaries: tax ranks and demographics beside business measures.

The published summaries join every business to every demographics row of its
state (or city), so a business counts once per matching row, and they report
the integer mean of review counts. Both quirks are reproduced by default;
``count_once=True`` and ``exact_avg=True`` give the corrected figures.

Instead of materialising the fan-out (businesses x demographics rows), the
business side is aggregated first, per state code or per (state code, city),
and the join multiplies those partial sums by the number of matching rows
("eager aggregation"). The large table is scanned once and shuffled only as
partial aggregates; the joins that follow involve a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.functions.numbers import integer_mean, safe_ratio
from civitas.schemas import CITY_SUMMARY, RANK_COLUMNS, STATE_SUMMARY
from civitas.sources import tables
from civitas.sources.loaders import shape_businesses, shape_demographics, shape_tax_climate


def business_stats(businesses: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Per-key partial sums of the business measures; ``keys`` maps business column -> output name."""
    return businesses.groupBy(*[F.col(src).alias(dst) for src, dst in keys.items()]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("business_id").alias("n_business"),
        F.sum("is_open").alias("open_sum"),
        F.sum("review_count").alias("rc_sum"),
        F.count("review_count").alias("rc_n"),
        F.sum("stars").alias("stars_sum"),
        F.count("stars").alias("stars_n"),
    )


def _weighted_measures(weight, exact_avg: bool) -> list:
    """Business measures of a group from weighted partial sums (weight = matching rows)."""
    w = weight
    rc_sum = F.sum(F.col("rc_sum") * w)
    rc_n = F.sum(F.col("rc_n") * w)
    avg_rc = safe_ratio(rc_sum, rc_n) if exact_avg else integer_mean(rc_sum, rc_n)
    return [
        F.coalesce(F.sum(F.col("n_business") * w), F.lit(0)).cast("long").alias("num_businesses"),
        F.sum(F.col("open_sum") * w).cast("long").alias("num_open_businesses"),
        avg_rc.alias("avg_review_count"),
        safe_ratio(F.sum(F.col("stars_sum") * w), F.sum(F.col("stars_n") * w)).alias("avg_review_rating"),
    ]


def state_summary(
    businesses: DataFrame,
    demographics: DataFrame,
    tax_climate: DataFrame,
    count_once: bool = False,
    exact_avg: bool = False,
) -> DataFrame:
    """Per tax state name: the six ranks (maxima) and the business measures.

    Businesses match demographics on ``business.state = state_code`` and tax
    ranks on the demographics' full state name; raw strings, inner joins.
    By default each business counts once per matching (demographics x tax)
    row pair and the mean review count drops its fraction, as published.
    """
    stats = business_stats(businesses, {"state": "state_code"})
    ranks = tax_climate.groupBy("state").agg(*[F.max(c).alias(c) for c in RANK_COLUMNS], F.count(F.lit(1)).alias("tax_rows"))
    if count_once:
        bridge = demographics.select("state_code", "state").distinct().withColumn("w", F.lit(1).cast("long"))
    else:
        bridge = demographics.groupBy("state_code", "state").agg(F.count(F.lit(1)).alias("demo_rows"))
    bridge = bridge.join(ranks, "state")
    if not count_once:
        bridge = bridge.withColumn("w", F.col("demo_rows") * F.col("tax_rows"))
    joined = stats.join(bridge, "state_code")
    out = joined.groupBy("state").agg(
        *[F.max(c).alias(c) for c in RANK_COLUMNS],
        *_weighted_measures(F.col("w"), exact_avg),
    )
    return out.select(*STATE_SUMMARY.columns).orderBy(F.asc_nulls_last("state"))


def city_summary(
    businesses: DataFrame,
    demographics: DataFrame,
    count_once: bool = False,
    exact_avg: bool = False,
) -> DataFrame:
    """Per demographics (state, city): city measures and business measures.

    Businesses match on ``state_code = business.state AND city = business.city``.
    By default the demographic means are over the joined rows (each demographics
    row weighted by its number of matching business rows), the population
    figures are maxima over matched rows, and each business counts once per
    matching race row. With ``count_once`` the demographic columns are taken
    over the group's own rows and each business row counts once.
    """
    stats = business_stats(businesses, {"state": "state_code", "city": "city"})
    pops = ["male_population", "female_population", "total_population", "number_of_veterans", "foreign_born"]

    if count_once:
        keys = demographics.select("state_code", "city", "state").distinct()
        business_side = stats.join(keys, ["state_code", "city"]).groupBy("state", "city").agg(
            *_weighted_measures(F.lit(1), exact_avg)
        )
        demo_side = demographics.groupBy("state", "city").agg(
            F.max("state_code").alias("state_code"),
            F.avg("median_age").alias("median_age"),
            *[F.max(c).cast("int").alias(c) for c in pops],
            F.avg("average_household_size").alias("average_household_size"),
        )
        out = demo_side.join(business_side, ["state", "city"])
    else:
        joined = demographics.join(stats, ["state_code", "city"])
        w = F.col("rows")

        def weighted_mean(c: str):
            return safe_ratio(F.sum(F.col(c) * w), F.sum(F.when(F.col(c).isNotNull(), w)))

        out = joined.groupBy("state", "city").agg(
            F.max("state_code").alias("state_code"),
            weighted_mean("median_age").alias("median_age"),
            *[F.max(c).cast("int").alias(c) for c in pops],
            weighted_mean("average_household_size").alias("average_household_size"),
            *_weighted_measures(F.lit(1), exact_avg),
        )
    return out.select(*CITY_SUMMARY.columns).orderBy(F.asc_nulls_last("state"), F.asc_nulls_last("city"))


def _inputs(spark: SparkSession, root: str):
    businesses = shape_businesses(tables.read_table(spark, root, tables.BUSINESS_RECORDS))
    demographics = shape_demographics(tables.read_table(spark, root, tables.CITY_DEMOGRAPHICS))
    tax = shape_tax_climate(tables.read_table(spark, root, tables.TAX_RANKS))
    return businesses, demographics, tax


def run_state_summary(spark: SparkSession, root: str) -> DataFrame:
    b, d, t = _inputs(spark, root)
    return state_summary(b, d, t)


def run_state_summary_exact(spark: SparkSession, root: str) -> DataFrame:
    b, d, t = _inputs(spark, root)
    return state_summary(b, d, t, count_once=True, exact_avg=True)


def run_city_summary(spark: SparkSession, root: str) -> DataFrame:
    b, d, _ = _inputs(spark, root)
    return city_summary(b, d)


def run_city_summary_exact(spark: SparkSession, root: str) -> DataFrame:
    b, d, _ = _inputs(spark, root)
    return city_summary(b, d, count_once=True, exact_avg=True)


# Reference SQL (DuckDB dialect, source tables as views) stating what the exact summaries return.
STATE_SUMMARY_EXACT_SQL = """
WITH bridge AS (
    SELECT DISTINCT state_code, state FROM city_demographics
    WHERE state IN (SELECT state FROM tax_ranks)
), ranks AS (
    SELECT state,
           MAX(overall_rank) AS overall_rank,
           MAX(corporate_tax_rank) AS corporate_tax_rank,
           MAX(individual_income_tax_rank) AS individual_income_tax_rank,
           MAX(sales_tax_rank) AS sales_tax_rank,
           MAX(property_tax_rank) AS property_tax_rank,
           MAX(unemployment_insurance_tax_rank) AS unemployment_insurance_tax_rank
    FROM tax_ranks GROUP BY state
)
SELECT r.state, ANY_VALUE(r.overall_rank) AS overall_rank, ANY_VALUE(r.corporate_tax_rank) AS corporate_tax_rank,
       ANY_VALUE(r.individual_income_tax_rank) AS individual_income_tax_rank, ANY_VALUE(r.sales_tax_rank) AS sales_tax_rank,
       ANY_VALUE(r.property_tax_rank) AS property_tax_rank,
       ANY_VALUE(r.unemployment_insurance_tax_rank) AS unemployment_insurance_tax_rank,
       CAST(COUNT(b.business_id) AS BIGINT) AS num_businesses,
       CAST(SUM(b.is_open) AS BIGINT) AS num_open_businesses,
       AVG(b.review_count) AS avg_review_count,
       AVG(b.stars) AS avg_review_rating
FROM business_records b
JOIN bridge g ON b.state = g.state_code
JOIN ranks r ON r.state = g.state
GROUP BY r.state
ORDER BY r.state
"""

CITY_SUMMARY_EXACT_SQL = """
WITH keys AS (SELECT DISTINCT state_code, city, state FROM city_demographics),
biz AS (
    SELECT k.state, k.city,
           CAST(COUNT(b.business_id) AS BIGINT) AS num_businesses,
           CAST(SUM(b.is_open) AS BIGINT) AS num_open_businesses,
           AVG(b.review_count) AS avg_review_count,
           AVG(b.stars) AS avg_review_rating
    FROM business_records b JOIN keys k ON k.state_code = b.state AND k.city = b.city
    GROUP BY k.state, k.city
), demo AS (
    SELECT state, city, MAX(state_code) AS state_code, AVG(median_age) AS median_age,
           CAST(trunc(MAX(male_population)) AS INTEGER) AS male_population,
           CAST(trunc(MAX(female_population)) AS INTEGER) AS female_population,
           CAST(MAX(total_population) AS INTEGER) AS total_population,
           CAST(trunc(MAX(number_of_veterans)) AS INTEGER) AS number_of_veterans,
           CAST(trunc(MAX(foreign_born)) AS INTEGER) AS foreign_born,
           AVG(average_household_size) AS average_household_size
    FROM city_demographics GROUP BY state, city
)
SELECT d.state, d.state_code, d.city, d.median_age, d.male_population, d.female_population,
       d.total_population, d.number_of_veterans, d.foreign_born, d.average_household_size,
       b.num_businesses, b.num_open_businesses, b.avg_review_count, b.avg_review_rating
FROM demo d JOIN biz b ON b.state = d.state AND b.city = d.city
ORDER BY d.state, d.city
"""
