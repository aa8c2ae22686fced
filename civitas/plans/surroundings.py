"""Businesses in their surroundings: one wide table for analysts, and reviews under each edition of the tax ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civitas.functions.dates import calendar_date
from civitas.functions.text import normalized_categories
from civitas.operators.joins import spread_join
from civitas.plans.businesses import unique_businesses
from civitas.plans.reviews import current_reviews
from civitas.plans.warehouse import Warehouse, begin_run
from civitas.schemas import RANK_COLUMNS
from civitas.session import ensure_checkpoint_dir, fresh_dir
from civitas.sources import tables
from civitas.sources.html_tables import rank_rows

ANALYSIS_TABLE = "business_analysis"
PARKING = ("garage", "street", "validated", "lot", "valet")
POPULATIONS = ("male_population", "female_population", "total_population", "number_of_veterans", "foreign_born")


def business_analysis_table(records: DataFrame, deliveries: DataFrame, demographics: DataFrame, tax_ranks: DataFrame) -> DataFrame:
    """One row per business: its traits, its current reviews, its city's demographics and its state's tax ranks.

    Text matches exactly, and what finds no match is null.
    """
    own = ("name", "city", "state", "latitude", "longitude", "stars", "review_count", "is_open")
    b = unique_businesses(records, *own, "categories", "attributes").select(
        "business_id", *own,
        F.array_sort(F.coalesce(normalized_categories("categories"), F.array().cast("array<string>"))).alias("categories"),
        F.col("attributes.RestaurantsTakeOut").alias("takes_out"),
        *[F.col(f"attributes.BusinessParking.{kind}").alias(f"parking_{kind}") for kind in PARKING],
    )
    reviews = current_reviews(deliveries, "business_id", "stars").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews_present"), F.avg("stars").alias("mean_review_stars")
    )
    cities = demographics.groupBy(F.col("state_code").alias("state"), "city").agg(
        F.avg("median_age").alias("median_age"), F.avg("average_household_size").alias("average_household_size"),
        *[F.max(c).cast("int").alias(c) for c in POPULATIONS],
    )
    names = demographics.select(F.col("state_code").alias("code"), F.col("state").alias("state_name")).distinct()
    ranks = names.join(tax_ranks.withColumnRenamed("state", "state_name"), "state_name").groupBy(F.col("code").alias("state")).agg(*[F.max(c).alias(c) for c in RANK_COLUMNS])
    return b.join(reviews, "business_id", "left").join(cities, ["state", "city"], "left").join(ranks, "state", "left").select(
        "business_id", *own, "categories", "takes_out", *[f"parking_{kind}" for kind in PARKING],
        F.coalesce("reviews_present", F.lit(0)).alias("reviews_present"), "mean_review_stars",
        "median_age", "average_household_size", *POPULATIONS, *RANK_COLUMNS,
    )


def publish_analysis_table(spark: SparkSession, table: DataFrame, output_root: str) -> DataFrame:
    """Store the table at ``output_root``; readers see the earlier version until the new one is complete."""
    wh, run_id = begin_run(spark, output_root)
    wh.stage(run_id, ANALYSIS_TABLE, table)
    wh.commit(run_id)
    return Warehouse(spark, output_root).table(ANALYSIS_TABLE)


def tax_edition_outcomes(pages: DataFrame, demographics: DataFrame, records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per edition of the tax ranks and state: its rank, the change since the edition before, and the reviews of its time.

    An edition is in force from the day its page was fetched to the day before the next one's. Of pages fetched on one
    day the last counts. Reviews are summed by state and day before editions come in.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    ranks = rank_rows(pages).where(F.col("state").isNotNull()).groupBy("page_id", "state").agg(F.max("overall_rank").alias("overall_rank")).checkpoint()
    fetched = pages.select("page_id", F.to_date("fetched_at").alias("in_force_from")).join(ranks.select("page_id").distinct(), "page_id")
    # One row for each day with an edition, so a single window holds them all.
    by_day = Window.orderBy("in_force_from")
    editions = fetched.groupBy("in_force_from").agg(F.max("page_id").alias("page_id")).select(
        "page_id", "in_force_from", F.lag("page_id").over(by_day).alias("page_before"), F.lead("in_force_from").over(by_day).alias("replaced_on")
    )

    reviews = current_reviews(deliveries, "business_id", "stars", "date").groupBy("business_id", calendar_date("date").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    located = spread_join(reviews.where("day IS NOT NULL"), unique_businesses(records, "state").withColumnRenamed("state", "state_code"), "business_id", "day", "inner")
    names = demographics.select("state_code", "state").distinct()
    per_day = located.groupBy("state_code", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).join(names, "state_code")
    per_day = per_day.groupBy("state", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).checkpoint()

    last = F.greatest("in_force_from", F.lit(per_day.agg(F.max("day")).first()[0]).cast("date"))
    days = editions.select("page_id", F.explode(F.sequence("in_force_from", F.coalesce(F.date_sub("replaced_on", 1), last))).alias("day"))
    outcomes = per_day.join(days, "day").groupBy("page_id", "state").agg(F.sum("n").alias("reviews"), (F.sum("total") / F.sum("n")).alias("avg_stars"))
    earlier = ranks.select(F.col("page_id").alias("page_before"), "state", F.col("overall_rank").alias("rank_before"))
    return ranks.join(editions, "page_id").join(earlier, ["page_before", "state"], "left").join(outcomes, ["page_id", "state"], "left").select(
        "page_id", "state", "in_force_from", "overall_rank", (F.col("overall_rank") - F.col("rank_before")).alias("rank_change"),
        F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_stars",
    )


def run_business_analysis_table(spark: SparkSession, root: str) -> DataFrame:
    names = (tables.BUSINESS_RECORDS, tables.REVIEW_RECORDS, tables.CITY_DEMOGRAPHICS, tables.TAX_RANKS)
    return publish_analysis_table(spark, business_analysis_table(*[tables.read_table(spark, root, n) for n in names]), fresh_dir(spark, "analysis"))


def run_tax_edition_outcomes(spark: SparkSession, root: str) -> DataFrame:
    names = (tables.TAX_PAGES, tables.CITY_DEMOGRAPHICS, tables.BUSINESS_RECORDS, tables.REVIEW_RECORDS)
    return tax_edition_outcomes(*[tables.read_table(spark, root, n) for n in names])


# Reference SQL (DuckDB dialect, source tables as views).
BUSINESS_ANALYSIS_TABLE_SQL = """
WITH b AS (SELECT DISTINCT ON (business_id) * FROM business_records),
k AS (
  SELECT business_id, list_sort(list_distinct(list(lower(regexp_replace(c, '^\\s+|\\s+$', '', 'g'))))) AS categories
  FROM b, unnest(categories) AS u(c) WHERE regexp_replace(c, '^\\s+|\\s+$', '', 'g') <> '' GROUP BY business_id
), cur AS (
  SELECT * FROM review_records QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY landed_at DESC) = 1
), r AS (SELECT business_id, COUNT(*) AS n, AVG(stars) AS mean FROM cur GROUP BY business_id
), d AS (
  SELECT state_code, city, AVG(median_age) AS median_age, AVG(average_household_size) AS household,
         MAX(male_population) AS male, MAX(female_population) AS female, MAX(total_population) AS total,
         MAX(number_of_veterans) AS veterans, MAX(foreign_born) AS born
  FROM city_demographics GROUP BY ALL
), t AS (
  SELECT state_code, MAX(overall_rank) AS o, MAX(corporate_tax_rank) AS c, MAX(individual_income_tax_rank) AS i,
         MAX(sales_tax_rank) AS s, MAX(property_tax_rank) AS p, MAX(unemployment_insurance_tax_rank) AS u
  FROM city_demographics JOIN tax_ranks USING (state) GROUP BY state_code
)
SELECT b.business_id, b.name, b.city, b.state, b.latitude, b.longitude, b.stars, b.review_count, b.is_open,
       COALESCE(k.categories, []) AS categories, attributes.RestaurantsTakeOut AS takes_out,
       attributes.BusinessParking.garage AS parking_garage, attributes.BusinessParking.street AS parking_street,
       attributes.BusinessParking.validated AS parking_validated, attributes.BusinessParking.lot AS parking_lot,
       attributes.BusinessParking.valet AS parking_valet, COALESCE(r.n, 0) AS reviews_present, r.mean AS mean_review_stars,
       d.median_age, d.household AS average_household_size, CAST(d.male AS INTEGER) AS male_population,
       CAST(d.female AS INTEGER) AS female_population, CAST(d.total AS INTEGER) AS total_population,
       CAST(d.veterans AS INTEGER) AS number_of_veterans, CAST(d.born AS INTEGER) AS foreign_born,
       t.o AS overall_rank, t.c AS corporate_tax_rank, t.i AS individual_income_tax_rank, t.s AS sales_tax_rank,
       t.p AS property_tax_rank, t.u AS unemployment_insurance_tax_rank
FROM b LEFT JOIN k USING (business_id) LEFT JOIN r USING (business_id)
LEFT JOIN d ON d.state_code = b.state AND d.city = b.city LEFT JOIN t ON t.state_code = b.state
"""
