"""Exploratory analyses over whole tables: grouped statistics, rankings and previews.

Grouped statistics follow the conventions of a pandas ``groupby``: rows with a
NULL key are dropped, results are ordered by key, means skip NULLs and are
rounded to two decimals with ties to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.functions.dates import parse_date_text
from civitas.functions.numbers import round_half_even, safe_ratio
from civitas.operators.reshape import flatten_structs
from civitas.operators.topk import top_k
from civitas.schemas import USERS
from civitas.sources import tables
from civitas.sources.loaders import shape_businesses, shape_demographics, shape_users


def demographics_by_state(demographics: DataFrame) -> DataFrame:
    """Per state: city-and-race rows, rounded mean household size and median age, largest
    foreign-born and veteran figures."""
    return (
        demographics.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count("city").alias("city_count"),
            round_half_even(F.avg("average_household_size")).alias("average_household_size"),
            round_half_even(F.avg("median_age")).alias("median_age"),
            F.max("foreign_born").alias("foreign_born"),
            F.max("number_of_veterans").alias("number_of_veterans"),
        )
        .orderBy("state")
    )


def demographics_by_race(demographics: DataFrame) -> DataFrame:
    """Per race: people over all cities and unweighted rounded means of household size and median age."""
    return (
        demographics.where(F.col("race").isNotNull())
        .groupBy("race")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"),
            round_half_even(F.avg("average_household_size")).alias("average_household_size"),
            round_half_even(F.avg("median_age")).alias("median_age"),
        )
        .orderBy("race")
    )


def city_state_distinct(demographics: DataFrame) -> DataFrame:
    """Number of distinct 'city, state' texts; NULL when either part is NULL, and not counted."""
    city_state = F.concat(F.col("city"), F.lit(", "), F.col("state"))
    return demographics.agg(F.count_distinct(city_state).alias("unique_city_count"))


def race_share_by_city(demographics: DataFrame) -> DataFrame:
    """Each race's share of its city's population, over distinct demographics rows."""
    rows = demographics.distinct()
    population = rows.groupBy("state_code", "city").agg(F.max("total_population").alias("population"))
    people = (
        rows.where(F.col("state_code").isNotNull() & F.col("city").isNotNull() & F.col("race").isNotNull())
        .groupBy("state_code", "city", "race")
        .agg(F.max("count").alias("people"))
    )
    out = people.join(population, ["state_code", "city"], "left")
    return out.select(
        "state_code", "city", "race",
        F.col("people").cast("int").alias("people"),
        F.col("population").cast("int").alias("population"),
        safe_ratio(F.col("people"), F.col("population")).alias("share"),
    )


def stars_histogram(businesses: DataFrame) -> DataFrame:
    """Number of business rows at each non-null star rating, by rating."""
    return (
        businesses.where(F.col("stars").isNotNull())
        .groupBy("stars")
        .agg(F.count(F.lit(1)).alias("stars_count"))
        .orderBy("stars")
    )


def avg_reviews_by_state(businesses: DataFrame) -> DataFrame:
    """Mean stated review count per raw state code, rounded to 2 decimals."""
    return (
        businesses.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(round_half_even(F.avg("review_count")).alias("avg_review_count"))
        .orderBy("state")
    )


def review_stats_by_year(reviews: DataFrame) -> DataFrame:
    """Per calendar year of the review date: rounded means of stars and of the three vote counts."""
    dated = reviews.withColumn("year", F.year(parse_date_text("date"))).where(F.col("year").isNotNull())
    return (
        dated.groupBy("year")
        .agg(*[round_half_even(F.avg(c)).alias(c) for c in ("stars", "useful", "funny", "cool")])
        .orderBy("year")
    )


def top_users(users: DataFrame, by: str, k: int = 5) -> DataFrame:
    """The first ``k`` user rows by ``by`` descending (NULLs last), ties by user_id, with rank."""
    return top_k(users, [F.desc_nulls_last(by), F.asc_nulls_last("user_id")], k)


def preview_head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, in key order: a repeatable preview."""
    return df.orderBy(F.asc_nulls_last(key)).limit(n)


def run_flatten_business_records(spark: SparkSession, root: str) -> DataFrame:
    """Business records with every nested object flattened into dot-named columns."""
    return flatten_structs(tables.read_table(spark, root, tables.BUSINESS_RECORDS))


def _businesses(spark: SparkSession, root: str) -> DataFrame:
    return shape_businesses(tables.read_table(spark, root, tables.BUSINESS_RECORDS))


def _demographics(spark: SparkSession, root: str) -> DataFrame:
    return shape_demographics(tables.read_table(spark, root, tables.CITY_DEMOGRAPHICS))


def _users(spark: SparkSession, root: str) -> DataFrame:
    return shape_users(tables.read_table(spark, root, tables.REVIEWER_RECORDS))


def run_demographics_by_state(spark: SparkSession, root: str) -> DataFrame:
    return demographics_by_state(_demographics(spark, root))


def run_demographics_by_race(spark: SparkSession, root: str) -> DataFrame:
    return demographics_by_race(_demographics(spark, root))


def run_city_state_distinct(spark: SparkSession, root: str) -> DataFrame:
    return city_state_distinct(_demographics(spark, root))


def run_race_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    return race_share_by_city(tables.read_table(spark, root, tables.CITY_DEMOGRAPHICS))


def run_stars_histogram(spark: SparkSession, root: str) -> DataFrame:
    return stars_histogram(_businesses(spark, root))


def run_avg_reviews_by_state(spark: SparkSession, root: str) -> DataFrame:
    return avg_reviews_by_state(_businesses(spark, root))


def run_review_stats_by_year(spark: SparkSession, root: str) -> DataFrame:
    return review_stats_by_year(tables.read_table(spark, root, tables.REVIEW_RECORDS))


def run_top_reviewers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return top_users(_users(spark, root), "review_count", k)


def run_top_useful(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return top_users(_users(spark, root), "useful", k)


def run_top_funny(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return top_users(_users(spark, root), "funny", k)


def run_preview_head(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return preview_head(_businesses(spark, root), "business_id", n)


# Reference SQL (DuckDB dialect, source tables as views).
_ROUND2 = "round_even(AVG({c}) * 100, 0) / 100"

DEMOGRAPHICS_BY_STATE_SQL = f"""
SELECT state, CAST(COUNT(city) AS BIGINT) AS city_count,
       {_ROUND2.format(c="average_household_size")} AS average_household_size,
       {_ROUND2.format(c="median_age")} AS median_age,
       MAX(foreign_born) AS foreign_born, MAX(number_of_veterans) AS number_of_veterans
FROM city_demographics WHERE state IS NOT NULL GROUP BY state ORDER BY state
"""

DEMOGRAPHICS_BY_RACE_SQL = f"""
SELECT race, CAST(COALESCE(SUM("count"), 0) AS BIGINT) AS "count",
       {_ROUND2.format(c="average_household_size")} AS average_household_size,
       {_ROUND2.format(c="median_age")} AS median_age
FROM city_demographics WHERE race IS NOT NULL GROUP BY race ORDER BY race
"""

CITY_STATE_DISTINCT_SQL = """
SELECT CAST(COUNT(DISTINCT city || ', ' || state) AS BIGINT) AS unique_city_count FROM city_demographics
"""

RACE_SHARE_BY_CITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM city_demographics),
pop AS (SELECT state_code, city, MAX(total_population) AS population FROM d GROUP BY ALL)
SELECT d.state_code, d.city, d.race, CAST(MAX(d."count") AS INTEGER) AS people,
       CAST(ANY_VALUE(p.population) AS INTEGER) AS population,
       CAST(MAX(d."count") AS DOUBLE) / NULLIF(ANY_VALUE(p.population), 0) AS share
FROM d LEFT JOIN pop p ON p.state_code = d.state_code AND p.city = d.city
WHERE d.state_code IS NOT NULL AND d.city IS NOT NULL AND d.race IS NOT NULL
GROUP BY d.state_code, d.city, d.race
"""

STARS_HISTOGRAM_SQL = """
SELECT stars, CAST(COUNT(*) AS BIGINT) AS stars_count FROM business_records
WHERE stars IS NOT NULL GROUP BY stars ORDER BY stars
"""

AVG_REVIEWS_BY_STATE_SQL = f"""
SELECT state, {_ROUND2.format(c="review_count")} AS avg_review_count FROM business_records
WHERE state IS NOT NULL GROUP BY state ORDER BY state
"""

# A date text as a timestamp: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd', else NULL.
DATE_TEXT_SQL = "COALESCE(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d'))"

REVIEW_STATS_BY_YEAR_SQL = f"""
SELECT CAST(year({DATE_TEXT_SQL.format(c="date")}) AS INTEGER) AS year,
       {_ROUND2.format(c="stars")} AS stars, {_ROUND2.format(c="useful")} AS useful,
       {_ROUND2.format(c="funny")} AS funny, {_ROUND2.format(c="cool")} AS cool
FROM review_records WHERE {DATE_TEXT_SQL.format(c="date")} IS NOT NULL GROUP BY 1 ORDER BY 1
"""

_USER_COLUMNS = ", ".join(USERS.columns)


def _top_users_sql(by: str, k: int = 5) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {by} DESC NULLS LAST, user_id ASC NULLS LAST) AS INTEGER) AS rank, {_USER_COLUMNS}
FROM reviewer_records ORDER BY rank LIMIT {k}
"""


TOP_REVIEWERS_SQL = _top_users_sql("review_count")
TOP_USEFUL_SQL = _top_users_sql("useful")
TOP_FUNNY_SQL = _top_users_sql("funny")

PREVIEW_HEAD_SQL = """
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open,
       hours.Monday AS hours_monday, hours.Tuesday AS hours_tuesday, hours.Wednesday AS hours_wednesday,
       hours.Thursday AS hours_thursday, hours.Friday AS hours_friday, hours.Saturday AS hours_saturday,
       hours.Sunday AS hours_sunday
FROM business_records ORDER BY business_id LIMIT 5
"""
