"""Analyses of businesses: categories, opening hours, places and tax climate.

All of them count each business once: the business records may repeat a
business as exact copies, so they start from one row per ``business_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.functions.hours import is_open_at, open_close_minutes, span_minutes
from civitas.functions.numbers import safe_ratio
from civitas.functions.text import collapse_ws, normalized_categories, trim_ws
from civitas.operators.dedup import distinct_by_key
from civitas.operators.topk import top_k_per_group
from civitas.schemas import WEEKDAYS
from civitas.sources import tables


def unique_businesses(records: DataFrame, *columns: str) -> DataFrame:
    """One row per business_id with the requested columns."""
    cols = ["business_id", *[c for c in columns if c != "business_id"]]
    return distinct_by_key(records.select(*cols), "business_id")


def _open_share() -> F.Column:
    return safe_ratio(F.count_if(F.col("is_open") == 1), F.count("is_open"))


def business_categories(records: DataFrame, *columns: str) -> DataFrame:
    """One row per (business, normalised category) with the requested business columns."""
    b = unique_businesses(records, "categories", *columns)
    return b.select(*["business_id", *columns], F.explode(normalized_categories("categories")).alias("category"))


def category_stats(records: DataFrame) -> DataFrame:
    """Per category: businesses, open businesses, mean rating and mean stated review count."""
    cats = business_categories(records, "is_open", "stars", "review_count")
    return cats.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("is_open") == 1).alias("open_businesses"),
        F.avg("stars").alias("avg_stars"),
        F.avg("review_count").alias("avg_review_count"),
    )


def top_categories_by_state(records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most common categories per raw state, ties by category name."""
    cats = business_categories(records, "state").where(F.col("state").isNotNull())
    counts = cats.groupBy("state", "category").agg(F.count(F.lit(1)).alias("businesses"))
    ranked = top_k_per_group(
        counts, ["state"], [F.desc("businesses"), F.asc("category")], k, spread_by="category"
    )
    return ranked.select("state", F.col("rank").cast("int").alias("rank"), "category", "businesses")


def _day_spans(hours: F.Column) -> list[F.Column]:
    return [open_close_minutes(hours.getField(day)) for day in WEEKDAYS]


def weekly_open_hours(records: DataFrame) -> DataFrame:
    """Per business: days with parseable hours and the summed length of their spans, in hours."""
    b = unique_businesses(records, "hours")
    spans = F.array(*[span_minutes(s) for s in _day_spans(F.col("hours"))])
    open_days = F.filter(spans, lambda m: m.isNotNull())
    return b.select(
        "business_id",
        F.size(open_days).cast("int").alias("days_open"),
        F.when(
            F.col("hours").isNotNull(),
            F.aggregate(open_days, F.lit(0.0), lambda acc, m: acc + m.cast("double")) / F.lit(60.0),
        ).alias("weekly_hours"),
    )


def businesses_open_at(records: DataFrame, day: str = "Saturday", time: str = "22:30") -> DataFrame:
    """Businesses whose listed hours for ``day`` hold the time of day ``time`` ('H:MM')."""
    if day not in WEEKDAYS:
        raise ValueError(f"day must be one of {WEEKDAYS}")
    hh, mm = (int(p) for p in time.split(":"))
    b = unique_businesses(records, "name", "city", "state", "hours")
    span = open_close_minutes(F.col("hours").getField(day))
    return b.where(is_open_at(span, hh * 60 + mm)).select("business_id", "name", "city", "state")


def tax_climate_outcomes(records: DataFrame, demographics: DataFrame, tax_ranks: DataFrame) -> DataFrame:
    """Per category and tax tier of the business's state: businesses, open share, mean rating.

    Tiers: 'best' for overall rank <= 10, 'worst' for ranks above the largest
    rank minus 10, 'middle' otherwise. A state code maps to state names through
    demographics; names without tax ranks are left out.
    """
    ranks = tax_ranks.groupBy("state").agg(F.max("overall_rank").alias("overall_rank"))
    worst_from = tax_ranks.agg(F.max("overall_rank")).first()[0]
    worst_from = (worst_from if worst_from is not None else 0) - 10
    tier = (
        F.when(F.col("overall_rank") <= 10, "best")
        .when(F.col("overall_rank") > worst_from, "worst")
        .otherwise("middle")
    )
    code_tiers = (
        demographics.select("state_code", "state").distinct()
        .join(ranks, "state")
        .select("state_code", tier.alias("tier"))
        .distinct()
    )
    b = unique_businesses(records, "state", "categories", "is_open", "stars")
    tiered = b.join(code_tiers, b["state"] == code_tiers["state_code"]).select(
        "business_id", "tier", "is_open", "stars", "categories"
    )
    cats = tiered.select(
        "business_id", "tier", "is_open", "stars", F.explode(normalized_categories("categories")).alias("category")
    )
    return cats.groupBy("category", "tier").agg(
        F.count(F.lit(1)).alias("businesses"),
        _open_share().alias("open_share"),
        F.avg("stars").alias("avg_stars"),
    )


def city_populations(demographics: DataFrame) -> DataFrame:
    """One row per demographics (state_code, city): its state name (largest) and population (largest)."""
    return demographics.groupBy("state_code", "city").agg(
        F.max("state").alias("state"), F.max("total_population").alias("population")
    )


def city_business_density(records: DataFrame, demographics: DataFrame) -> DataFrame:
    """Businesses per 10,000 residents for every demographics city, cities without businesses included."""
    counts = (
        unique_businesses(records, "state", "city")
        .groupBy(F.col("state").alias("state_code"), "city")
        .agg(F.count(F.lit(1)).alias("businesses"))
    )
    cities = city_populations(demographics)
    out = cities.join(counts, ["state_code", "city"], "left")
    businesses = F.coalesce(F.col("businesses"), F.lit(0)).cast("long")
    return out.select(
        "state_code", "city", "state",
        F.col("population").cast("int").alias("population"),
        businesses.alias("businesses"),
        safe_ratio(businesses * F.lit(10000), F.col("population")).alias("businesses_per_10k"),
    )


def city_name_variants(records: DataFrame) -> DataFrame:
    """City names within one state that differ only in letter case or white space."""
    b = unique_businesses(records, "state", "city").where(F.col("state").isNotNull() & F.col("city").isNotNull())
    keyed = b.select(
        F.upper(trim_ws("state")).alias("norm_state"),
        F.lower(collapse_ws("city")).alias("norm_city"),
        "city",
    )
    # Distinct raw spellings are few per normalised name, so the set stays small.
    grouped = keyed.groupBy("norm_state", "norm_city").agg(
        F.array_sort(F.collect_set("city")).alias("variants"),
        F.count(F.lit(1)).alias("businesses"),
    )
    return grouped.where(F.size("variants") >= 2)


def _fold(c) -> F.Column:
    return F.lower(trim_ws(c))


def unmatched_business_locations(records: DataFrame, demographics: DataFrame) -> DataFrame:
    """Business (state, city) pairs with no exact demographics match, why, and whether
    trimming and case folding would have matched them."""
    groups = unique_businesses(records, "state", "city").groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("businesses")
    )
    keys = demographics.select(F.col("state_code"), F.col("city").alias("d_city")).distinct()
    unmatched = groups.join(
        keys, (groups["state"] == keys["state_code"]) & (groups["city"] == keys["d_city"]), "left_anti"
    )
    codes = demographics.select(F.col("state_code").alias("known_code")).distinct()
    folded = demographics.select(
        _fold("state_code").alias("f_state"), _fold("city").alias("f_city"), F.lit(True).alias("fixable")
    ).distinct()
    out = (
        unmatched.join(codes, unmatched["state"] == codes["known_code"], "left")
        .join(
            folded,
            (_fold(unmatched["state"]) == folded["f_state"]) & (_fold(unmatched["city"]) == folded["f_city"]),
            "left",
        )
    )
    reason = (
        F.when(F.col("state").isNull() | F.col("city").isNull(), "null_key")
        .when(F.col("known_code").isNull(), "unknown_state")
        .otherwise("unknown_city")
    )
    return out.select(
        "state", "city", reason.alias("reason"), "businesses",
        F.coalesce(F.col("fixable"), F.lit(False)).alias("fixable"),
    )


# Population bands: (label, lower bound inclusive), in increasing order.
POPULATION_BANDS = (("under_100k", 0), ("100k_250k", 100_000), ("250k_1m", 250_000), ("1m_plus", 1_000_000))


def population_band(population: F.Column) -> F.Column:
    band = F.lit(POPULATION_BANDS[0][0])
    for label, lower in POPULATION_BANDS[1:]:
        band = F.when(population >= lower, label).otherwise(band)
    return band


def ratings_by_city_size(records: DataFrame, demographics: DataFrame) -> DataFrame:
    """Mean rating, open share and mean stated review count by population band of the business's city."""
    b = unique_businesses(records, "state", "city", "stars", "is_open", "review_count")
    cities = city_populations(demographics).where(F.col("population").isNotNull())
    joined = b.join(cities, (b["state"] == cities["state_code"]) & (b["city"] == cities["city"]))
    return joined.groupBy(population_band(F.col("population")).alias("band")).agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("stars").alias("avg_stars"),
        _open_share().alias("open_share"),
        F.avg("review_count").alias("avg_review_count"),
    )


def hours_by_category(records: DataFrame, day: str = "Saturday", time: str = "22:30") -> DataFrame:
    """Per category: businesses, those listing hours, their mean weekly opening hours, and the
    share of them open at ``day`` ``time`` (late on a weekend by default)."""
    hh, mm = (int(p) for p in time.split(":"))
    cats = business_categories(records, "hours")
    spans = [span_minutes(s) for s in _day_spans(F.col("hours"))]
    weekly = F.aggregate(F.array(*spans), F.lit(0.0), lambda acc, m: acc + F.coalesce(m.cast("double"), F.lit(0.0))) / F.lit(60.0)
    late = is_open_at(open_close_minutes(F.col("hours").getField(day)), hh * 60 + mm)
    listed = F.col("hours").isNotNull()
    return cats.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(listed).alias("with_hours"),
        F.avg(F.when(listed, weekly)).alias("avg_weekly_hours"),
        safe_ratio(F.count_if(listed & late), F.count_if(listed)).alias("late_share"),
    )


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(spark, root, name)


def run_category_stats(spark: SparkSession, root: str) -> DataFrame:
    return category_stats(_read(spark, root, tables.BUSINESS_RECORDS))


def run_top_categories_by_state(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return top_categories_by_state(_read(spark, root, tables.BUSINESS_RECORDS), k)


def run_weekly_open_hours(spark: SparkSession, root: str) -> DataFrame:
    return weekly_open_hours(_read(spark, root, tables.BUSINESS_RECORDS))


def run_businesses_open_at(spark: SparkSession, root: str, day: str = "Saturday", time: str = "22:30") -> DataFrame:
    return businesses_open_at(_read(spark, root, tables.BUSINESS_RECORDS), day, time)


def run_hours_by_category(spark: SparkSession, root: str) -> DataFrame:
    return hours_by_category(_read(spark, root, tables.BUSINESS_RECORDS))


def run_tax_climate_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return tax_climate_outcomes(
        _read(spark, root, tables.BUSINESS_RECORDS),
        _read(spark, root, tables.CITY_DEMOGRAPHICS),
        _read(spark, root, tables.TAX_RANKS),
    )


def run_city_business_density(spark: SparkSession, root: str) -> DataFrame:
    return city_business_density(_read(spark, root, tables.BUSINESS_RECORDS), _read(spark, root, tables.CITY_DEMOGRAPHICS))


def run_city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return city_name_variants(_read(spark, root, tables.BUSINESS_RECORDS))


def run_unmatched_business_locations(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_business_locations(
        _read(spark, root, tables.BUSINESS_RECORDS), _read(spark, root, tables.CITY_DEMOGRAPHICS)
    )


def run_ratings_by_city_size(spark: SparkSession, root: str) -> DataFrame:
    return ratings_by_city_size(_read(spark, root, tables.BUSINESS_RECORDS), _read(spark, root, tables.CITY_DEMOGRAPHICS))


# Reference SQL (DuckDB dialect, source tables as views).
_UNIQUE_BUSINESSES = "SELECT DISTINCT ON (business_id) * FROM business_records"
_CATEGORIES = f"""
SELECT DISTINCT b.business_id, lower(regexp_replace(c, '^\\s+|\\s+$', '', 'g')) AS category
FROM ({_UNIQUE_BUSINESSES}) b, unnest(b.categories) AS u(c)
WHERE c IS NOT NULL AND regexp_replace(c, '^\\s+|\\s+$', '', 'g') <> ''
"""

CATEGORY_STATS_SQL = f"""
WITH b AS ({_UNIQUE_BUSINESSES}), c AS ({_CATEGORIES})
SELECT c.category, CAST(COUNT(*) AS BIGINT) AS businesses,
       CAST(COUNT(*) FILTER (WHERE b.is_open = 1) AS BIGINT) AS open_businesses,
       AVG(b.stars) AS avg_stars, AVG(b.review_count) AS avg_review_count
FROM c JOIN b USING (business_id) GROUP BY c.category
"""

TOP_CATEGORIES_BY_STATE_SQL = f"""
WITH b AS ({_UNIQUE_BUSINESSES}), c AS ({_CATEGORIES}),
n AS (SELECT b.state, c.category, CAST(COUNT(*) AS BIGINT) AS businesses
      FROM c JOIN b USING (business_id) WHERE b.state IS NOT NULL GROUP BY ALL)
SELECT state, CAST(rank AS INTEGER) AS rank, category, businesses FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY state ORDER BY businesses DESC, category) AS rank FROM n
) WHERE rank <= 3
"""

# Minutes after midnight of the open and close times of an 'H:MM-H:MM' text; NULL if unparseable.
_SPAN = """
(CASE WHEN regexp_full_match({h}, '(\\d{{1,2}}):(\\d{{2}})-(\\d{{1,2}}):(\\d{{2}})')
      AND CAST(regexp_extract({h}, '^(\\d+):(\\d+)-(\\d+):(\\d+)$', 1) AS INT) < 24
      AND CAST(regexp_extract({h}, '^(\\d+):(\\d+)-(\\d+):(\\d+)$', 3) AS INT) < 24
      AND CAST(regexp_extract({h}, '^(\\d+):(\\d+)-(\\d+):(\\d+)$', 2) AS INT) < 60
      AND CAST(regexp_extract({h}, '^(\\d+):(\\d+)-(\\d+):(\\d+)$', 4) AS INT) < 60
 THEN {{'o': CAST(regexp_extract({h}, '^(\\d+):(\\d+)-(\\d+):(\\d+)$', 1) AS INT) * 60
              + CAST(regexp_extract({h}, '^(\\d+):(\\d+)-(\\d+):(\\d+)$', 2) AS INT),
        'c': CAST(regexp_extract({h}, '^(\\d+):(\\d+)-(\\d+):(\\d+)$', 3) AS INT) * 60
              + CAST(regexp_extract({h}, '^(\\d+):(\\d+)-(\\d+):(\\d+)$', 4) AS INT)}} END)
"""

WEEKLY_OPEN_HOURS_SQL = f"""
WITH b AS ({_UNIQUE_BUSINESSES}),
d AS (
  SELECT business_id, hours IS NULL AS no_hours, {_SPAN.format(h="h")} AS s
  FROM b, unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday, hours.Friday,
                  hours.Saturday, hours.Sunday]) AS u(h)
)
SELECT business_id, CAST(COUNT(s) AS INTEGER) AS days_open,
       CASE WHEN bool_and(no_hours) THEN NULL
            ELSE COALESCE(SUM(CASE WHEN s.c > s.o THEN s.c - s.o ELSE s.c - s.o + 1440 END), 0) / 60.0 END
       AS weekly_hours
FROM d GROUP BY business_id
"""

BUSINESSES_OPEN_AT_SQL = f"""
WITH b AS ({_UNIQUE_BUSINESSES}),
d AS (SELECT business_id, name, city, state, {_SPAN.format(h="hours.Saturday")} AS s FROM b)
SELECT business_id, name, city, state FROM d
WHERE s IS NOT NULL AND CASE WHEN s.c > s.o THEN s.o <= 1350 AND 1350 < s.c
                             WHEN s.c < s.o THEN 1350 >= s.o OR 1350 < s.c
                             ELSE TRUE END
"""

TAX_CLIMATE_OUTCOMES_SQL = f"""
WITH b AS ({_UNIQUE_BUSINESSES}), c AS ({_CATEGORIES}),
r AS (SELECT state, MAX(overall_rank) AS overall_rank FROM tax_ranks GROUP BY state),
m AS (SELECT MAX(overall_rank) AS top FROM tax_ranks),
ct AS (
  SELECT DISTINCT d.state_code,
         CASE WHEN r.overall_rank <= 10 THEN 'best' WHEN r.overall_rank > m.top - 10 THEN 'worst' ELSE 'middle' END AS tier
  FROM (SELECT DISTINCT state_code, state FROM city_demographics) d JOIN r ON r.state = d.state, m
),
bt AS (SELECT DISTINCT b.business_id, ct.tier, b.is_open, b.stars FROM b JOIN ct ON b.state = ct.state_code)
SELECT c.category, bt.tier, CAST(COUNT(*) AS BIGINT) AS businesses,
       CAST(COUNT(*) FILTER (WHERE bt.is_open = 1) AS DOUBLE) / NULLIF(COUNT(bt.is_open), 0) AS open_share,
       AVG(bt.stars) AS avg_stars
FROM bt JOIN c USING (business_id) GROUP BY c.category, bt.tier
"""

CITY_BUSINESS_DENSITY_SQL = f"""
WITH b AS ({_UNIQUE_BUSINESSES}),
n AS (SELECT state, city, COUNT(*) AS businesses FROM b GROUP BY ALL),
c AS (SELECT state_code, city, MAX(state) AS state, MAX(total_population) AS population FROM city_demographics GROUP BY ALL)
SELECT c.state_code, c.city, c.state, CAST(c.population AS INTEGER) AS population,
       CAST(COALESCE(n.businesses, 0) AS BIGINT) AS businesses,
       COALESCE(n.businesses, 0) * 10000.0 / NULLIF(c.population, 0) AS businesses_per_10k
FROM c LEFT JOIN n ON n.state = c.state_code AND n.city = c.city
"""

CITY_NAME_VARIANTS_SQL = f"""
WITH b AS ({_UNIQUE_BUSINESSES})
SELECT upper(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) AS norm_state,
       lower(regexp_replace(regexp_replace(city, '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g')) AS norm_city,
       list_sort(list_distinct(list(city))) AS variants, CAST(COUNT(*) AS BIGINT) AS businesses
FROM b WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2
HAVING COUNT(DISTINCT city) >= 2
"""

UNMATCHED_BUSINESS_LOCATIONS_SQL = f"""
WITH b AS ({_UNIQUE_BUSINESSES}),
g AS (SELECT state, city, COUNT(*) AS businesses FROM b GROUP BY ALL)
SELECT g.state, g.city,
       CASE WHEN g.state IS NULL OR g.city IS NULL THEN 'null_key'
            WHEN NOT EXISTS (SELECT 1 FROM city_demographics d WHERE d.state_code = g.state) THEN 'unknown_state'
            ELSE 'unknown_city' END AS reason,
       CAST(g.businesses AS BIGINT) AS businesses,
       COALESCE(EXISTS (SELECT 1 FROM city_demographics d
               WHERE lower(trim(d.state_code)) = lower(trim(g.state)) AND lower(trim(d.city)) = lower(trim(g.city))), FALSE)
       AS fixable
FROM g
WHERE NOT EXISTS (SELECT 1 FROM city_demographics d WHERE d.state_code = g.state AND d.city = g.city)
"""

RATINGS_BY_CITY_SIZE_SQL = f"""
WITH b AS ({_UNIQUE_BUSINESSES}),
c AS (SELECT state_code, city, MAX(total_population) AS population FROM city_demographics GROUP BY ALL),
j AS (SELECT b.*, c.population FROM b JOIN c ON b.state = c.state_code AND b.city = c.city WHERE c.population IS NOT NULL)
SELECT CASE WHEN population >= 1000000 THEN '1m_plus' WHEN population >= 250000 THEN '250k_1m'
            WHEN population >= 100000 THEN '100k_250k' ELSE 'under_100k' END AS band,
       CAST(COUNT(*) AS BIGINT) AS businesses, AVG(stars) AS avg_stars,
       CAST(COUNT(*) FILTER (WHERE is_open = 1) AS DOUBLE) / NULLIF(COUNT(is_open), 0) AS open_share,
       AVG(review_count) AS avg_review_count
FROM j GROUP BY 1
"""

HOURS_BY_CATEGORY_SQL = f"""
WITH b AS ({_UNIQUE_BUSINESSES}), c AS ({_CATEGORIES}),
d AS (
  SELECT business_id, hours IS NOT NULL AS listed, {_SPAN.format(h="hours.Saturday")} AS sat,
         [{", ".join(_SPAN.format(h=f"hours.{d}") for d in WEEKDAYS)}] AS spans
  FROM b
),
w AS (
  SELECT business_id, listed,
         COALESCE(list_sum([CASE WHEN s IS NULL THEN 0 WHEN s.c > s.o THEN s.c - s.o ELSE s.c - s.o + 1440 END
                            FOR s IN spans]), 0) / 60.0 AS weekly,
         COALESCE(CASE WHEN sat IS NULL THEN FALSE
                       WHEN sat.c > sat.o THEN sat.o <= 1350 AND 1350 < sat.c
                       WHEN sat.c < sat.o THEN 1350 >= sat.o OR 1350 < sat.c
                       ELSE TRUE END, FALSE) AS late
  FROM d
)
SELECT c.category, CAST(COUNT(*) AS BIGINT) AS businesses, CAST(COUNT(*) FILTER (WHERE listed) AS BIGINT) AS with_hours,
       AVG(CASE WHEN listed THEN weekly END) AS avg_weekly_hours,
       CAST(COUNT(*) FILTER (WHERE listed AND late) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE listed), 0) AS late_share
FROM c JOIN w USING (business_id) GROUP BY c.category
"""
