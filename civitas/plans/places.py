"""Where businesses lie: competitors close by, and the demographics of the nearest listed city."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civitas.functions.text import normalized_categories, trim_ws
from civitas.plans.businesses import unique_businesses
from civitas.sources import tables

EARTH_RADIUS_KM = 6371.0


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """The great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    inner = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(inner, F.lit(1.0))))


def cell(radius_km: float) -> list[Column]:
    """The cube that a place lies in when the globe is cut into cubes as wide as ``radius_km``.

    Places within the radius lie in the same cube or in neighbouring ones, at the poles and the date line, too.
    """
    width = max(2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2), 1e-9) * (1 + 1e-9)
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(axis / width) for axis in axes]


def nearby_competitors(records: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Per business with coordinates: the other open businesses within ``radius_km`` that share a category.

    Returns their number, the distance to the nearest, and their mean stars. Businesses meet only where they share
    a category and a cell of the map.
    """
    b = unique_businesses(records, "latitude", "longitude", "is_open", "stars", "categories")
    b = b.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn("categories", normalized_categories("categories"))
    spot = lambda axes: F.struct(*[axis.alias(name) for axis, name in zip(axes, "xyz")], "category").alias("spot")
    own = b.select("*", F.explode("categories").alias("category")).select("business_id", "latitude", "longitude", "categories", "category", spot(cell(radius_km)))

    steps = F.sequence(F.lit(-1), F.lit(1))
    others = b.where("is_open = 1").select("*", F.explode("categories").alias("category")).withColumns(dict(zip("xyz", cell(radius_km))))
    for axis in "xyz":
        others = others.withColumn(f"d{axis}", F.explode(steps))
    others = others.select(
        spot([F.col(axis) + F.col(f"d{axis}") for axis in "xyz"]),
        F.struct("business_id", "latitude", "longitude", "stars", "categories").alias("other"),
    )
    distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("other.latitude"), F.col("other.longitude"))
    # Each business stands in 27 cells for each category, far more than Spark expects when it judges whether to broadcast.
    pairs = own.join(others.hint("merge"), "spot").where(F.col("business_id") != F.col("other.business_id"))
    # Businesses that share several categories count where the first of these meets.
    once = pairs.where(F.array_min(F.array_intersect("categories", "other.categories")) == F.col("category"))
    found = once.withColumn("km", distance).where(F.col("km") <= radius_km).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("competitors"), F.min("km").alias("nearest_km"), F.avg("other.stars").alias("avg_competitor_stars")
    )
    return b.select("business_id").join(found, "business_id", "left").withColumn("competitors", F.coalesce("competitors", F.lit(0).cast("long")))


def business_demographics_match(records: DataFrame, demographics: DataFrame) -> DataFrame:
    """Per business: the listed city of its name, or else the nearest one in its state, with its population.

    Letter case and outer white space don't matter. A listed city lies at the mean place of the businesses that
    name it; a business without such a city takes the nearest of its state (``match`` is 'nearest', with
    ``distance_km``) if it has coordinates, or none.
    """
    plain = lambda name: F.lower(trim_ws(name))
    cities = demographics.groupBy(plain("state_code").alias("s"), plain("city").alias("c")).agg(
        F.min("state_code").alias("state_code"), F.min("city").alias("city"), F.max("total_population").alias("total_population")
    )
    b = unique_businesses(records, "state", "city", "latitude", "longitude")
    b = b.select("business_id", plain("state").alias("s"), plain("city").alias("c"), "latitude", "longitude")
    named = b.join(cities, ["s", "c"], "left")
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    centres = named.where(F.col("city").isNotNull() & placed).groupBy("s", "c").agg(F.avg("latitude").alias("at"), F.avg("longitude").alias("on"))
    # A state has as many centres as listed cities, so they fit one row, and each business looks through its state's.
    by_state = centres.join(cities, ["s", "c"]).groupBy("s").agg(F.collect_list(F.struct("at", "on", "city", "state_code", "total_population")).alias("centres"))
    distances = F.transform("centres", lambda x: F.struct(
        distance_km(F.col("latitude"), F.col("longitude"), x["at"], x["on"]).alias("distance_km"), x["city"].alias("city"),
        x["state_code"].alias("state_code"), x["total_population"].alias("total_population"),
    ))
    near = named.join(by_state, "s", "left").withColumn("near", F.when(F.col("city").isNull() & placed, F.array_min(distances)))
    match = F.when(F.col("city").isNotNull(), "name").when(F.col("near").isNotNull(), "nearest").otherwise("none")
    return near.select("business_id", match.alias("match"), *[F.coalesce(c, f"near.{c}").alias(c) for c in ("state_code", "city", "total_population")], "near.distance_km")


def run_nearby_competitors(spark: SparkSession, root: str, radius_km: float = 2.0) -> DataFrame:
    return nearby_competitors(tables.read_table(spark, root, tables.BUSINESS_RECORDS), radius_km)


def run_business_demographics_match(spark: SparkSession, root: str) -> DataFrame:
    return business_demographics_match(tables.read_table(spark, root, tables.BUSINESS_RECORDS), tables.read_table(spark, root, tables.CITY_DEMOGRAPHICS))
