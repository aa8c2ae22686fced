"""Business features shared by the models: rating, popularity, categories, hours, place and tax climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civitas.functions.hours import open_close_minutes, span_minutes
from civitas.functions.text import normalized_categories
from civitas.plans.businesses import city_populations
from civitas.schemas import WEEKDAYS


def business_features(business_records: DataFrame, demographics: DataFrame, tax_ranks: DataFrame) -> DataFrame:
    """One row per business with numeric features (NULLs filled) and its normalised categories.

    Place features come from the demographics city (state code and city match
    exactly) and the tax ranks of the state's name; absent matches give 0 and
    an indicator column.
    """
    b = business_records.dropDuplicates(["business_id"])
    spans = [span_minutes(open_close_minutes(F.col("hours").getField(d))) for d in WEEKDAYS]
    hours = F.aggregate(F.array(*spans), F.lit(0.0), lambda acc, m: acc + F.coalesce(m.cast("double"), F.lit(0.0))) / 60.0
    days = F.size(F.filter(F.array(*spans), lambda m: m.isNotNull()))
    parking = F.col("attributes.BusinessParking")
    base = b.select(
        "business_id", "is_open", "state", "city",
        F.coalesce(F.col("stars"), F.lit(0.0)).alias("stars"),
        F.log1p(F.coalesce(F.col("review_count"), F.lit(0)).cast("double")).alias("log_review_count"),
        F.col("review_count").isNull().cast("double").alias("review_count_missing"),
        hours.alias("weekly_hours"),
        days.cast("double").alias("days_open"),
        F.col("hours").isNull().cast("double").alias("hours_missing"),
        F.coalesce(F.col("attributes.RestaurantsTakeOut").cast("double"), F.lit(0.5)).alias("takeout"),
        sum(
            (F.coalesce(parking.getField(k).cast("double"), F.lit(0.0)) for k in ("garage", "street", "validated", "lot", "valet")),
            F.lit(0.0),
        ).alias("parking_kinds"),
        F.coalesce(F.size(normalized_categories("categories")), F.lit(0)).cast("double").alias("category_count"),
        F.coalesce(normalized_categories("categories"), F.array().cast("array<string>")).alias("category_list"),
    )
    cities = city_populations(demographics).select(
        "state_code", "city", F.col("state").alias("state_name"), F.col("population").alias("population")
    )
    city_measures = demographics.groupBy("state_code", "city").agg(
        F.avg("median_age").alias("median_age"),
        F.avg("average_household_size").alias("household_size"),
        F.try_divide(F.max("foreign_born"), F.max("total_population")).alias("foreign_share"),
    )
    ranks = tax_ranks.groupBy("state").agg(
        F.max("overall_rank").alias("overall_rank"), F.max("corporate_tax_rank").alias("corporate_tax_rank"),
        F.max("sales_tax_rank").alias("sales_tax_rank"), F.max("property_tax_rank").alias("property_tax_rank"),
    ).withColumnRenamed("state", "state_name")
    state_names = demographics.groupBy("state_code").agg(F.max("state").alias("state_name"))
    joined = (
        base.join(cities, (base["state"] == cities["state_code"]) & (base["city"] == cities["city"]), "left")
        .drop(cities["city"]).drop("state_code").drop("state_name")
        .join(city_measures, (base["state"] == city_measures["state_code"]) & (base["city"] == city_measures["city"]), "left")
        .drop(city_measures["city"]).drop("state_code")
        .join(state_names, base["state"] == state_names["state_code"], "left")
        .join(ranks, "state_name", "left")
    )
    filled = {c: 0.0 for c in ("median_age", "household_size", "foreign_share", "overall_rank", "corporate_tax_rank", "sales_tax_rank", "property_tax_rank")}
    return joined.select(
        "business_id", "is_open", "state", "category_list",
        "stars", "log_review_count", "review_count_missing", "weekly_hours", "days_open", "hours_missing",
        "takeout", "parking_kinds", "category_count",
        F.log1p(F.coalesce(F.col("population"), F.lit(0)).cast("double")).alias("log_population"),
        F.col("population").isNull().cast("double").alias("city_missing"),
        F.col("overall_rank").isNull().cast("double").alias("tax_missing"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(v)).alias(c) for c, v in filled.items()],
    )


NUMERIC_FEATURES = (
    "stars", "log_review_count", "review_count_missing", "weekly_hours", "days_open", "hours_missing",
    "takeout", "parking_kinds", "category_count", "log_population", "city_missing", "tax_missing",
    "median_age", "household_size", "foreign_share", "overall_rank", "corporate_tax_rank",
    "sales_tax_rank", "property_tax_rank",
)
