"""Ratings in context: dashboards with subtotals, reviewers' strictness, and what was known before each review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civitas.functions.dates import calendar_date
from civitas.functions.text import normalized_categories
from civitas.operators.joins import spread_join
from civitas.plans.businesses import unique_businesses
from civitas.plans.reviews import current_reviews
from civitas.session import ensure_checkpoint_dir
from civitas.sources import tables


def review_dashboard(deliveries: DataFrame, business_records: DataFrame) -> DataFrame:
    """Reviews, distinct reviewers and mean stars by state, category and year, with every subtotal.

    A null stands for all states, categories or years. A review counts once in each of its business's categories,
    and once where all categories are taken together.
    """
    reviews = current_reviews(deliveries, "business_id", "user_id", "stars", "date").withColumn("year", F.year(calendar_date("date")))
    # Reviews of one reviewer for one business and year go through the join as one row.
    reviews = reviews.where(F.col("year").isNotNull()).groupBy("business_id", "user_id", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    b = unique_businesses(business_records, "state", "categories").where(F.col("state").isNotNull())
    everything = F.array(F.lit(None).cast("string"))
    b = b.select("business_id", "state", F.concat(everything, F.coalesce(normalized_categories("categories"), F.array().cast("array<string>"))).alias("categories"))
    rows = spread_join(reviews, b, "business_id", "user_id", "inner").select("state", F.explode("categories").alias("category"), "year", "user_id", "n", "total")
    # A reviewer is counted at their first row in each subtotal, so rows aren't repeated for subtotals and are sorted only once.
    own = Window.partitionBy("user_id", "category").orderBy("state", "year")
    rows = rows.repartition("user_id", "category").select(
        "*", F.lag("state").over(own).alias("last_state"), F.lag("year").over(own).alias("last_year"),
        F.collect_set("year").over(own.rowsBetween(Window.unboundedPreceding, -1)).alias("years"),
    )
    new_state = F.col("last_state").isNull() | (F.col("last_state") != F.col("state"))
    firsts = {
        "in_cell": new_state | (F.col("last_year") != F.col("year")), "in_state": new_state,
        "in_year": ~F.array_contains("years", F.col("year")), "in_all": F.col("last_state").isNull(),
    }
    rows = rows.select("state", "category", "year", "n", "total", *[(first & F.col("user_id").isNotNull()).cast("long").alias(name) for name, first in firsts.items()])
    sums = [F.sum(c).alias(c) for c in ("n", "total", *firsts)]
    cells = rows.groupBy("state", "year", "category").agg(*sums)
    totals = cells.groupingSets([["state", "year", "category"], ["state", "category"], ["year", "category"], ["category"]], "state", "year", "category").agg(*sums)
    of_state, of_year = F.col("state").isNotNull(), F.col("year").isNotNull()
    reviewers = F.when(of_state & of_year, F.col("in_cell")).when(of_state, F.col("in_state")).when(of_year, F.col("in_year")).otherwise(F.col("in_all"))
    return totals.select("state", "category", "year", F.col("n").alias("reviews"), reviewers.alias("reviewers"), (F.col("total") / F.col("n")).alias("avg_stars"))


def reviewer_adjusted_ratings(deliveries: DataFrame) -> DataFrame:
    """Per business: reviews, mean stars, and mean stars as if its reviewers were all equally strict.

    The adjusted rating is the mean of all reviews plus the mean difference between the business's reviews and
    their reviewers' own means; weighted by reviews it averages to the mean of all reviews.
    """
    ensure_checkpoint_dir(deliveries.sparkSession)
    pairs = current_reviews(deliveries, "business_id", "user_id", "stars").groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("stars").cast("double")).alias("total")
    ).checkpoint()
    overall = pairs.agg(F.sum("total") / F.sum("n")).first()[0]
    means = pairs.groupBy("user_id").agg((F.sum("total") / F.sum("n")).alias("user_mean"))
    joined = spread_join(pairs, means, "user_id", "business_id", "inner")
    return joined.groupBy("business_id").agg(
        F.sum("n").alias("reviews"), (F.sum("total") / F.sum("n")).alias("avg_stars"),
        (F.lit(overall).cast("double") + F.sum(F.col("total") - F.col("n") * F.col("user_mean")) / F.sum("n")).alias("adjusted_stars"),
    )


def _history(reviews: DataFrame, key: str, prefix: str) -> DataFrame:
    """For each ``key`` and day with reviews: number and mean stars of the reviews before it, and the last day before it."""
    before = Window.partitionBy(key).orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    days = reviews.groupBy(key, "review_date").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    return days.select(
        key, "review_date", F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{prefix}_reviews_before"),
        (F.sum("total").over(before) / F.sum("n").over(before)).alias(f"{prefix}_stars_before"), F.max("review_date").over(before).alias(f"{prefix}_last"),
    )


def review_history_features(deliveries: DataFrame) -> DataFrame:
    """Each current review with what was known of its business and its reviewer before its day.

    Histories are summed by day first, so a much-reviewed business is a row for each day, not for each review.
    """
    reviews = current_reviews(deliveries, "business_id", "user_id", "stars", "date").withColumn("review_date", calendar_date("date")).where(F.col("review_date").isNotNull())
    for key, prefix in (("business_id", "business"), ("user_id", "user")):
        days = _history(reviews.select(key, "review_date", "stars"), key, prefix).withColumnRenamed("review_date", "day")
        # Key and day together, so that even a hot key's reviews go to many tasks.
        reviews = reviews.join(days.withColumnRenamed(key, "_key"), (F.col(key) == F.col("_key")) & (F.col("review_date") == F.col("day"))).drop("_key", "day")
    return reviews.select(
        "review_id", "review_date", F.col("stars").cast("int").alias("stars"), "business_reviews_before", "business_stars_before", "user_reviews_before", "user_stars_before",
        F.date_diff("review_date", "user_last").alias("days_since_user_review"),
    )


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.REVIEW_RECORDS)


def run_review_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return review_dashboard(_reviews(spark, root), tables.read_table(spark, root, tables.BUSINESS_RECORDS))


def run_reviewer_adjusted_ratings(spark: SparkSession, root: str) -> DataFrame:
    return reviewer_adjusted_ratings(_reviews(spark, root))


def run_review_history_features(spark: SparkSession, root: str) -> DataFrame:
    return review_history_features(_reviews(spark, root))
