"""Recommend businesses: reviewers are grouped by taste, and each gets what is liked in their group.

A user is never compared with every business. Each taste group has one short list of businesses, and a user takes
the first places of it that they haven't been to. Who has been to so many that the short list may not suffice goes
on with the list of all open businesses, as far as the length of their own history makes necessary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.functions.dates import calendar_date
from civitas.functions.text import normalized_categories
from civitas.operators.joins import spread_join
from civitas.operators.positions import numbered
from civitas.operators.topk import top_k_per_group
from civitas.plans.businesses import unique_businesses
from civitas.plans.reviews import current_reviews
from civitas.session import ensure_checkpoint_dir, fresh_dir
from civitas.sources import tables

# Number of features that a user's categories and states are hashed to.
TASTE_FEATURES = 32


def visits_before(deliveries: DataFrame, businesses: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each user and known business with current reviews dated before ``cutoff``, and their number ``n``."""
    reviews = current_reviews(deliveries, "user_id", "business_id", "date").where(calendar_date("date") < F.lit(cutoff))
    pairs = reviews.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"))
    return spread_join(pairs, businesses, "business_id", "user_id", "inner")


def tastes(visits: DataFrame) -> DataFrame:
    """Per user: the number of businesses visited, and visits by hashed category and state."""
    traits = F.concat(F.coalesce(normalized_categories("categories"), F.array().cast("array<string>")), F.array(F.concat(F.lit("state "), F.coalesce("state", F.lit("")))))
    by_trait = visits.select("user_id", "n", F.explode(traits).alias("trait")).groupBy("user_id", F.pmod(F.xxhash64("trait"), F.lit(TASTE_FEATURES)).cast("int").alias("feature")).agg(F.sum("n").cast("double").alias("n"))
    features = by_trait.groupBy("user_id").pivot("feature", list(range(TASTE_FEATURES))).sum("n").fillna(0.0)
    return features.join(visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("visited")), "user_id")


def taste_pipeline(n_groups: int) -> Pipeline:
    columns = [str(i) for i in range(TASTE_FEATURES)]
    return Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="counts"), Normalizer(inputCol="counts", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="taste", k=n_groups, seed=7, maxIter=10),
    ])


def group_favourites(visits: DataFrame, members: DataFrame, popular: DataFrame, n_groups: int, size: int, smoothing: float) -> DataFrame:
    """The ``size`` best open businesses of each taste group, as a list ``favourites``.

    A group's share of reviews is drawn towards the share among all users by ``smoothing`` reviews, so that a small
    group's list isn't left to chance.
    """
    total = F.lit(float(visits.agg(F.sum("n")).first()[0] or 1))
    own = visits.where("is_open = 1").join(members.select("user_id", "taste"), "user_id").groupBy("taste", "business_id").agg(F.sum("n").alias("n"))
    # A business without reviews from the group can only be on its list if it is among the first of all.
    every_group = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
    common = popular.where(F.col("position") <= size).select(every_group.alias("taste"), "business_id", F.lit(0).cast("long").alias("n"))
    candidates = own.unionByName(common)
    scored = candidates.groupBy("taste", "business_id").agg(F.sum("n").alias("n")).join(popular.select("business_id", "position", "reviews"), "business_id")
    scored = scored.withColumn("score", F.col("n") + smoothing * F.col("reviews") / total)
    best = top_k_per_group(scored, ["taste"], [F.desc("score"), F.asc("position")], size, spread_by="business_id")
    return best.groupBy("taste").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "business_id"))), lambda x: x["business_id"]).alias("favourites"))


def recommend(
    deliveries: DataFrame, records: DataFrame, model_path: str, cutoff: dt.date = dt.date(2021, 1, 1), k: int = 10,
    n_groups: int = 16, list_size: int = 200, smoothing: float = 10_000.0,
) -> DataFrame:
    """The ``k`` best open businesses for each reviewer, none of which they reviewed before ``cutoff``.

    Learns from current reviews before ``cutoff`` only. The fitted model is saved below ``model_path``: the taste groups
    in ``tastes``, each group's list in ``favourites`` and the order of all open businesses in ``popular``.
    A user with fewer than ``k`` businesses left gets all of these.
    """
    spark = deliveries.sparkSession
    ensure_checkpoint_dir(spark)
    businesses = unique_businesses(records, "is_open", "state", "categories")
    visits = visits_before(deliveries, businesses, cutoff).checkpoint()

    reviews = visits.groupBy("business_id").agg(F.sum("n").alias("reviews"))
    open_ones = businesses.where("is_open = 1").select("business_id").join(reviews, "business_id", "left").fillna(0, ["reviews"])
    numbered(open_ones, "reviews", "business_id").write.parquet(f"{model_path}/popular")
    popular = spark.read.parquet(f"{model_path}/popular")

    users = tastes(visits).checkpoint()
    if users.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, business_id string")
    taste_pipeline(n_groups).fit(users).write().save(f"{model_path}/tastes")
    members = PipelineModel.load(f"{model_path}/tastes").transform(users).select("user_id", "visited", "taste").checkpoint()
    group_favourites(visits, members, popular, n_groups, list_size, smoothing).write.parquet(f"{model_path}/favourites")
    favourites = spark.read.parquet(f"{model_path}/favourites")

    # Among the first k + visited places of a list, at least k are new to the user.
    needed = F.col("visited") + k
    # There are n_groups lists of list_size ids, so they fit every task.
    listed = members.join(F.broadcast(favourites), "taste").withColumn("favourites", F.slice("favourites", 1, F.least(needed, F.lit(list_size)).cast("int")))
    # Most users have been to fewer businesses than a list has: theirs are taken from the list within one row.
    few = listed.where(needed <= list_size)
    been = visits.select("user_id", "business_id").join(few.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(F.collect_list("business_id").alias("been"))
    left = few.select("user_id", "favourites").join(been, "user_id").select("user_id", F.slice(F.array_except("favourites", "been"), 1, k).alias("left"))
    best_of_list = left.select("user_id", F.posexplode("left").alias("place", "business_id")).select("user_id", (F.col("place") + 1).alias("rank"), "business_id")

    short = listed.where(needed > list_size).select("user_id", F.posexplode("favourites").alias("place", "business_id"))
    frequent = members.where(needed > list_size).select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), needed)).alias("position"))
    further = spread_join(frequent, popular.select("position", "business_id"), "position", "user_id", "inner").select("user_id", (F.col("position") + list_size).alias("place"), "business_id")
    places = short.unionByName(further).groupBy("user_id", "business_id").agg(F.min("place").alias("place"))
    new = places.join(visits.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti")
    best = top_k_per_group(new, ["user_id"], [F.asc("place")], k, spread_by="business_id", buckets=16)
    return best_of_list.unionByName(best.select("user_id", F.col("rank").cast("int").alias("rank"), "business_id"))


def run_business_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    deliveries, records = tables.read_table(spark, root, tables.REVIEW_RECORDS), tables.read_table(spark, root, tables.BUSINESS_RECORDS)
    return recommend(deliveries, records, fresh_dir(spark, "recommendations"), k=k)
