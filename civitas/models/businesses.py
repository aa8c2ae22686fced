"""Models of businesses: which stay open, and what popular businesses have in common."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.models.features import NUMERIC_FEATURES, business_features
from civitas.plans.reviews import current_reviews
from civitas.session import ensure_checkpoint_dir, fresh_dir
from civitas.sources import tables


def closure_pipeline(reg: float = 0.05) -> Pipeline:
    """Standardised business features and category indicators -> L2-regularised logistic regression.

    Rating and popularity carry most of the signal; a regularised linear model
    generalised better to unseen businesses than boosted trees in our comparisons.
    """
    return Pipeline(
        stages=[
            HashingTF(inputCol="category_list", outputCol="category_vec", numFeatures=1 << 10, binary=True),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "category_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg, standardization=True),
        ]
    )


def business_closure(
    business_records: DataFrame,
    demographics: DataFrame,
    tax_ranks: DataFrame,
    model_path: str,
    folds: int = 3,
) -> DataFrame:
    """p_open for every business, from a model fitted without it.

    Businesses are split by a hash of their id into ``folds`` groups; each group is scored by a
    model trained on the labelled businesses of the others. A null is_open is scored but never
    trained on. Fitted models are saved under ``model_path``.
    """
    ensure_checkpoint_dir(business_records.sparkSession)
    # One row per business; materialised once because every fold reads it.
    feats = (
        business_features(business_records, demographics, tax_ranks)
        .withColumn("label", F.col("is_open").cast("double"))
        .withColumn("fold", F.pmod(F.xxhash64("business_id"), F.lit(folds)))
        .checkpoint()
    )
    parts = []
    for k in range(folds):
        fold_path = f"{model_path}/fold={k}"
        closure_pipeline().fit(feats.where((F.col("fold") != k) & F.col("label").isNotNull())).write().overwrite().save(fold_path)
        # Score with the saved model, as a later scoring job would; it carries no training summary.
        parts.append(PipelineModel.load(fold_path).transform(feats.where(F.col("fold") == k)))
    scored = reduce(DataFrame.unionByName, parts)
    return scored.select("business_id", vector_to_array("probability")[1].alias("p_open"))


# Controls for place: city demographics and state tax climate.
CONTROL_FEATURES = (
    "log_population", "city_missing", "median_age", "household_size", "foreign_share",
    "tax_missing", "overall_rank", "corporate_tax_rank", "sales_tax_rank", "property_tax_rank",
)
BUSINESS_TRAITS = ("stars", "weekly_hours", "days_open", "hours_missing", "takeout", "parking_kinds", "category_count")


def business_popularity(
    business_records: DataFrame,
    deliveries: DataFrame,
    demographics: DataFrame,
    tax_ranks: DataFrame,
    model_path: str,
) -> DataFrame:
    """What goes with popularity (log of 1 + current reviews present), one row per feature with its group.

    For business traits, and for the city demographics and state tax climate that are controlled
    for, ``coefficient`` is that of a linear model, for a change by one standard deviation. For
    each category it is the mean of what that model leaves unexplained in the category's businesses.
    """
    ensure_checkpoint_dir(business_records.sparkSession)
    feats = business_features(business_records, demographics, tax_ranks)
    present = current_reviews(deliveries, "business_id").groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    data = feats.join(present, "business_id", "left").withColumn(
        "label", F.log1p(F.coalesce(F.col("n"), F.lit(0)).cast("double"))
    ).checkpoint()
    numeric = [*BUSINESS_TRAITS, *CONTROL_FEATURES]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=numeric, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, standardization=True),
        ]
    )
    pipeline.fit(data).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    spreads = data.agg(*[F.coalesce(F.stddev(c), F.lit(0.0)).alias(c) for c in numeric]).first()
    rows = [
        (name, "business" if name in BUSINESS_TRAITS else "control", float(coefficient) * spreads[name])
        for name, coefficient in zip(numeric, model.stages[-1].coefficients)
    ]
    categories = (
        model.transform(data)
        .select(F.explode(F.array_distinct("category_list")).alias("category"), (F.col("label") - F.col("prediction")).alias("rest"))
        .groupBy("category")
        .agg(F.avg("rest").alias("coefficient"))
        .select(F.concat(F.lit("category:"), "category").alias("feature"), F.lit("category").alias("feature_group"), "coefficient")
    )
    spark = business_records.sparkSession
    return spark.createDataFrame(rows, "feature string, feature_group string, coefficient double").unionByName(categories)


def run_business_closure_model(spark: SparkSession, root: str) -> DataFrame:
    return business_closure(
        tables.read_table(spark, root, tables.BUSINESS_RECORDS),
        tables.read_table(spark, root, tables.CITY_DEMOGRAPHICS),
        tables.read_table(spark, root, tables.TAX_RANKS),
        fresh_dir(spark, "models") + "/closure",
    )


def run_business_popularity_model(spark: SparkSession, root: str) -> DataFrame:
    return business_popularity(
        tables.read_table(spark, root, tables.BUSINESS_RECORDS),
        tables.read_table(spark, root, tables.REVIEW_RECORDS),
        tables.read_table(spark, root, tables.CITY_DEMOGRAPHICS),
        tables.read_table(spark, root, tables.TAX_RANKS),
        fresh_dir(spark, "models") + "/popularity",
    )
