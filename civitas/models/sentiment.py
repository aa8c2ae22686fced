"""Review sentiment: learn from review texts whether a review is positive (4 or 5 stars)."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.functions.dates import local_timestamp, parse_date_text
from civitas.functions.text import WORD_PATTERN
from civitas.plans.reviews import current_reviews
from civitas.session import fresh_dir
from civitas.sources import tables


def sentiment_pipeline(num_features: int = 1 << 18, reg: float = 0.3) -> Pipeline:
    """Words -> hashed word presence -> L2-regularised logistic regression; text is the only input.

    Word presence with fairly strong regularisation held up better on held-out
    years than TF-IDF weights or bigrams in our comparisons.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD_PATTERN, gaps=False, toLowercase=True),
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features, binary=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg, elasticNetParam=0.0),
        ]
    )


def review_sentiment(
    deliveries: DataFrame, model_path: str, cutoff: dt.date = dt.date(2021, 1, 1), score_until: dt.date = dt.date(2022, 1, 1)
) -> DataFrame:
    """Train on current reviews dated before ``cutoff``, save the fitted pipeline to ``model_path``,
    and return p_positive for every current review dated in [cutoff, score_until)."""
    r = current_reviews(deliveries, "text", "stars", "date").withColumn("ts", parse_date_text("date"))
    start, end = dt.datetime.combine(cutoff, dt.time()), dt.datetime.combine(score_until, dt.time())
    train = r.where(F.col("ts") < local_timestamp(start)).select(
        F.coalesce("text", F.lit("")).alias("text"), (F.col("stars") >= 4).cast("double").alias("label")
    )
    sentiment_pipeline().fit(train).write().overwrite().save(model_path)
    # Score with the saved model, as a later scoring job would; it carries no training summary.
    model = PipelineModel.load(model_path)
    scored = model.transform(
        r.where((F.col("ts") >= local_timestamp(start)) & (F.col("ts") < local_timestamp(end))).select(
            "review_id", F.coalesce("text", F.lit("")).alias("text")
        )
    )
    return scored.select("review_id", vector_to_array("probability")[1].alias("p_positive"))


def run_review_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    return review_sentiment(tables.read_table(spark, root, tables.REVIEW_RECORDS), fresh_dir(spark, "models") + "/sentiment")
