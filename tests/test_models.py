"""Models: held-out quality and the laws of their outputs."""

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from civitas.functions.text import normalized_categories
from civitas.models.businesses import business_closure, business_popularity
from civitas.models.sentiment import review_sentiment
from civitas.sources import tables
from tests.oracle import data_dir


def _auc(labels, scores):
    y = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores, dtype=float)).rank().values
    n1, n0 = y.sum(), len(y) - y.sum()
    return (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_sentiment_scores_recent_reviews(spark, tmp_path):
    deliveries = tables.read_table(spark, data_dir("sf0.01"), tables.REVIEW_RECORDS)
    model_path = str(tmp_path / "sentiment")
    scored = review_sentiment(deliveries, model_path).toPandas()
    assert PipelineModel.load(model_path) is not None
    latest = deliveries.toPandas().sort_values("landed_at").drop_duplicates("review_id", keep="last")
    dated = latest[latest.date.str[:4] == "2021"]
    assert set(scored.review_id) == set(dated.review_id)
    assert scored.p_positive.between(0, 1).all()
    merged = scored.merge(dated[["review_id", "stars", "text"]], on="review_id")
    assert _auc((merged.stars >= 4).astype(int), merged.p_positive) >= 0.72
    same_text = merged.groupby("text").p_positive.nunique()
    assert (same_text == 1).all()


def test_closure_model_scores_every_business(spark, tmp_path):
    root = data_dir("sf0.01")
    records = tables.read_table(spark, root, tables.BUSINESS_RECORDS)
    scored = business_closure(
        records, tables.read_table(spark, root, tables.CITY_DEMOGRAPHICS), tables.read_table(spark, root, tables.TAX_RANKS),
        str(tmp_path / "closure"),
    ).toPandas()
    truth = records.dropDuplicates(["business_id"]).toPandas()
    assert len(scored) == len(truth) and set(scored.business_id) == set(truth.business_id)
    assert scored.p_open.between(0, 1).all()
    merged = scored.merge(truth[["business_id", "is_open"]], on="business_id").dropna()
    assert _auc(merged.is_open.astype(int), merged.p_open) >= 0.58


def test_popularity_covers_every_category_and_ignores_units(spark, tmp_path):
    root = data_dir("sf0.001")
    records, demographics = tables.read_table(spark, root, tables.BUSINESS_RECORDS), tables.read_table(spark, root, tables.CITY_DEMOGRAPHICS)
    deliveries, ranks = tables.read_table(spark, root, tables.REVIEW_RECORDS), tables.read_table(spark, root, tables.TAX_RANKS)
    out = business_popularity(records, deliveries, demographics, ranks, str(tmp_path / "a")).toPandas().set_index("feature")
    assert np.isfinite(out.coefficient).all() and {"business", "control", "category"} == set(out.feature_group)
    categories = records.select(F.explode(normalized_categories("categories"))).distinct().count()
    assert (out.feature_group == "category").sum() == categories
    rescaled = demographics.withColumn("median_age", F.col("median_age") * 12)
    other = business_popularity(records, deliveries, rescaled, ranks, str(tmp_path / "b")).toPandas().set_index("feature")
    assert np.isclose(out.coefficient["median_age"], other.coefficient["median_age"], atol=1e-6)
