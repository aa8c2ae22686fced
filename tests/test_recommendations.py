"""Recommendations: allowed businesses only, whole lists, and better than a third of plain popularity on later reviews."""

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from civitas.models.recommendations import recommend
from civitas.operators.positions import numbered
from civitas.sources import tables
from tests.oracle import data_dir


def _history(deliveries, businesses):
    latest = deliveries.sort_values("landed_at").drop_duplicates("review_id", keep="last")
    known = latest[latest.business_id.isin(set(businesses.business_id))]
    return known[known.date < "2021"], known[known.date >= "2021"]


def _check_lists(got, past, is_open, k):
    visited = past.groupby("user_id").business_id.agg(set)
    assert set(got.user_id) == set(visited.index)
    for user, rows in got.groupby("user_id"):
        allowed = is_open - visited[user]
        assert sorted(rows["rank"]) == list(range(1, min(k, len(allowed)) + 1))
        assert rows.business_id.is_unique and set(rows.business_id) <= allowed
    return visited


def test_lists_hit_later_reviews(spark, tmp_path):
    root = data_dir("sf0.1")
    deliveries, records = tables.read_table(spark, root, tables.REVIEW_RECORDS), tables.read_table(spark, root, tables.BUSINESS_RECORDS)
    got = recommend(deliveries, records, str(tmp_path / "model")).toPandas()
    assert PipelineModel.load(str(tmp_path / "model/tastes")) is not None
    b = records.select("business_id", "is_open").dropDuplicates(["business_id"]).toPandas()
    past, later = _history(deliveries.select("review_id", "user_id", "business_id", "date", "landed_at").toPandas(), b)
    is_open = set(b[b.is_open == 1].business_id)
    visited = _check_lists(got, past, is_open, 10)

    ranked = [x for x in past.business_id.value_counts().index if x in is_open]
    lists = got.groupby("user_id").business_id.agg(set)
    hits = popular_hits = testable = 0
    for user, rows in later[later.user_id.isin(visited.index)].groupby("user_id"):
        new = (set(rows.business_id) & is_open) - visited[user]
        if new:
            testable += 1
            hits += bool(new & lists[user])
            popular_hits += bool(new & set([x for x in ranked if x not in visited[user]][:10]))
    assert testable >= 500
    assert hits >= popular_hits / 3


def test_short_lists_go_on_with_all_businesses(spark, tmp_path):
    """With group lists of two places, whoever has been to many businesses still gets all that is left, up to k."""
    root = data_dir("odd")
    deliveries, records = tables.read_table(spark, root, tables.REVIEW_RECORDS), tables.read_table(spark, root, tables.BUSINESS_RECORDS)
    got = recommend(deliveries, records, str(tmp_path / "model"), k=7, n_groups=3, list_size=2).toPandas()
    b = records.select("business_id", "is_open").dropDuplicates(["business_id"]).toPandas()
    past, _ = _history(deliveries.toPandas(), b)
    _check_lists(got, past, set(b[b.is_open == 1].business_id), 7)


def test_lists_are_searched_within_rows(spark, tmp_path):
    """Who has been to few businesses isn't given a row for each place of the list."""
    root = data_dir("odd")
    deliveries, records = tables.read_table(spark, root, tables.REVIEW_RECORDS), tables.read_table(spark, root, tables.BUSINESS_RECORDS)
    plan = recommend(deliveries, records, str(tmp_path / "model"))._jdf.queryExecution().optimizedPlan().toString()
    assert "array_except(" in plan


def test_no_reviews_give_no_lists(spark, tmp_path):
    root = data_dir("odd")
    deliveries, records = tables.read_table(spark, root, tables.REVIEW_RECORDS), tables.read_table(spark, root, tables.BUSINESS_RECORDS)
    assert recommend(deliveries, records, str(tmp_path / "model"), cutoff=dt.date(1900, 1, 1)).count() == 0


def test_numbering_is_gapless_and_in_order(spark):
    rows = spark.range(500).select(F.col("id"), (F.col("id") % 7).alias("value"))
    got = sorted(numbered(rows, "value", "id", parts=4).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, 501))
    assert [r.value for r in got] == sorted((r.value for r in got), reverse=True)
