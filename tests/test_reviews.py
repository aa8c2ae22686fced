"""Review deliveries: merges in any order, approximations within their bounds, near duplicates."""

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from civitas.plans.reviews import (
    approx_distinct_reviewers_by_state,
    approx_near_duplicate_reviews,
    approx_review_count_quantiles,
    merge_into,
    merge_review_deliveries,
)
from civitas.schemas import REVIEWS
from civitas.sources import tables
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def deliveries(spark):
    return tables.read_table(spark, data_dir("odd"), tables.REVIEW_RECORDS).cache()


def _as_batch(df):
    return df.select(*REVIEWS.columns, "landed_at", F.lit(1).cast("long").alias("deliveries"))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.permutations(range(4)))
def test_merging_batches_in_any_order_gives_the_whole(spark, deliveries, order):
    whole = merge_review_deliveries(deliveries)
    bucket = F.pmod(F.xxhash64("review_id", "landed_at", "useful"), F.lit(4))
    current = None
    for b in order:
        current = merge_into(current, _as_batch(deliveries.where(bucket == b)))
    assert current.exceptAll(whole).count() == 0 and whole.exceptAll(current).count() == 0


def test_distinct_reviewers_within_error(spark, deliveries):
    businesses = tables.read_table(spark, data_dir("odd"), tables.BUSINESS_RECORDS)
    got = {r.state: r for r in approx_distinct_reviewers_by_state(deliveries, businesses).collect()}
    states = businesses.dropDuplicates(["business_id"]).select("business_id", "state").where(F.col("state").isNotNull())
    exact = {
        r.state: r
        for r in deliveries.join(states, "business_id").groupBy("state").agg(
            F.count(F.lit(1)).alias("reviews"), F.count_distinct("user_id").alias("users")
        ).collect()
    }
    assert got.keys() == exact.keys()
    for state, e in exact.items():
        assert got[state].reviews == e.reviews
        tolerance = 1 if e.users < 20 else 0.05 * e.users
        assert abs(got[state].distinct_reviewers - e.users) <= tolerance


def test_review_count_quantiles_within_rank_error(spark):
    businesses = tables.read_table(spark, data_dir("odd"), tables.BUSINESS_RECORDS)
    got = {r.state: r for r in approx_review_count_quantiles(businesses).collect()}
    values = {}
    for r in businesses.dropDuplicates(["business_id"]).collect():
        if r.state is not None and r.review_count is not None:
            values.setdefault(r.state, []).append(r.review_count)
    assert got.keys() == values.keys()
    for state, vs in values.items():
        n = len(vs)
        assert got[state].businesses == n
        for q, v in ((0.5, got[state].p50), (0.9, got[state].p90), (0.99, got[state].p99)):
            assert sum(x < v for x in vs) <= q * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n


def test_near_duplicates_match_all_pairs(spark, deliveries):
    got = {(r.review_id_a, r.review_id_b): r.similarity for r in approx_near_duplicate_reviews(deliveries).collect()}
    latest = {}
    for r in deliveries.select("review_id", "text", "landed_at").collect():
        if r.review_id not in latest or r.landed_at > latest[r.review_id][0]:
            latest[r.review_id] = (r.landed_at, r.text)
    pattern = re.compile(r"[^\W_]+")
    sets = {k: frozenset(w.lower() for w in pattern.findall(t)) for k, (_, t) in latest.items()}
    sets = {k: v for k, v in sets.items() if len(v) >= 30}
    # All pairs, skipping only those whose set sizes alone rule out a Jaccard index of 0.8.
    by_size = sorted(sets, key=lambda k: len(sets[k]))
    expected = {}
    for i, a in enumerate(by_size):
        for b in by_size[i + 1:]:
            if len(sets[a]) < 0.8 * len(sets[b]):
                break
            s = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if s >= 0.8:
                expected[(min(a, b), max(a, b))] = s
    assert all(got.get(k) == pytest.approx(v) for k, v in got.items() if k in expected)
    assert set(got) <= set(expected)
    high = [k for k, v in expected.items() if v >= 0.9]
    assert sum(k in got for k in high) >= 0.95 * len(high)


def test_near_duplicates_of_copied_texts(spark):
    # Made-up reviews: three copies of one text, a near copy, and an unrelated one.
    base = " ".join(f"w{i}" for i in range(40))
    rows = [("r1", base), ("r2", base), ("r3", "  " + base + " "), ("r4", base + " extra"), ("r5", " ".join(f"v{i}" for i in range(40)))]
    ts = dt.datetime(2021, 1, 1)
    df = spark.createDataFrame([(i, "u", "b", 5, "2021-01-01", t, 0, 0, 0, ts) for i, t in rows],
                               "review_id string, user_id string, business_id string, stars int, date string, text string, "
                               "useful int, funny int, cool int, landed_at timestamp_ntz")
    got = {(r.review_id_a, r.review_id_b): r.similarity for r in approx_near_duplicate_reviews(df).collect()}
    assert got == {("r1", "r2"): 1.0, ("r1", "r3"): 1.0, ("r2", "r3"): 1.0,
                   ("r1", "r4"): pytest.approx(40 / 41), ("r2", "r4"): pytest.approx(40 / 41), ("r3", "r4"): pytest.approx(40 / 41)}


def test_spread_join_equals_the_plain_join_and_divides_a_hot_key(spark):
    from pyspark.sql import functions as F

    from civitas.operators.joins import spread_join

    # Made-up rows: nine in ten have one key; one key is null and one is unknown.
    rows = spark.range(2000).withColumn("k", F.when(F.col("id") % 10 > 0, "hot").when(F.col("id") > 0, F.col("id").cast("string")))
    lookup = spark.createDataFrame([("hot", 1), ("10", 2)], "k string, v int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = spread_join(rows, lookup, "k", "id")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 1000
        assert sorted(map(str, joined.select("id", "k", "v").collect())) == sorted(
            map(str, rows.join(lookup, "k", "left").select("id", "k", "v").collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_text_lengths_are_taken_before_texts_would_be_shuffled(spark):
    from civitas.plans.reviews import review_length_by_stars

    deliveries = spark.createDataFrame([], "review_id string, landed_at timestamp_ntz, stars int, text string")
    plan = review_length_by_stars(deliveries)._jdf.queryExecution().executedPlan().toString()
    exchanged = plan[: plan.rindex("Exchange")]
    assert "text#" not in exchanged
