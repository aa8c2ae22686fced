"""Joins on much-used keys, and what they send to every task."""

from __future__ import annotations

from pyspark.sql import functions as F

from civitas.operators.joins import spread_join
from civitas.plans.places import nearby_competitors
from civitas.plans.word_of_mouth import friends_reviewed_first, praise_and_complaints


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_repeated_lookup_rows_are_not_broadcast(spark, capsys):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "key string, n int")
    lookup = spark.createDataFrame([("a", "x"), ("b", "y")], "key string, value string")
    joined = spread_join(rows, lookup, "key", "n")
    assert sorted((r.key, r.n, r.value) for r in joined.collect()) == [("a", 1, "x"), ("a", 2, "x"), ("b", 3, "y"), ("c", 4, None)]
    assert "Broadcast" not in plan_of(joined, capsys)


def test_only_hot_keys_are_repeated_where_they_are_named(spark):
    # Made-up rows: most have one key; one key is null, one is unknown.
    rows = spark.createDataFrame([("a", n) for n in range(200)] + [("b", 1), ("c", 2), (None, 3)], "key string, n int")
    lookup = spark.createDataFrame([("a", "x"), ("b", "y"), (None, "z")], "key string, value string")
    hot = spark.createDataFrame([("a",), ("d",)], "key string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for how in ("left", "inner"):
            joined = spread_join(rows, lookup, "key", "n", how, hot=hot)
            assert joined.columns == ["key", "n", "value"]
            assert sorted(map(str, joined.collect())) == sorted(map(str, rows.join(lookup, "key", how).collect()))
            sizes = [r["count"] for r in joined.where("key = 'a'").groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 200 and max(sizes) < 150
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_places_repeated_for_their_surroundings_are_not_broadcast(spark, capsys):
    columns = "business_id string, latitude double, longitude double, is_open int, stars double, categories array<string>"
    records = spark.createDataFrame([("a", 40.0, -75.0, 1, 3.0, ["Food", "Bars"]), ("b", 40.001, -75.0, 1, 4.0, ["food", "bars "]), ("c", 41.0, -75.0, 1, 5.0, ["Food"])], columns)
    found = nearby_competitors(records)
    assert sorted((r.business_id, r.competitors, r.avg_competitor_stars) for r in found.collect()) == [("a", 1, 4.0), ("b", 1, 3.0), ("c", 0, None)]
    plan = plan_of(found, capsys)
    assert "SortMergeJoin [spot" in plan and "BroadcastHashJoin [spot" not in plan


def test_review_texts_are_taken_apart_once(spark, capsys):
    deliveries = spark.createDataFrame(
        [("r1", "b", 5, "good good food", 1), ("r2", "b", 1, "cold food", 1), ("r3", "b", 3, "so so", 1)],
        "review_id string, business_id string, stars int, text string, landed_at int",
    )
    records = spark.createDataFrame([("b", ["Bars", "bars ", "Food"])], "business_id string, categories array<string>")
    found = praise_and_complaints(deliveries, records)
    assert plan_of(found, capsys).count("regexp_extract_all") == 1
    expected = [(c, side, 1, word) for c in ("bars", "food") for side, word in (("complaint", "cold"), ("praise", "good"))]
    assert sorted((r.category, r.side, r["rank"], r.word) for r in found.collect()) == expected


def test_a_friends_reviews_are_not_multiplied_by_those_who_list_the_friend(spark, capsys):
    users = spark.createDataFrame([("u", ["f", "f", None]), ("v", ["f", "u"]), ("f", None)], "user_id string, friends array<string>")
    visits = [("f", 1, "2020-01-01"), ("f", 5, "2020-01-03"), ("u", 5, "2020-01-02"), ("v", 5, "2020-01-04"), ("v", 3, "2020-01-01")]
    deliveries = spark.createDataFrame([(str(i), u, "b", stars, day, 1) for i, (u, stars, day) in enumerate(visits)], "review_id string, user_id string, business_id string, stars int, date string, landed_at int")
    found = friends_reviewed_first(users, deliveries)
    assert "Join [friend" not in plan_of(found, capsys)
    rows = sorted((r.user_id, r.reviews, r.after_friend, r.mean_gap) for r in found.collect())
    assert rows == [("f", 2, 0, None), ("u", 1, 1, 4.0), ("v", 2, 1, 5 - 11 / 3)]


def test_reviews_are_dealt_out_by_visit_once(spark):
    """The user's side, the friends' side and their join share a shuffle; odd reviews count as they should."""
    users = spark.createDataFrame([("u", ["f", "g"]), ("u", ["f", "g"]), ("f", None), (None, ["f"])], "user_id string, friends array<string>")
    # Made-up visits: the same twice on a day, with and without stars, and some without a user, a business or a date.
    visits = [("f", "b", 2, "2020-01-01"), ("g", "b", None, "2020-01-01"), ("u", "b", 5, "2020-01-02"), ("u", "b", 5, "2020-01-02"), ("u", "b", 1, "2020-01-02"),
              ("u", None, 3, "2020-01-03"), ("f", None, 3, "2020-01-01"), ("u", "b", 4, "soon"), (None, "b", 4, "2020-01-05"), ("g", "c", 1, "2020-01-05")]
    deliveries = spark.createDataFrame([(str(i), *v, 1) for i, v in enumerate(visits)], "review_id string, user_id string, business_id string, stars int, date string, landed_at int")
    found = friends_reviewed_first(users, deliveries)
    # Reviews without stars count among the friends' reviews, so the mean is 2 / 2.
    assert sorted((r.user_id, r.reviews, r.after_friend, r.mean_gap) for r in found.collect()) == [("f", 2, 0, None), ("u", 4, 3, 8 / 3)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = friends_reviewed_first(users, deliveries)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum("REPARTITION_BY_COL" in line and "ReusedExchange" not in line for line in plan.splitlines()) == 1
