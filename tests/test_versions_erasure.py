"""Comparing table versions, erasing users from stored tables, and reviews under each edition of the tax ranks."""

import datetime as dt

import pytest
from pyspark.sql import Row, functions as F

from civitas.operators.versions import compare_versions
from civitas.plans import surroundings
from civitas.plans.erasure import erase_users
from civitas.plans.warehouse import Warehouse
from civitas.sources import tables
from civitas.sources.html_tables import rank_rows
from tests.oracle import data_dir

SCHEMA = "a string, b int, text string, row string"


def _versions(spark):
    old = [("x", 1, "same", None), ("x", 2, "Case", ""), ("y", 1, "gone", None), ("z", 1, None, None)]
    new = [("x", 1, "same", None), ("x", 2, "case", None), ("z", 1, None, None), ("y", 2, "here", None)]
    return spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA).select("text", "row", "b", "a")


def test_versions_differ_by_key_and_column(spark):
    old, new = _versions(spark)
    rows = lambda df: {(r.a, r.b): (r.change, r.changed_columns) for r in df.collect()}
    forward, back = rows(compare_versions(old, new, ["a", "b"])), rows(compare_versions(new, old, ["a", "b"]))
    assert forward == {("x", 2): ("changed", ["row", "text"]), ("y", 1): ("removed", []), ("y", 2): ("added", [])}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {k: (swap[c], names) for k, (c, names) in forward.items()}
    assert compare_versions(old, old, ["a", "b"]).count() == 0


@pytest.mark.parametrize("keys,extra", [(["a"], None), (["a", "b"], (None, 1, "", "")), (["a", "b"], ("x", 1, "same", None))])
def test_null_and_repeated_keys_fail(spark, keys, extra):
    old, new = _versions(spark)
    if extra:
        new = new.unionByName(spark.createDataFrame([extra], SCHEMA))
    with pytest.raises(Exception, match="key"):
        compare_versions(old, new, keys).collect()


def test_versions_grouped_by_key_are_not_shuffled_again(spark):
    old, new = _versions(spark)
    grouped = [v.groupBy("a", "b").agg(F.max("text").alias("text"), F.max("row").alias("row")) for v in (old, new)]
    found = compare_versions(*grouped, ["a", "b"])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(map(str, found.collect())) == sorted(map(str, compare_versions(old, new, ["a", "b"]).collect()))


@pytest.mark.parametrize("key", [None, "x"])
def test_a_key_repeated_in_both_versions_fails_without_being_multiplied(spark, key):
    # Made-up rows that all have one key: joined as they are, they'd make 10 billion rows.
    rows = spark.range(100_000).select(F.lit(key).cast("string").alias("a"), "id")
    with pytest.raises(Exception, match="key"):
        compare_versions(rows, rows, ["a"]).collect()


def test_odd_column_names_and_values_can_be_compared(spark):
    schema = "`k0` double, `n_old` string, `a.b` double, `new` array<string>"
    old = spark.createDataFrame([(0.0, "", float("nan"), ["x", None]), (float("nan"), None, 1.0, []), (1.0, "x", 0.0, None)], schema)
    new = spark.createDataFrame([(-0.0, None, float("nan"), ["x", None]), (float("nan"), None, 1.0, None), (1.0, "x", -0.0, None)], schema)
    found = {str(abs(r["k0"])): (r.change, r.changed_columns) for r in compare_versions(old, new, ["k0"]).collect()}
    assert found == {"0.0": ("changed", ["n_old"]), "nan": ("changed", ["new"])}
    only_keys = compare_versions(old.select("k0"), new.select("k0").where("k0 = 1"), ["k0"])
    assert sorted((str(abs(r["k0"])), r.change, r.changed_columns) for r in only_keys.collect()) == [("0.0", "removed", []), ("nan", "removed", [])]


def test_versions_with_other_columns_are_refused(spark):
    old, new = _versions(spark)
    with pytest.raises(ValueError, match="text"):
        compare_versions(old, new.drop("text"), ["a"])


def _store(spark, path):
    # Made-up users: a repeated record, null and empty lists, null and repeated entries.
    users = [("a", ["b", "c", None, "b", "d"]), ("a", ["b", "c", None, "b", "d"]), ("b", ["a"]), ("c", ["b"]), ("d", None), ("e", [])]
    wh = Warehouse(spark, path)
    run = wh.start_run()
    wh.stage(run, "users", spark.createDataFrame(users, "user_id string, friends array<string>"))
    wh.stage(run, "reviews", spark.createDataFrame([("b", 1), ("b", 1), ("a", 2)], "user_id string, stars int"))
    wh.commit(run)
    return wh


def test_erased_users_leave_no_trace(spark, tmp_path):
    wh = _store(spark, str(tmp_path))
    requests = spark.createDataFrame([("b",), ("b",), ("nobody",), (None,)], "user_id string")
    assert [tuple(r) for r in erase_users(wh, requests).collect()] == [("users", 1, 3, 5), ("reviews", 2, 0, 1)]
    left = sorted(((r.user_id, r.friends) for r in wh.table("users").collect()), key=lambda r: r[0])
    assert left == [("a", ["c", None, "d"]), ("a", ["c", None, "d"]), ("c", []), ("d", None), ("e", [])]
    assert wh.table("reviews").collect() == [Row(user_id="a", stars=2)]
    assert [tuple(r) for r in erase_users(wh, requests).collect()] == [("users", 0, 0, 5), ("reviews", 0, 0, 1)]


def test_a_failed_erasure_changes_nothing(spark, tmp_path):
    wh = _store(spark, str(tmp_path))
    run = wh.current_run()
    failing = spark.range(1).select(F.when(F.rand() >= 0, F.raise_error(F.lit("no requests"))).cast("string").alias("user_id"))
    with pytest.raises(Exception, match="no requests"):
        erase_users(wh, failing)
    assert wh.current_run() == run and wh.table("users").count() == 6


def test_reviews_belong_to_the_edition_in_force(spark):
    root = data_dir("odd")
    read = lambda name: tables.read_table(spark, root, name)
    pages = read(tables.TAX_PAGES)
    got = {(r.page_id, r.state): r for r in surroundings.run_tax_edition_outcomes(spark, root).collect()}

    ranks = {}
    for r in rank_rows(pages).where("state IS NOT NULL").collect():
        ranks.setdefault(r.page_id, {})[r.state] = max(r.overall_rank, ranks.get(r.page_id, {}).get(r.state, 0))
    by_day = {}
    for p in pages.collect():
        if p.page_id in ranks:
            by_day[p.fetched_at.date()] = max(p.page_id, by_day.get(p.fetched_at.date(), 0))
    days = sorted(by_day)
    names = {}
    for r in read(tables.CITY_DEMOGRAPHICS).collect():
        names.setdefault(r.state_code, set()).add(r.state)
    states = {r.business_id: r.state for r in read(tables.BUSINESS_RECORDS).collect()}
    latest = {}
    for r in read(tables.REVIEW_RECORDS).collect():
        if r.review_id not in latest or r.landed_at > latest[r.review_id].landed_at:
            latest[r.review_id] = r
    stars = {}
    for r in latest.values():
        past = [d for d in days if r.date and d <= dt.date.fromisoformat(r.date[:10])]
        for name in names.get(states.get(r.business_id), ()) if past else ():
            stars.setdefault((by_day[past[-1]], name), []).append(r.stars)

    assert set(got) == {(by_day[d], s) for d in days for s in ranks[by_day[d]]}
    for i, day in enumerate(days):
        for state, rank in ranks[by_day[day]].items():
            row, found = got[by_day[day], state], stars.get((by_day[day], state), [])
            before = ranks[by_day[days[i - 1]]].get(state) if i else None
            assert (row.in_force_from, row.overall_rank, row.reviews) == (day, rank, len(found))
            assert row.rank_change == (None if before is None else rank - before)
            assert row.avg_stars == (pytest.approx(sum(found) / len(found)) if found else None)
