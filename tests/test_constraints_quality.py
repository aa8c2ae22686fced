"""Constraint enforcement, violation reports, duplicate keys, quality gate and profiles."""

import pytest
from pyspark.sql import Row

from civitas.operators.constraints import duplicate_keys, enforce, violation_report
from civitas.operators.quality import NOT_NULL_CHECKS, Check, QualityCheckFailed, profile_columns, run_checks
from civitas.schemas import BUSINESSES, REVIEWS, TAX_CLIMATE, USERS
from civitas.sources.loaders import shape_reviews


def _rows(spark, spec, rows):
    return spark.createDataFrame([Row(**dict(dict.fromkeys(spec.columns), **r)) for r in rows], spec.schema)


def test_null_name_fails_the_load(spark, tmp_path):
    df = _rows(spark, BUSINESSES, [dict(business_id="b1", name="ok"), dict(business_id="b2", name=None)])
    with pytest.raises(Exception, match="businesses.name is null"):
        enforce(df, BUSINESSES).write.parquet(str(tmp_path / "b"))


def test_long_string_fails_but_review_text_may_be_long(spark, tmp_path):
    df = _rows(spark, BUSINESSES, [dict(business_id="b1", name="n" * 257)])
    with pytest.raises(Exception, match="longer than 256"):
        enforce(df, BUSINESSES).collect()
    ok = _rows(spark, REVIEWS, [dict(review_id="r1", text="t" * 5000)])
    assert enforce(ok, REVIEWS).count() == 1
    assert enforce(_rows(spark, BUSINESSES, [dict(business_id="b", name="é" * 256)]), BUSINESSES).count() == 1


def test_violation_report_counts_every_rule(spark):
    b = _rows(spark, BUSINESSES, [dict(business_id=None, name="x" * 300), dict(business_id="b", name=None), dict(business_id="b", name="ok")])
    t = _rows(spark, TAX_CLIMATE, [dict(state=None), dict(state="A")])
    rows = {(r.table_name, r.column_name, r.rule): r for r in violation_report([(BUSINESSES, b), (TAX_CLIMATE, t)]).collect()}
    assert rows[("businesses", "business_id", "not_null")].violations == 1
    assert rows[("businesses", "name", "not_null")].violations == 1
    assert rows[("businesses", "name", "max_length")].violations == 1
    assert rows[("businesses", "name", "max_length")].limit_chars == 256
    assert rows[("businesses", "city", "max_length")].violations == 0
    assert rows[("tax_climate", "state", "not_null")].limit_chars is None
    assert len(rows) == 2 + len(BUSINESSES.string_columns()) + 1 + 1


def test_duplicate_keys_counts_copies_and_versions(spark):
    df = _rows(spark, USERS, [
        dict(user_id="u1", name="a"), dict(user_id="u1", name="a"), dict(user_id="u1", name="b"),
        dict(user_id="u2", name="a"), dict(user_id=None, name="a"), dict(user_id=None, name="a"),
    ])
    rows = duplicate_keys(df, "user_id", "users").collect()
    assert [(r.key_value, r.copies, r.distinct_versions) for r in rows] == [("u1", 3, 2)]


def test_quality_gate_stops_at_first_failure(spark):
    users = _rows(spark, USERS, [dict(user_id="u", name="a")])
    businesses = _rows(spark, BUSINESSES, [dict(business_id="b", name="n")])
    reviews = _rows(spark, REVIEWS, [dict(review_id="r", stars=None)])
    tax = _rows(spark, TAX_CLIMATE, [dict(state=None)])
    tables = {"users": users, "businesses": businesses, "reviews": reviews, "tax_climate": tax}
    with pytest.raises(QualityCheckFailed, match="reviews_stars_not_null failed: actual 1, expected 0"):
        run_checks(spark, NOT_NULL_CHECKS, tables)
    passed = run_checks(spark, NOT_NULL_CHECKS[:2], tables).collect()
    assert [(r.check_order, r.check_name, r.actual, r.passed) for r in passed] == [
        (1, "users_name_not_null", 0, True), (2, "businesses_name_not_null", 0, True)]


def test_empty_tables_pass_and_a_check_without_rows_fails(spark):
    empty = {n: spark.createDataFrame([], s.schema) for n, s in
             (("users", USERS), ("businesses", BUSINESSES), ("reviews", REVIEWS), ("tax_climate", TAX_CLIMATE))}
    assert run_checks(spark, NOT_NULL_CHECKS, empty).count() == 4
    with pytest.raises(QualityCheckFailed, match="no rows"):
        run_checks(spark, [Check("none", "SELECT 1 FROM {users} WHERE false", 1)], empty)


def test_profile_columns(spark):
    df = spark.createDataFrame([("a", [], None), ("", None, (None,)), (None, [1], (2,))], "s string, xs array<int>, st struct<v:int>")
    rows = profile_columns(df, "t").collect()
    assert [(r.column_position, r.column_name, r.data_type, r.non_null_count, r.row_count) for r in rows] == [
        (1, "s", "string", 2, 3), (2, "xs", "array<int>", 2, 3), (3, "st", "struct<v:int>", 2, 3)]


def test_reviews_shape_keeps_text_exactly(spark):
    raw = spark.createDataFrame(
        [("r1", "u", "b", 4, "2020-01-01", "  lead\nline, \"q\" é 😀", 1, 2, 3)],
        "review_id string, user_id string, business_id string, stars int, date string, text string, useful int, funny int, cool int",
    )
    row = shape_reviews(raw).collect()[0]
    assert row.stars == 4.0 and row.text == "  lead\nline, \"q\" é 😀"


def test_the_constraint_report_fails_a_load_that_breaks_a_rule(spark):
    from civitas.operators.constraints import ConstraintViolation, passing_report
    from civitas.schemas import TAX_CLIMATE

    row = lambda state: spark.createDataFrame([(state, *[1] * (len(TAX_CLIMATE.columns) - 1))], TAX_CLIMATE.schema)
    assert passing_report([(TAX_CLIMATE, row("Ohio"))]).where("violations > 0").count() == 0
    with pytest.raises(ConstraintViolation, match="state not_null: 1"):
        passing_report([(TAX_CLIMATE, row(None))])
