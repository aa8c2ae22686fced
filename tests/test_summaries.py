"""State and city summaries: published fan-out semantics, corrected counts, and plan shape."""

import pytest
from pyspark.sql import Row

from civitas.plans.summaries import city_summary, state_summary
from civitas.schemas import BUSINESSES, DEMOGRAPHICS, TAX_CLIMATE


def _businesses(spark, rows):
    full = [dict(dict.fromkeys(BUSINESSES.columns), **r) for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], BUSINESSES.schema)


def _demographics(spark, state, code, city, n):
    rows = []
    for i in range(n):
        rows.append(dict(dict.fromkeys(DEMOGRAPHICS.columns), state=state, state_code=code, city=city,
                         race=f"r{i}", count=10 + i, total_population=1000, male_population=480.0,
                         female_population=520.0, median_age=30.0 + i, average_household_size=2.5,
                         number_of_veterans=None if i == 0 else 40.0, foreign_born=100.0))
    return spark.createDataFrame([Row(**r) for r in rows], DEMOGRAPHICS.schema)


def _tax(spark, state, rank):
    return spark.createDataFrame([(state, rank, 2, 3, 4, 5, 6)], TAX_CLIMATE.schema)


def test_fan_out_counts_and_integer_mean(spark):
    # Two businesses in a state with 80 demographics rows: counts multiply by 80 and the
    # review-count mean drops its fraction, as the published summary does.
    b = _businesses(spark, [
        dict(business_id="b1", name="x", state="AZ", city="Mesa", is_open=1, review_count=30, stars=4.5),
        dict(business_id="b2", name="y", state="AZ", city="Mesa", is_open=0, review_count=25, stars=3.5),
    ])
    d = _demographics(spark, "Arizona", "AZ", "Mesa", 80)
    t = _tax(spark, "Arizona", 7)
    row = state_summary(b, d, t).collect()[0]
    assert (row.num_businesses, row.num_open_businesses, row.avg_review_count, row.avg_review_rating) == (160, 80, 27.0, 4.0)
    exact = state_summary(b, d, t, count_once=True, exact_avg=True).collect()[0]
    assert (exact.num_businesses, exact.num_open_businesses, exact.avg_review_count, exact.avg_review_rating) == (2, 1, 27.5, 4.0)


def test_integer_mean_and_all_null(spark):
    b = _businesses(spark, [
        dict(business_id="b1", name="x", state="S1", city="C", review_count=1, stars=2.0),
        dict(business_id="b2", name="y", state="S1", city="C", review_count=2, stars=2.0),
        dict(business_id="b3", name="z", state="S2", city="C", review_count=None, stars=None),
    ])
    d = _demographics(spark, "One", "S1", "C", 1).unionByName(_demographics(spark, "Two", "S2", "C", 1))
    t = _tax(spark, "One", 1).unionByName(_tax(spark, "Two", 2))
    rows = {r.state: r for r in state_summary(b, d, t).collect()}
    assert rows["One"].avg_review_count == 1.0
    assert rows["Two"].avg_review_count is None and rows["Two"].avg_review_rating is None
    assert rows["Two"].num_open_businesses is None and rows["Two"].num_businesses == 1


def test_raw_string_matching_and_unknowns(spark):
    b = _businesses(spark, [
        dict(business_id="b1", name="x", state="AZ", city="Mesa", is_open=1, review_count=3, stars=3.0),
        dict(business_id="b2", name="y", state="az", city="Mesa", is_open=1, review_count=3, stars=3.0),
        dict(business_id="b3", name="z", state="AZ", city="mesa ", is_open=1, review_count=3, stars=3.0),
        dict(business_id="b4", name="w", state=None, city=None, is_open=1, review_count=3, stars=3.0),
    ])
    d = _demographics(spark, "Arizona", "AZ", "Mesa", 5)
    rows = city_summary(b, d).collect()
    assert len(rows) == 1 and rows[0].num_businesses == 5 and rows[0].state_code == "AZ"
    assert rows[0].number_of_veterans == 40 and rows[0].median_age == pytest.approx(32.0)
    exact = city_summary(b, d, count_once=True, exact_avg=True).collect()[0]
    assert exact.num_businesses == 1


def test_two_codes_for_one_state_and_repeated_tax_row(spark):
    b = _businesses(spark, [
        dict(business_id="b1", name="x", state="A1", city="C", is_open=1, review_count=4, stars=4.0),
        dict(business_id="b2", name="y", state="A2", city="C", is_open=0, review_count=6, stars=2.0),
    ])
    d = _demographics(spark, "Alpha", "A1", "C", 2).unionByName(_demographics(spark, "Alpha", "A2", "C", 3))
    t = _tax(spark, "Alpha", 9).unionByName(_tax(spark, "Alpha", 9))
    row = state_summary(b, d, t).collect()[0]
    # Plain join: b1 x 2 demographics x 2 tax rows, b2 x 3 x 2.
    assert row.num_businesses == 10 and row.num_open_businesses == 4
    assert row.avg_review_count == 5.0 and row.avg_review_rating == pytest.approx((4.0 * 4 + 2.0 * 6) / 10)
    exact = state_summary(b, d, t, count_once=True, exact_avg=True).collect()[0]
    assert exact.num_businesses == 2 and exact.avg_review_count == 5.0


def test_plan_has_no_python_or_cartesian_product(spark, data_root):
    from civitas.plans.summaries import run_city_summary, run_state_summary

    for runner in (run_state_summary, run_city_summary):
        plan = runner(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "Cartesian" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summaries_sorted(spark, data_root):
    from civitas.plans.summaries import run_city_summary, run_state_summary

    states = [r.state for r in run_state_summary(spark, f"{data_root}/odd").collect()]
    assert states == sorted(states)
    keys = [(r.state, r.city) for r in run_city_summary(spark, f"{data_root}/odd").collect()]
    assert keys == sorted(keys)
