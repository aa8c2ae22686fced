"""Physical plans: column pruning at the scan, top-k without a global sort, single scans."""

import re

import pytest

from civitas.plans import analyses, reviews, summaries
from tests.oracle import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str, table: str) -> list[str]:
    return re.findall(rf"{table}\.parquet.*?ReadSchema: (struct<[^\n]*>)", plan)


@pytest.mark.parametrize(
    "runner",
    [
        reviews.run_business_review_reconciliation,
        reviews.run_user_review_reconciliation,
        reviews.run_reviewer_state_spread,
        reviews.run_review_monthly_by_state,
        reviews.run_business_yearly_ratings,
        reviews.run_orphan_reviews,
        reviews.run_approx_distinct_reviewers_by_state,
    ],
)
def test_review_text_is_not_read_when_not_needed(spark, runner):
    plan = _plan(runner(spark, data_dir("sf0.001")))
    schemas = _read_schemas(plan, "review_records")
    assert schemas and all("text:" not in s for s in schemas)


@pytest.mark.parametrize("runner", [analyses.run_top_reviewers, analyses.run_top_useful, analyses.run_top_funny])
def test_top_k_takes_ordered_rows_without_a_global_sort(spark, runner):
    plan = _plan(runner(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_each_window(spark):
    plan = _plan(reviews.run_review_word_counts(spark, data_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("runner", [summaries.run_state_summary, summaries.run_city_summary])
def test_summaries_scan_businesses_once_and_aggregate_before_joining(spark, runner):
    plan = _plan(runner(spark, data_dir("sf0.001")))
    assert len(_read_schemas(plan, "business_records")) == 1
    assert "partial_count(business_id" in plan


def test_review_slice_filter_reaches_the_scan(spark):
    import datetime as dt

    from civitas.sources import tables

    deliveries = tables.read_table(spark, data_dir("sf0.001"), tables.REVIEW_RECORDS)
    plan = _plan(reviews.landed_on(deliveries, dt.date(2021, 6, 30)))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(landed_at" in pushed and "LessThan(landed_at" in pushed
