"""Property: the pre-aggregated summaries equal the plain joins on random, dirty inputs."""

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings, strategies as st

from civitas.plans.summaries import (
    CITY_SUMMARY_EXACT_SQL,
    STATE_SUMMARY_EXACT_SQL,
    city_summary,
    state_summary,
)
from civitas.schemas import BUSINESSES, DEMOGRAPHICS, TAX_CLIMATE
from tests.oracle import normalized, _close

CODES = ["AA", "BB", "CC", "aa", None]
CITIES = ["Elm", "Oak", "elm", "Elm ", None]
NAMES = ["Alpha", "Beta", "Gamma"]

business = st.fixed_dictionaries({
    "business_id": st.sampled_from(["b1", "b2", "b3", "b4", "b5", "b6"]),
    "state": st.sampled_from(CODES),
    "city": st.sampled_from(CITIES),
    "is_open": st.sampled_from([0, 1, None]),
    "review_count": st.one_of(st.none(), st.integers(0, 500)),
    "stars": st.sampled_from([1.0, 2.5, 3.0, 4.5, 5.0, None]),
})
demographic = st.fixed_dictionaries({
    "state": st.sampled_from(NAMES),
    "state_code": st.sampled_from(CODES[:3]),
    "city": st.sampled_from(CITIES[:2]),
    "race": st.sampled_from(["r1", "r2", "r3"]),
    "count": st.integers(0, 1000),
    "total_population": st.integers(1000, 5000),
    "male_population": st.sampled_from([400.0, 500.0, None]),
    "female_population": st.sampled_from([600.0, 700.0]),
    "number_of_veterans": st.sampled_from([10.0, 20.0, None]),
    "foreign_born": st.sampled_from([5.0, 9.0]),
    "median_age": st.sampled_from([30.0, 31.5, 42.25, None]),
    "average_household_size": st.sampled_from([2.0, 2.5, None]),
})
tax = st.fixed_dictionaries({
    "state": st.sampled_from(NAMES),
    **{c: st.integers(1, 50) for c in TAX_CLIMATE.columns[1:]},
})


def _frames(spark, bs, ds, ts):
    b = pd.DataFrame([dict(dict.fromkeys(BUSINESSES.columns), name="n", **r) for r in bs], columns=BUSINESSES.columns)
    d = pd.DataFrame(ds, columns=DEMOGRAPHICS.columns)
    t = pd.DataFrame(ts, columns=TAX_CLIMATE.columns)
    to_spark = lambda df, spec: spark.createDataFrame(df.astype(object).where(df.notna(), None), spec.schema)
    return (b, d, t), (to_spark(b, BUSINESSES), to_spark(d, DEMOGRAPHICS), to_spark(t, TAX_CLIMATE))


def _duck(b, d, t, sql):
    con = duckdb.connect()
    con.register("business_records", b.astype({"review_count": "Int64", "is_open": "Int64"}))
    con.register("city_demographics", d)
    con.register("tax_ranks", t)
    return con.execute(sql).fetchall()


def _known(rows, name):
    return [r[name] for r in rows if r[name] is not None]


def _mean(values):
    return sum(values) / len(values) if values else None


def _measures(bs):
    """Counts and means over businesses, one for each joined row; the review mean drops its fraction."""
    reviews, is_open = _known(bs, "review_count"), _known(bs, "is_open")
    return (len(bs), sum(is_open) if is_open else None, float(sum(reviews) // len(reviews)) if reviews else None, _mean(_known(bs, "stars")))


def _joined_states(bs, ds, ts):
    for state in {t["state"] for t in ts}:
        ranks = [t for t in ts if t["state"] == state]
        found = [b for b in bs for d in ds for _ in ranks if b["state"] == d["state_code"] and d["state"] == state]
        if found:
            yield (state, *(max(t[c] for t in ranks) for c in TAX_CLIMATE.columns[1:]), *_measures(found))


def _joined_cities(bs, ds):
    for state, city in {(d["state"], d["city"]) for d in ds}:
        pairs = [(b, d) for b in bs for d in ds if (d["state"], d["city"]) == (state, city) and (b["state"], b["city"]) == (d["state_code"], city)]
        if pairs:
            rows = [d for _, d in pairs]
            most = [max(map(int, _known(rows, c)), default=None) for c in ("male_population", "female_population", "total_population", "number_of_veterans", "foreign_born")]
            code = max(d["state_code"] for d in rows)
            yield (state, code, city, _mean(_known(rows, "median_age")), *most, _mean(_known(rows, "average_household_size")), *_measures([b for b, _ in pairs]))


def _same(df, expected):
    got, exp = normalized(df.collect()), normalized(expected)
    assert len(got) == len(exp) and all(_close(a, b) for a, b in zip(got, exp)), (got, exp)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(business, min_size=1, max_size=12), st.lists(demographic, min_size=1, max_size=10), st.lists(tax, min_size=1, max_size=5))
def test_eager_aggregation_equals_plain_join(spark, bs, ds, ts):
    (b, d, t), (sb, sd, st_) = _frames(spark, bs, ds, ts)
    _same(state_summary(sb, sd, st_), list(_joined_states(bs, ds, ts)))
    _same(state_summary(sb, sd, st_, count_once=True, exact_avg=True), _duck(b, d, t, STATE_SUMMARY_EXACT_SQL))
    _same(city_summary(sb, sd), list(_joined_cities(bs, ds)))
    _same(city_summary(sb, sd, count_once=True, exact_avg=True), _duck(b, d, t, CITY_SUMMARY_EXACT_SQL))
