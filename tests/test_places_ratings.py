"""Places and ratings in context, against plain computations over the small tables and made-up places."""

import math
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from civitas.functions.dates import calendar_date
from civitas.functions.text import normalized_categories
from civitas.plans.places import business_demographics_match, nearby_competitors
from civitas.plans.ratings import review_dashboard, review_history_features, reviewer_adjusted_ratings
from civitas.plans.reviews import current_reviews
from tests.oracle import data_dir


def read(spark, name, folder="odd"):
    return spark.read.parquet(f"{data_dir(folder)}/{name}.parquet")


def km(a, b):
    (p, q), (r, s) = ((math.radians(x), math.radians(y)) for x, y in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


def mean(values):
    return sum(values) / len(values) if values else None


def businesses(spark, records):
    chosen = records.dropDuplicates(["business_id"]).withColumn("categories", normalized_categories("categories"))
    return chosen.select("business_id", "latitude", "longitude", "is_open", "stars", "state", "city", "categories").collect()


#: Made up: across the date line, around the pole, at one spot, and one without coordinates.
EDGES = [("a", 10.0, 179.999), ("b", 10.0, -179.999), ("c", 89.999, 0.0), ("d", 89.999, 180.0), ("e", 10.0, 179.999), ("f", None, 1.0), ("g", 10.0, 179.9)]


@pytest.mark.parametrize("radius", [2.0, 60.0])
@pytest.mark.parametrize("folder", ["odd", None])
def test_competitors_equal_all_pairs(spark, folder, radius):
    if folder:
        records = read(spark, "business_records", folder)
    else:
        data = [(i, a, o, 1, 4.0, ["Food ", "Bar"], None, None) for i, a, o in EDGES]
        records = spark.createDataFrame(data, "business_id string, latitude double, longitude double, is_open int, stars double, categories array<string>, state string, city string")
    placed = [b for b in businesses(spark, records) if b.latitude is not None and b.longitude is not None]
    found = {r.business_id: r for r in nearby_competitors(records, radius).collect()}
    assert found.keys() == {b.business_id for b in placed}
    for b in placed:
        near = [(km((b.latitude, b.longitude), (o.latitude, o.longitude)), o.stars) for o in placed
                if o.is_open == 1 and o.business_id != b.business_id and set(b.categories or []) & set(o.categories or [])]
        near = [n for n in near if n[0] <= radius]
        row = found[b.business_id]
        assert row.competitors == len(near)
        assert (row.nearest_km, row.avg_competitor_stars) == pytest.approx((min(n[0] for n in near), mean([n[1] for n in near])) if near else (None, None))


def test_every_business_gets_the_nearest_listed_city(spark):
    records, listed = read(spark, "business_records"), defaultdict(list)
    for r in read(spark, "city_demographics").collect():
        listed[r.state_code.strip().lower(), r.city.strip().lower()].append(r)
    cities = {k: (min(r.state_code for r in v), min(r.city for r in v), max(r.total_population for r in v)) for k, v in listed.items()}
    own = businesses(spark, records)
    key = lambda b: ((b.state or "").strip().lower(), (b.city or "").strip().lower())
    places = defaultdict(list)
    for b in own:
        if key(b) in cities and b.latitude is not None and b.longitude is not None:
            places[key(b)].append((b.latitude, b.longitude))
    centres = {k: tuple(mean(x) for x in zip(*v)) for k, v in places.items()}
    found = {r.business_id: r for r in business_demographics_match(records, read(spark, "city_demographics")).collect()}
    assert len(found) == len(own)
    matches = set()
    for b in own:
        near = [(km((b.latitude, b.longitude), at), cities[k][1], k) for k, at in centres.items() if k[0] == key(b)[0]] if b.latitude is not None and b.longitude is not None else []
        match = "name" if key(b) in cities else "nearest" if near else "none"
        city = cities[key(b)] if match == "name" else cities[min(near)[2]] if near else (None, None, None)
        row = found[b.business_id]
        assert (row.match, (row.state_code, row.city, row.total_population)) == (match, city)
        assert row.distance_km == (pytest.approx(min(near)[0]) if match == "nearest" else None)
        matches.add(match)
    assert matches == {"name", "nearest", "none"}
    changed = records.withColumn("city", F.concat(F.lit(" "), F.upper("city"))).withColumn("state", F.lower("state"))
    assert {tuple(r) for r in business_demographics_match(changed, read(spark, "city_demographics")).collect()} == {tuple(r) for r in found.values()}


def reviews(spark):
    rows = current_reviews(read(spark, "review_records"), "business_id", "user_id", "stars", "date")
    return rows.withColumn("day", calendar_date("date")).collect()


def test_dashboard_subtotals(spark):
    known = {b.business_id: b for b in businesses(spark, read(spark, "business_records"))}
    groups = defaultdict(list)
    for r in reviews(spark):
        b = known.get(r.business_id)
        if b and b.state is not None and r.day:
            for group in product((b.state, None), (*(b.categories or ()), None), (r.day.year, None)):
                groups[group].append(r)
    found = review_dashboard(read(spark, "review_records"), read(spark, "business_records")).collect()
    assert len(found) == len(groups)
    for row in found:
        own = groups[row.state, row.category, row.year]
        assert (row.reviews, row.reviewers) == (len(own), len({r.user_id for r in own}))
        assert row.avg_stars == pytest.approx(mean([r.stars for r in own]))


def test_dashboard_does_not_repeat_reviewers_for_subtotals(spark):
    plan = review_dashboard(read(spark, "review_records"), read(spark, "business_records"))._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand [" in line]
    assert expanded and not any("user_id" in line for line in expanded)


def test_adjusted_ratings(spark):
    own, by_user, by_business = reviews(spark), defaultdict(list), defaultdict(list)
    for r in own:
        by_user[r.user_id].append(r.stars)
        by_business[r.business_id].append(r)
    overall, deliveries = mean([r.stars for r in own]), read(spark, "review_records")
    found = reviewer_adjusted_ratings(deliveries.unionByName(deliveries)).collect()
    assert len(found) == len(by_business)
    for row in found:
        rows = by_business[row.business_id]
        assert (row.reviews, row.avg_stars) == (len(rows), pytest.approx(mean([r.stars for r in rows])))
        assert row.adjusted_stars == pytest.approx(overall + mean([r.stars - mean(by_user[r.user_id]) for r in rows]))
    assert sum(r.reviews * r.adjusted_stars for r in found) / len(own) == pytest.approx(overall)


def test_history_before_each_review(spark):
    own = [r for r in reviews(spark) if r.day]
    by_key = defaultdict(list)
    for r in own:
        by_key[r.business_id].append(r)
        by_key[r.user_id].append(r)
    found = {r.review_id: r for r in review_history_features(read(spark, "review_records")).collect()}
    assert len(found) == len(own)
    for r in own:
        business, user = ([o for o in by_key[key] if o.day < r.day] for key in (r.business_id, r.user_id))
        row = found[r.review_id]
        assert (row.review_date, row.stars, row.business_reviews_before, row.user_reviews_before) == (r.day, r.stars, len(business), len(user))
        assert row.business_stars_before == pytest.approx(mean([o.stars for o in business]))
        assert row.user_stars_before == pytest.approx(mean([o.stars for o in user]))
        assert row.days_since_user_review == ((r.day - max(o.day for o in user)).days if user else None)
