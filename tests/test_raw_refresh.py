"""Loads and refreshes from raw files, and tables kept up to date by key."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from civitas.operators.quality import CONTENT_CHECKS, Check, QualityCheckFailed, equal_values, report_checks, run_checks
from civitas.plans import warehouse
from civitas.plans.deliveries import merge_deliveries
from civitas.plans.raw_refresh import REJECTED, daily_refresh, keyed_tables, refresh_from_raw_files
from civitas.plans.reviews import merge_review_deliveries
from civitas.schemas import PUBLISHED_TABLES, REVIEWS, TAX_CLIMATE
from civitas.sources.csv import write_csv
from tests.oracle import data_dir

LINES = "file_path string, line_no bigint, line string"


def read(spark, name, folder="odd"):
    return spark.read.parquet(f"{data_dir(folder)}/{name}.parquet")


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_refresh_from_raw_files(spark, tmp_path):
    lines, out = read(spark, "json_lines"), str(tmp_path / "wh")
    sources = (lines, read(spark, "city_demographics"), read(spark, "tax_pages"))
    found = {r.table_name: r for r in refresh_from_raw_files(spark, *sources, out).collect()}
    assert list(found) == [spec.name for spec in PUBLISHED_TABLES]
    for source, name in (("business", "businesses"), ("user", "users"), ("review", "reviews")):
        assert found[name].row_count + found[name].rejected_lines == lines.where(F.col("file_path").startswith(f"landing/{source}/")).count()
    wh = warehouse.Warehouse(spark, out)
    assert wh.table(REJECTED).count() == sum(r.rejected_lines for r in found.values())
    before, run = rows(wh.table(TAX_CLIMATE.name)), wh.current_run()
    # Made up: a rank that is no number stops the run.
    pages = sources[2].withColumn("html", F.regexp_replace("html", "<td>[0-9]+</td>", "<td>many</td>"))
    with pytest.raises(Exception):
        refresh_from_raw_files(spark, lines, sources[1], pages, out)
    assert wh.current_run() == run and rows(wh.table(TAX_CLIMATE.name)) == before


def test_daily_refresh(spark, tmp_path):
    def user(day, name, *ids, line=1):
        return [(f"landing/user/{day}/a.json", line + i, json.dumps({"user_id": x, "name": name})) for i, x in enumerate(ids)]

    # Made-up users over three days; one line is no JSON.
    days = [user("2021-01-01", "old", "a", "b", "a"), user("2021-01-02", "new", "b", "c") + [("landing/user/2021-01-02/a.json", 9, "{")], user("2021-01-05", "last", "a")]
    others = (read(spark, "city_demographics"), read(spark, "tax_ranks"))
    daily, once = str(tmp_path / "daily"), str(tmp_path / "once")
    frame = lambda data: spark.createDataFrame(data, LINES)
    for day in days:
        counts = daily_refresh(spark, frame(day), *others, daily)
    date = lambda d: dt.date(2021, 1, d)
    expected = [(date(1), "user", 2, 0, 0), (date(2), "user", 1, 1, 1), (date(5), "user", 1 - 1, 1, 0)]
    assert rows(counts) == expected
    assert rows(daily_refresh(spark, frame(sum(days, [])), *others, once)) == expected

    wh = warehouse.Warehouse(spark, daily)
    table = keyed_tables(wh)["user"]
    names = {r.user_id: r.name for r in table.read().collect()}
    assert names == {"a": "last", "b": "new", "c": "new"}
    assert names == {r.user_id: r.name for r in keyed_tables(warehouse.Warehouse(spark, once))["user"].read().collect()}
    # The last day changed one user, so all other buckets are still those of earlier runs.
    runs = wh.table("users_buckets").collect()
    assert [r.run_id for r in runs].count(wh.current_run()) == 1 and len(runs) == 3

    run = wh.current_run()
    assert rows(daily_refresh(spark, frame(days[1]), *others, daily)) == expected and wh.current_run() == run
    with pytest.raises(ValueError, match="2021-01-03"):
        daily_refresh(spark, frame(user("2021-01-03", "late", "a")), *others, daily)


def test_merged_batches_equal_all_deliveries(spark, tmp_path):
    deliveries, out = read(spark, "review_records"), str(tmp_path / "reviews")
    parts = [deliveries.where(F.pmod(F.xxhash64("review_id", "landed_at", "useful"), F.lit(3)) == i) for i in range(3)]
    for i in (2, 0, 2, 1, 0):
        merged = merge_deliveries(spark, parts[i], f"part {i}", out)
    expected = merge_review_deliveries(deliveries)
    assert merged.columns == expected.columns and rows(merged) == rows(expected)


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_bulk_load_appends_all_or_nothing(spark, tmp_path, fmt):
    # Made-up reviews: awkward texts, an empty and a missing one, and repeats.
    good = [("r1", "u", "b", 4.0, "2021-01-01", ' a "quoted",\nline ', 1, 0, None), ("r1", "u", "b", 4.0, "2021-01-01", "", 1, 0, 2), ("r2", None, "b", 1.5, None, None, 1, 0, 2)]
    write = lambda data, name: (f := spark.createDataFrame(data, REVIEWS.schema), f.write.json(name) if fmt == "json" else write_csv(f, name))
    table = str(tmp_path / "reviews")
    spark.createDataFrame(good[:1], REVIEWS.schema).write.parquet(table)
    write(good, str(tmp_path / "files"))
    assert rows(warehouse.bulk_load(spark, str(tmp_path / "files"), fmt, table, REVIEWS)) == sorted(good[:1] + good, key=str)
    before = {p.name: p.read_bytes() for p in (tmp_path / "reviews").iterdir()}
    write([*good, (None, *good[0][1:])], str(tmp_path / "bad"))
    with pytest.raises(Exception, match="review_id"):
        warehouse.bulk_load(spark, str(tmp_path / "bad"), fmt, table, REVIEWS)
    assert {p.name: p.read_bytes() for p in (tmp_path / "reviews").iterdir()} == before


def test_checks_compare_by_type(spark):
    assert equal_values(1, 1.0) and not equal_values(1, "1") and not equal_values(1, True) and not equal_values(None, 0)
    tables = warehouse.read_sources(spark, data_dir("sf0.01"))
    found = report_checks(spark, CONTENT_CHECKS, tables).collect()
    assert [(r.check_name, r.actual, r.passed) for r in found] == [
        (c.name, text, True) for c, text in zip(CONTENT_CHECKS, ("1.0", "5.0", "true", "2005", "2021-12-31", "1.0"))
    ]
    failing = [CONTENT_CHECKS[0], Check("text", "SELECT 1", "1"), CONTENT_CHECKS[1]]
    assert [tuple(r) for r in report_checks(spark, failing, tables).collect()][1:] == [(2, "text", "1", "1", False)]
    with pytest.raises(QualityCheckFailed, match="half failed: actual 0.5, expected 1"):
        run_checks(spark, [Check("half", "SELECT 0.5D", 1)], tables)
    assert not report_checks(spark, [Check("none", "SELECT 1 WHERE false", None)], tables).first().passed


def test_first_deliveries_are_written_once(spark, tmp_path):
    """Nothing is stored yet that they could change, so only the merged table is written; repeats are put together all the same."""
    day = dt.datetime(2021, 1, 1)
    # Made-up reviews, each delivered twice.
    made_up = [(f"r{i % 3}", "u", "b", 4.0, "2021-01-01", f"text {i}", 1, 0, 0, day + dt.timedelta(days=i)) for i in range(6)]
    deliveries = spark.createDataFrame(made_up, "review_id string, user_id string, business_id string, stars double, date string, text string, useful int, funny int, cool int, landed_at timestamp_ntz")
    assert merge_deliveries(spark, deliveries.limit(0), "none", str(tmp_path)).count() == 0
    merged = merge_deliveries(spark, deliveries, "first", str(tmp_path))
    assert {(r.review_id, r.text, r.deliveries) for r in merged.collect()} == {("r0", "text 3", 2), ("r1", "text 4", 2), ("r2", "text 5", 2)}
    assert not list(tmp_path.rglob("current_reviews_changes"))
    again = merge_deliveries(spark, deliveries.where("review_id = 'r0'"), "second", str(tmp_path))
    assert {(r.review_id, r.deliveries) for r in again.collect()} == {("r0", 4), ("r1", 2), ("r2", 2)}


def test_merged_rows_are_not_read_to_find_their_buckets(spark, tmp_path, monkeypatch):
    """Only the batches that come after the first are read for it; the table isn't."""
    read = []
    distinct = type(spark.range(1)).distinct
    monkeypatch.setattr(type(spark.range(1)), "distinct", lambda df: read.append(df.inputFiles()) or distinct(df))
    # Made-up reviews.
    columns = "review_id string, user_id string, business_id string, stars double, date string, text string, useful int, funny int, cool int, landed_at timestamp_ntz"
    made_up = [(f"r{i}", "u", "b", 4.0, "2021-01-01", f"text {i}", 1, 0, 0, dt.datetime(2021, 1, 1)) for i in range(40)]
    deliveries = spark.createDataFrame([*made_up, (None, *made_up[0][1:])], columns)
    merge_deliveries(spark, deliveries, "first", str(tmp_path / "bucket=99"))
    merged = merge_deliveries(spark, deliveries.where("review_id = 'r1'"), "second", str(tmp_path / "bucket=99"))
    assert {r.review_id: r.deliveries for r in merged.collect()} == {None: 1, **{f"r{i}": 1 + (i == 1) for i in range(40)}}
    assert merge_deliveries(spark, deliveries, "second", str(tmp_path / "bucket=99")).count() == 41
    assert read and all("/current_reviews_changes/" in file for files in read for file in files)
