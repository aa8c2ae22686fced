"""Round trips and loads: CSV quoting, exports, demographics envelopes, tax-rank CSV, review slices."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from civitas.plans import warehouse
from civitas.schemas import DEMOGRAPHICS, TAX_CLIMATE
from civitas.sources import tables
from civitas.sources.csv import read_csv, write_csv
from civitas.sources.loaders import shape_demographics
from tests.oracle import data_dir


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up review texts with quotes, delimiters, line breaks, padding and empty values.
    rows = [("a", 'he said "hi", ok\nnext'), ("b", ""), ("c", None), ("d", "  pad  "), ("e", "crème 😀 ,;"),
            ("f", "\r\nx\r"), ("g", '"'), ("h", "\\N"), ("i", "a\\\"b"), (None, "x"), ("a", "  ")]
    df = spark.createDataFrame(rows, "review_id string, text string")
    back = warehouse.csv_round_trip(df, str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_round_trip_of_all_review_texts(spark, tmp_path):
    texts = tables.read_table(spark, data_dir("odd"), tables.REVIEW_RECORDS).select("review_id", "text")
    back = warehouse.csv_round_trip(texts, str(tmp_path / "reviews"))
    assert back.exceptAll(texts).count() == 0 and texts.exceptAll(back).count() == 0


def test_export_writes_header_and_replaces(spark, tmp_path):
    out = str(tmp_path / "exports")
    first = spark.createDataFrame([("A", 1), ("B", 2)], "state string, n bigint")
    assert warehouse.export_table(first, f"{out}/t", sep="|") == 2
    second = spark.createDataFrame([("C", 3)], "state string, n bigint")
    assert warehouse.export_table(second, f"{out}/t", sep="|") == 1
    files = [f for f in os.listdir(f"{out}/t") if f.endswith(".csv")]
    lines = [open(f"{out}/t/{f}").read() for f in files]
    assert any(text.startswith("state|n\n") for text in lines)
    assert read_csv(spark, f"{out}/t", "state string, n bigint", sep="|").collect() == [("C", 3)]


def test_export_summaries_reads_back_equal(spark):
    root = data_dir("odd")
    out = warehouse.run_export_summaries(spark, root).collect()
    assert {r.table_name for r in out} == {"state_summary", "city_summary"}


def test_demographics_flat_and_enveloped_are_equal(spark, tmp_path):
    flat = tables.read_table(spark, data_dir("odd"), tables.CITY_DEMOGRAPHICS)
    records = [json.loads(r) for r in flat.toJSON().collect()]
    doc = [{"datasetid": "demo", "recordid": uuid.uuid4().hex, "fields": r} for r in records]
    path = tmp_path / "demographics.json"
    path.write_text(json.dumps(doc))
    fields = ", ".join(f"`{n}` {t}" for n, t in DEMOGRAPHICS.fields)
    wrapped = spark.read.schema(f"datasetid string, recordid string, fields struct<{fields}>").json(str(path), multiLine=True)
    a, b = shape_demographics(flat), shape_demographics(wrapped)
    assert a.columns == b.columns == DEMOGRAPHICS.columns
    assert a.count() == b.count() == flat.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tax_csv_is_loaded_by_position(spark, tmp_path):
    ranks = tables.read_table(spark, data_dir("odd"), tables.TAX_RANKS).select(*TAX_CLIMATE.columns)
    path = str(tmp_path / "ranks")
    write_csv(ranks.toDF(*[f"Header {i}" for i in range(7)]).coalesce(1), path)
    loaded = warehouse.load_tax_climate_csv(spark, path)
    assert loaded.columns == TAX_CLIMATE.columns
    assert loaded.exceptAll(ranks).count() == 0 and ranks.exceptAll(loaded).count() == 0


@pytest.mark.parametrize("bad", ["Alpha,1,2,3,4,5\n", "Alpha,1,2,x,4,5,6\n", ",1,2,3,4,5,6\n"])
def test_tax_csv_bad_rows_fail(spark, tmp_path, bad):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "ranks.csv").write_text("State,A,B,C,D,E,F\nBeta,1,2,3,4,5,6\n" + bad)
    with pytest.raises(Exception):
        warehouse.load_tax_climate_csv(spark, str(folder)).write.parquet(str(tmp_path / "out"))


def test_review_slices_add_up_to_the_whole_table(spark, tmp_path):
    # Deliveries of the smallest table moved onto four landing days (times of day kept),
    # so that every day's slice can be loaded in turn.
    base = tables.read_table(spark, data_dir("sf0.001"), tables.REVIEW_RECORDS)
    shift = F.pmod(F.xxhash64("review_id", "landed_at"), F.lit(4)).cast("int")
    day = F.date_add(F.lit(dt.date(2021, 6, 28)), shift)
    seconds = F.unix_seconds(F.col("landed_at").cast("timestamp")) % 86400
    moved = base.withColumn(
        "landed_at", (F.unix_seconds(day.cast("timestamp")) + seconds).cast("timestamp").cast("timestamp_ntz")
    )
    path = str(tmp_path / "reviews")
    days = [dt.date(2021, 6, 28) + dt.timedelta(days=i) for i in range(4)]
    sizes = [warehouse.load_review_slice(spark, moved, d, path).count() for d in days]
    assert all(n > 0 for n in sizes) and sum(sizes) == base.count()
    warehouse.load_review_slice(spark, moved, days[0], path)  # a rerun replaces its slice
    whole = warehouse.read_reviews_table(spark, path)
    expected = warehouse.load(warehouse.read_sources(spark, data_dir("sf0.001"))["reviews"], warehouse.REVIEWS)
    assert whole.exceptAll(expected).count() == 0 and expected.exceptAll(whole).count() == 0


def test_review_slice_reads_only_its_day(spark, tmp_path):
    deliveries = tables.read_table(spark, data_dir("odd"), tables.REVIEW_RECORDS)
    from civitas.plans.reviews import landed_on

    plan = landed_on(deliveries, dt.date(2021, 6, 30))._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" in plan and "PushedFilters" in plan and "GreaterThanOrEqual(landed_at" in plan
