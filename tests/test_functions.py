"""Column helpers: rounding, integer means, dates, hours, text normalisation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civitas.functions.dates import calendar_date, parse_date_text
from civitas.functions.hours import is_open_at, open_close_minutes, span_minutes
from civitas.functions.numbers import integer_mean, round_half_even, safe_ratio
from civitas.functions.text import collapse_ws, is_blank, normalized_categories, trim_ws, words


def test_round_half_even_matches_numpy(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [0.12, 1.01, 0.55, 2.68, None]


def test_integer_mean(spark):
    df = spark.createDataFrame([(3, 2), (7, 2), (0, 0), (None, 0), (-7, 2)], "t long, n long")
    got = [r[0] for r in df.select(integer_mean(F.col("t"), F.col("n"))).collect()]
    assert got == [1.0, 3.0, None, None, -3.0]
    assert df.select(safe_ratio(F.col("t"), F.col("n"))).collect()[2][0] is None


def test_date_texts(spark):
    df = spark.createDataFrame([("2021-03-04",), ("2021-03-04 05:06:07",), ("04/03/2021",), ("",), (None,), ("2021-13-01",)], "d string")
    got = df.select(parse_date_text("d").alias("ts"), calendar_date("d").alias("day")).collect()
    assert got[0].ts == dt.datetime(2021, 3, 4) and got[1].ts == dt.datetime(2021, 3, 4, 5, 6, 7)
    assert got[1].day == dt.date(2021, 3, 4)
    assert all(r.ts is None for r in got[2:])


@pytest.mark.parametrize(
    "text,minutes,open_at_2230",
    [
        ("10:00-21:00", 660, False),
        ("8:00-23:00", 900, True),
        ("18:00-2:00", 480, True),
        ("0:00-0:00", 1440, True),
        ("23:00-23:00", 1440, True),
        ("22:30-23:00", 30, True),
        ("21:00-22:30", 90, False),
        ("25:00-26:00", None, False),
        ("closed", None, False),
        (None, None, False),
    ],
)
def test_opening_hours(spark, text, minutes, open_at_2230):
    df = spark.createDataFrame([(text,)], "h string")
    span = open_close_minutes(F.col("h"))
    row = df.select(span_minutes(span).alias("m"), is_open_at(span, 22 * 60 + 30).alias("o")).collect()[0]
    assert row.m == minutes and row.o == open_at_2230


def test_text_normalisation(spark):
    df = spark.createDataFrame([(" \tEast  Brook  ", [" Coffee & Tea", "coffee & tea", "  ", None, "Bars"])], "c string, cats array<string>")
    row = df.select(
        trim_ws("c").alias("t"), collapse_ws("c").alias("w"), is_blank(F.lit(" \n ")).alias("b"),
        F.array_sort(normalized_categories("cats")).alias("n"),
        words(F.lit("Naïve café, NAIVE cafe! 2x-3")).alias("ws"),
    ).collect()[0]
    assert row.t == "East  Brook" and row.w == "East Brook" and row.b is True
    assert row.n == ["bars", "coffee & tea"]
    assert row.ws == ["naïve", "café", "naive", "cafe", "2x", "3"]
