"""Streaming jobs: the final tables equal the batch computation, and a restart resumes exactly."""

import datetime as dt

from pyspark.sql import functions as F

from civitas.plans.reviews import current_reviews
from civitas.functions.dates import calendar_date
from civitas.sources import tables
from civitas.streaming import reviews as streams
from tests.oracle import data_dir


def _land(spark, deliveries, folder, parts):
    """Write deliveries as ``parts`` files in landing order (oldest first)."""
    lo, hi = deliveries.agg(F.min("landed_at"), F.max("landed_at")).first()
    span = max((hi - lo).total_seconds(), 1.0)
    offset = F.unix_seconds(F.col("landed_at").cast("timestamp")) - F.lit(int(lo.replace(tzinfo=dt.timezone.utc).timestamp()))
    part = F.least(F.floor(offset / F.lit(span) * parts), F.lit(parts - 1))
    staged = deliveries.withColumn("_p", part)
    for i in range(parts):
        staged.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def _batch_daily(deliveries):
    cur = current_reviews(deliveries, "date", "stars").withColumn("review_date", calendar_date("date"))
    return cur.where(F.col("review_date").isNotNull()).groupBy("review_date").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars"))


def _same(a, b):
    ra = sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in a.collect()), key=str)
    rb = sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in b.collect()), key=str)
    return ra == rb


def test_daily_counts_resume_after_a_stop(spark, tmp_path):
    deliveries = tables.read_table(spark, data_dir("odd"), tables.REVIEW_RECORDS)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    first = deliveries.where(F.col("landed_at") < F.lit(dt.datetime(2015, 1, 1)))
    rest = deliveries.where(F.col("landed_at") >= F.lit(dt.datetime(2015, 1, 1)))
    _land(spark, first, landing, 3)
    partial = streams.daily_counts(spark, landing, work, max_files_per_trigger=1, state_partitions=4)
    assert _same(partial, _batch_daily(first))
    _land(spark, rest, landing, 3)
    final = streams.daily_counts(spark, landing, work, max_files_per_trigger=1, state_partitions=4)
    assert _same(final, _batch_daily(deliveries))


def test_business_upsert_equals_batch(spark, tmp_path):
    deliveries = tables.read_table(spark, data_dir("sf0.001"), tables.REVIEW_RECORDS)
    landing = str(tmp_path / "landing")
    _land(spark, deliveries, landing, 4)
    got = streams.business_upsert(spark, landing, str(tmp_path / "work"), max_files_per_trigger=2, state_partitions=4)
    cur = current_reviews(deliveries, "business_id", "stars").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars"))
    last = deliveries.groupBy("business_id").agg(F.max("landed_at").alias("last_landed_at"))
    assert _same(got, cur.join(last, "business_id"))


def test_on_time_counts_equal_batch_and_keep_late_rows(spark, tmp_path):
    deliveries = tables.read_table(spark, data_dir("sf0.001"), tables.REVIEW_RECORDS)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, deliveries, landing, 4)
    got = streams.on_time_counts(spark, landing, work, allowed_lateness_days=2, max_files_per_trigger=1, state_partitions=4)
    day = calendar_date("date")
    flagged = deliveries.withColumn("review_date", day).where(F.col("review_date").isNotNull()).withColumn(
        "on_time", F.col("landed_at") < F.date_add("review_date", 3).cast("timestamp_ntz"))
    expected = flagged.groupBy("review_date").agg(
        F.count_distinct(F.when(F.col("on_time"), F.col("review_id"))).alias("on_time_reviews"),
        F.count_if(~F.col("on_time")).alias("late_deliveries"))
    assert _same(got, expected)
    late_rows = spark.read.parquet(f"{work}/late").count()
    assert late_rows == flagged.where(~F.col("on_time")).count()


def test_delta_table_compacts_and_replays_idempotently(spark, tmp_path):
    from civitas.streaming.snapshots import DeltaTable

    merge = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    table = DeltaTable(spark, str(tmp_path / "t"), merge, compact_every=2)
    for epoch in range(5):
        table.write(epoch, spark.createDataFrame([("a", 1), (f"e{epoch}", epoch)], "k string, n long"))
    table.write(3, spark.createDataFrame([("a", 1), ("e3", 3)], "k string, n long"))  # a replayed epoch
    got = {r.k: r.n for r in table.read().collect()}
    assert got == {"a": 5, "e0": 0, "e1": 1, "e2": 2, "e3": 3, "e4": 4}


def test_a_future_date_and_a_straggler_leave_other_days_right(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    day = lambda text: dt.datetime.fromisoformat(text)
    # Made-up deliveries: one dated years ahead, then usual ones, then a file that comes long after its time.
    files = [
        [("future", "2031-01-01", day("2021-01-01"))],
        [("a", "2021-01-02", day("2021-01-02")), ("b", "2021-01-02", day("2021-01-09"))],
        [("c", "2021-06-01", day("2021-06-02"))],
        [("a", "2021-01-02", day("2021-01-03")), ("d", "2021-01-02", day("2021-01-04")), ("e", None, day("2021-01-04"))],
    ]
    for rows in files:
        spark.createDataFrame(rows, "review_id string, date string, landed_at timestamp_ntz").coalesce(1).write.mode("append").parquet(landing)
        got = streams.on_time_counts(spark, landing, work, state_partitions=2)
    assert {(str(r.review_date), r.on_time_reviews, r.late_deliveries) for r in got.collect()} == {
        ("2031-01-01", 1, 0), ("2021-01-02", 2, 1), ("2021-06-01", 1, 0)}


def test_a_compacting_batch_can_run_again(spark, tmp_path):
    from civitas.streaming.snapshots import DeltaTable

    table = DeltaTable(spark, str(tmp_path / "t"), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), compact_every=2)
    for epoch in (0, 1, 2, 2, 3):
        table.write(epoch, spark.createDataFrame([("a", 1)], "k string, n long"))
    assert [tuple(r) for r in table.read().collect()] == [("a", 4)]
