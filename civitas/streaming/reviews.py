"""Streaming views of review deliveries: daily counts, per-business upserts, on-time counts.

Deliveries are read as a stream of Parquet files from a landing folder.
Replacement of earlier versions (the latest ``landed_at`` wins, exact repeats
count once) is kept in Spark's fault-tolerant state store by a native
streaming aggregation keyed by review_id: it holds the few deliveries of each
review, each tagged with the timestamp of the micro-batch that brought it. In
every micro-batch the reviews it touched are emitted; the version current
before the batch is the latest delivery from earlier batches, so a retraction
of that version and an insertion of the new one are derived with array
expressions. Those deltas are aggregated per micro-batch. For businesses they
are merged into a stored table by key (see ``KeyedTable``); for days they are
stored as per-batch files and merged when read (see ``DeltaTable``). Restarting a job
with the same work folder resumes from its checkpoint without losing or
double counting rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from civitas.functions.dates import calendar_date
from civitas.plans.keyed_tables import KeyedTable, merge_batch
from civitas.plans.warehouse import Warehouse
from civitas.streaming.snapshots import DeltaTable

# Files of one micro-batch, unless the caller says otherwise.
FILES_PER_BATCH = 1000
# The stored row of a business; the arrival is in microseconds since 1970.
BUSINESS_TOTALS = "business_id string, reviews bigint, stars_sum bigint, landed_us bigint"
# State is kept on the executors' disks, not in their memory: every review has an entry.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def delivery_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Review deliveries landing as Parquet files under ``landing_path``, oldest files first."""
    schema = spark.read.parquet(landing_path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_path)


def review_versions(deliveries: DataFrame) -> DataFrame:
    """Per review_id, all its deliveries so far, each tagged with the batch that brought it.

    Run in update mode, so each micro-batch emits only the reviews it touched.
    A review has only a few deliveries, so the list stays small.
    """
    delivery = F.struct(
        F.unix_micros(F.col("landed_at").cast("timestamp")).alias("landed_us"),
        F.unix_date(calendar_date("date")).alias("day"),
        F.col("stars").cast("long").alias("stars"),
        F.col("business_id"),
        F.current_timestamp().alias("batch_ts"),
    )
    return deliveries.select("review_id", delivery.alias("d")).groupBy("review_id").agg(F.collect_list("d").alias("ds"))


def version_changes(touched: DataFrame) -> DataFrame:
    """Deltas (day, business_id, d_reviews, d_stars, landed_us) of the reviews touched by one micro-batch.

    The current version before the batch is the latest delivery from earlier
    batches; if the batch brought a later one, the old version is retracted
    and the new one inserted. Every touched review also reports its latest
    landing time, which only ever moves a business's last arrival forward.
    """
    def version(d):
        return F.struct(d["landed_us"].alias("landed_us"), d["day"].alias("day"), d["stars"].alias("stars"), d["business_id"].alias("business_id"))

    this_batch = F.array_max(F.transform("ds", lambda d: d["batch_ts"]))
    before = F.filter("ds", lambda d: d["batch_ts"] < this_batch)
    v = touched.select(
        F.array_max(F.transform("ds", version)).alias("new"),
        F.array_max(F.transform(before, version)).alias("old"),
    )
    changed = F.col("old").isNull() | (F.col("new.landed_us") > F.col("old.landed_us"))
    retract = F.when(changed & F.col("old").isNotNull(), F.array(F.struct(
        F.col("old.day").alias("day"), F.col("old.business_id").alias("business_id"),
        F.lit(-1).cast("long").alias("d_reviews"), (-F.col("old.stars")).alias("d_stars"),
        F.lit(None).cast("long").alias("landed_us"),
    ))).otherwise(F.array())
    insert = F.array(F.struct(
        F.col("new.day").alias("day"), F.col("new.business_id").alias("business_id"),
        F.when(changed, 1).otherwise(0).cast("long").alias("d_reviews"),
        F.when(changed, F.col("new.stars")).otherwise(0).cast("long").alias("d_stars"),
        F.col("new.landed_us").alias("landed_us"),
    ))
    return v.select(F.inline(F.concat(retract, insert)))


def _merge_totals(key: str) -> Callable[[DataFrame], DataFrame]:
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(
            F.sum("reviews").alias("reviews"), F.sum("stars_sum").alias("stars_sum"), F.max("landed_us").alias("landed_us")
        )

    return merge


def _totals_changes(key: str, touched: DataFrame) -> DataFrame:
    """What one micro-batch adds to and takes from each ``key``'s totals."""
    batch = version_changes(touched).where(F.col(key).isNotNull())
    return batch.groupBy(key).agg(F.sum("d_reviews").alias("reviews"), F.sum("d_stars").alias("stars_sum"), F.max("landed_us").alias("landed_us"))


def _run(spark: SparkSession, query_builder, checkpoint: str, state_partitions: int | None) -> None:
    """Process everything landed so far, then stop; a later call resumes from the checkpoint.

    The number of state partitions and the state store are fixed when a checkpoint is
    created, so they are set explicitly for the query's start rather than inherited.
    """
    wanted = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    query.awaitTermination()


def daily_counts(
    spark: SparkSession, landing_path: str, work_dir: str, max_files_per_trigger: int = FILES_PER_BATCH, state_partitions: int | None = None
) -> DataFrame:
    """Keep per-review-date counts and mean stars of current reviews up to date as deliveries land.

    Late deliveries update the day they belong to, a repeated delivery never
    counts twice and a re-delivery replaces its earlier version's stars.
    Returns the table after every landed file has been processed.
    """
    table = DeltaTable(spark, f"{work_dir}/daily", _merge_totals("day"))
    versions = review_versions(delivery_stream(spark, landing_path, max_files_per_trigger))
    _run(
        spark,
        versions.writeStream.outputMode("update").foreachBatch(lambda batch, epoch: table.write(epoch, _totals_changes("day", batch))),
        f"{work_dir}/checkpoint",
        state_partitions,
    )
    rows = table.read()
    if rows is None:
        return spark.createDataFrame([], "review_date date, reviews bigint, avg_stars double")
    return rows.where(F.col("reviews") > 0).select(
        F.date_from_unix_date("day").alias("review_date"),
        F.col("reviews").cast("long").alias("reviews"),
        (F.col("stars_sum") / F.col("reviews")).alias("avg_stars"),
    )


def business_upsert(
    spark: SparkSession, landing_path: str, work_dir: str, max_files_per_trigger: int = FILES_PER_BATCH, state_partitions: int | None = None
) -> DataFrame:
    """Maintain a stored table of one row per business seen: current reviews, their mean stars, and the latest arrival.

    Each batch is merged into the table by business_id: only the buckets that hold its businesses are written anew, and
    readers see the table as it was until they are complete. A batch that runs again after a failure is skipped.
    """
    table = KeyedTable(Warehouse(spark, f"{work_dir}/businesses"), "business_totals", "business_id", StructType.fromDDL(BUSINESS_TOTALS))
    add_up = _merge_totals("business_id")
    versions = review_versions(delivery_stream(spark, landing_path, max_files_per_trigger))

    def upsert(batch: DataFrame, epoch: int) -> None:
        merge_batch(table, str(epoch), _totals_changes("business_id", batch), lambda stored, changes: add_up(stored.unionByName(changes)))

    _run(spark, versions.writeStream.outputMode("update").foreachBatch(upsert), f"{work_dir}/checkpoint", state_partitions)
    return table.read().select(
        "business_id",
        "reviews",
        (F.col("stars_sum") / F.when(F.col("reviews") > 0, F.col("reviews"))).alias("avg_stars"),
        F.timestamp_micros("landed_us").cast("timestamp_ntz").alias("last_landed_at"),
    )


def _on_time_flag(deliveries: DataFrame, allowed_lateness_days: int) -> DataFrame:
    day = calendar_date("date")
    deadline = F.date_add(day, 1 + allowed_lateness_days).cast("timestamp_ntz")
    return deliveries.select(
        "review_id", "landed_at", day.alias("review_date"), (F.col("landed_at") < deadline).alias("on_time")
    ).where(F.col("review_date").isNotNull())


def on_time_counts(
    spark: SparkSession,
    landing_path: str,
    work_dir: str,
    allowed_lateness_days: int = 2,
    max_files_per_trigger: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Per review date: distinct reviews delivered in time, and deliveries that came too late.

    A delivery is on time when it lands before the start of review date + 1 +
    ``allowed_lateness_days``. Too-late deliveries are written to a side table
    (``<work_dir>/late``). The reviews of on-time deliveries are kept by month
    of review date, and each batch counts again only the days that it brings
    reviews for. Once a day's limit has passed, nothing on time can land for it,
    so it is closed: its count stands and its reviews are not read again. A file
    that arrives out of order still counts, as it opens its days again, and a
    review dated in the future touches no other day.
    """
    flagged = _on_time_flag(delivery_stream(spark, landing_path, max_files_per_trigger), allowed_lateness_days)
    late_table = DeltaTable(
        spark, f"{work_dir}/late_by_day",
        lambda rows: rows.groupBy("review_date").agg(F.sum("late_deliveries").alias("late_deliveries")),
    )
    on_time_table = DeltaTable(
        spark, f"{work_dir}/on_time_by_day",
        lambda rows: rows.groupBy("review_date").agg(
            F.max_by("on_time_reviews", "as_of").alias("on_time_reviews"), F.max("as_of").alias("as_of")
        ),
    )
    seen = f"{work_dir}/on_time"
    month = (F.year("review_date") * 12 + F.month("review_date")).alias("month")

    def fold(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        late = batch.where(~F.col("on_time"))
        late.select("review_id", "landed_at", "review_date").write.mode("overwrite").parquet(f"{work_dir}/late/epoch={epoch}")
        late_table.write(epoch, late.groupBy("review_date").agg(F.count(F.lit(1)).alias("late_deliveries")))

        reviews = batch.where("on_time").select("review_id", "review_date", month).distinct()
        reviews.write.mode("overwrite").partitionBy("month").parquet(f"{seen}/epoch={epoch}")
        days = batch.where("on_time").select("review_date", month).distinct()
        months = [r.month for r in days.select("month").distinct().collect()]
        stored = batch.sparkSession.read.schema("review_id string, review_date date, month int, epoch long").parquet(seen)
        counts = (
            stored.where(F.col("month").isin(months) & (F.col("epoch") <= epoch))
            .join(days.select("review_date"), "review_date", "left_semi")
            .groupBy("review_date")
            .agg(F.count_distinct("review_id").alias("on_time_reviews"))
        )
        on_time_table.write(epoch, counts.withColumn("as_of", F.lit(epoch).cast("long")))
        batch.unpersist()

    _run(spark, flagged.writeStream.foreachBatch(fold), f"{work_dir}/checkpoint", state_partitions)

    on_time, late = on_time_table.read(), late_table.read()
    if on_time is None or late is None:
        return spark.createDataFrame([], "review_date date, on_time_reviews bigint, late_deliveries bigint")
    both = on_time.join(late, "review_date", "full_outer")
    return both.select(
        "review_date",
        F.coalesce("on_time_reviews", F.lit(0)).cast("long").alias("on_time_reviews"),
        F.coalesce("late_deliveries", F.lit(0)).cast("long").alias("late_deliveries"),
    )
