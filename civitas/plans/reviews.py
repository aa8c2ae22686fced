"""Analyses of review deliveries.

Reviews arrive as deliveries: the same review may land twice as an exact copy,
or again later with updated votes. "Current reviews" keep, per review_id, the
delivery with the greatest ``landed_at`` (see ``latest_deliveries``); only the
columns a query needs travel through that shuffle.

The review table is the largest and most skewed input (one business holds
about a tenth of all rows), so queries aggregate reviews per business or per
user before joining business attributes: the hot business becomes a handful
of partial-aggregate rows instead of a skewed join partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.functions.dates import calendar_date, local_timestamp
from civitas.functions.text import is_blank, trim_ws, words
from civitas.operators.dedup import distinct_by_key, latest_deliveries
from civitas.operators.joins import spread_join
from civitas.operators.similarity import similar_set_pairs
from civitas.operators.topk import top_k_per_group
from civitas.schemas import REVIEWS
from civitas.sources import tables


def current_reviews(deliveries: DataFrame, *columns: str) -> DataFrame:
    """One row per review_id from its latest delivery, with ``columns`` (default: the nine table columns)."""
    cols = list(columns) or REVIEWS.columns
    return latest_deliveries(deliveries, [c for c in cols if c != "review_id"])


def counted_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries as rows to merge: the nine review columns, ``landed_at`` and ``deliveries``, which is 1."""
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEWS.schema.fields]
    return deliveries.select(*typed, "landed_at", F.lit(1).cast("long").alias("deliveries"))


def merge_review_deliveries(deliveries: DataFrame) -> DataFrame:
    """The current reviews table: the nine review columns and landed_at of each review's latest
    delivery, and the number of deliveries seen."""
    return merge_into(None, counted_deliveries(deliveries))


def merge_into(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of deliveries into a current reviews table by review_id.

    Both inputs carry the nine review columns, ``landed_at`` and ``deliveries``
    (1 per raw delivery). New reviews are inserted, older versions replaced by
    the delivery with the greatest landed_at, and delivery counts add up, so
    merging batches in any grouping or order gives the same table.
    """
    rows = batch if current is None else current.unionByName(batch)
    cols = [c for c in REVIEWS.columns if c != "review_id"]
    merged = rows.groupBy("review_id").agg(
        F.max(F.struct("landed_at", *cols)).alias("_latest"),
        F.sum("deliveries").alias("deliveries"),
    )
    out = merged.select(
        "review_id",
        *[F.col(f"_latest.{c}").alias(c) for c in cols],
        F.col("_latest.landed_at").alias("landed_at"),
        F.col("deliveries").cast("long").alias("deliveries"),
    )
    return out.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEWS.schema.fields], "landed_at", "deliveries"
    )


def business_review_reconciliation(business_records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each business's stated review count and rating beside the current reviews present for it."""
    per_business = current_reviews(deliveries, "business_id", "stars").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews_present"), F.avg("stars").alias("mean_review_stars")
    )
    b = distinct_by_key(business_records.select("business_id", "review_count", "stars"), "business_id")
    out = b.join(per_business, "business_id", "left")
    present = F.coalesce(F.col("reviews_present"), F.lit(0)).cast("long")
    return out.select(
        "business_id",
        F.col("review_count").alias("stated_review_count"),
        present.alias("reviews_present"),
        (F.col("review_count").cast("long") - present).alias("count_gap"),
        F.col("stars").alias("stated_stars"),
        "mean_review_stars",
    )


def user_review_reconciliation(reviewer_records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each user's stated review count and average rating beside the current reviews present."""
    per_user = current_reviews(deliveries, "user_id", "stars").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews_present"), F.avg("stars").alias("mean_review_stars")
    )
    u = distinct_by_key(reviewer_records.select("user_id", "review_count", "average_stars"), "user_id")
    out = u.join(per_user, "user_id", "left")
    return out.select(
        "user_id",
        F.col("review_count").alias("stated_review_count"),
        F.coalesce(F.col("reviews_present"), F.lit(0)).cast("long").alias("reviews_present"),
        F.col("average_stars").alias("stated_average_stars"),
        "mean_review_stars",
    )


def orphan_reviews(deliveries: DataFrame, business_records: DataFrame, reviewer_records: DataFrame) -> DataFrame:
    """Current reviews whose business_id or user_id matches no business or user."""
    r = current_reviews(deliveries, "business_id", "user_id")
    known_b = business_records.select("business_id").distinct().withColumn("_b", F.lit(True))
    known_u = reviewer_records.select("user_id").distinct().withColumn("_u", F.lit(True))
    flagged = spread_join(spread_join(r, known_b, "business_id", "review_id"), known_u, "user_id", "review_id")
    return flagged.select(
        "review_id", "business_id", "user_id",
        F.col("_b").isNull().alias("missing_business"),
        F.col("_u").isNull().alias("missing_user"),
    ).where(F.col("missing_business") | F.col("missing_user"))


def _business_states(business_records: DataFrame) -> DataFrame:
    return distinct_by_key(business_records.select("business_id", "state"), "business_id")


def review_monthly_by_state(deliveries: DataFrame, business_records: DataFrame) -> DataFrame:
    """Monthly review counts and mean rating per raw business state."""
    r = current_reviews(deliveries, "business_id", "date", "stars")
    per_business = (
        r.withColumn("month", F.trunc(calendar_date("date"), "month"))
        .where(F.col("month").isNotNull())
        .groupBy("business_id", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars_sum"))
    )
    states = _business_states(business_records).where(F.col("state").isNotNull())
    joined = per_business.join(states, "business_id")
    return joined.groupBy("state", "month").agg(
        F.sum("n").cast("long").alias("reviews"),
        (F.sum("stars_sum") / F.sum("n")).alias("avg_stars"),
    )


def business_yearly_ratings(deliveries: DataFrame) -> DataFrame:
    """Per business and calendar year: current reviews, mean stars, first and last review date."""
    r = current_reviews(deliveries, "business_id", "date", "stars").withColumn("day", calendar_date("date"))
    r = r.where(F.col("day").isNotNull())
    return r.groupBy("business_id", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.min("day").alias("first_review"),
        F.max("day").alias("last_review"),
    )


def review_length_by_stars(deliveries: DataFrame) -> DataFrame:
    """Per star value: current reviews, mean and largest text length (code points), blank texts."""
    measured = deliveries.withColumns({"len": F.char_length("text"), "blank": is_blank("text")})
    r = current_reviews(measured, "stars", "len", "blank")
    return r.groupBy("stars").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("len").alias("avg_length"),
        F.max("len").cast("int").alias("max_length"),
        F.count_if("blank").alias("empty_texts"),
    )


def review_word_counts(deliveries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of current review texts per star value."""
    r = current_reviews(deliveries, "stars", "text")
    counts = (
        r.select("stars", F.explode(words("text")).alias("word"))
        .groupBy("stars", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    ranked = top_k_per_group(counts, ["stars"], [F.desc("occurrences"), F.asc("word")], k, spread_by="word")
    return ranked.select("stars", F.col("rank").cast("int").alias("rank"), "word", "occurrences")


def duplicate_review_texts(deliveries: DataFrame) -> DataFrame:
    """Trimmed texts carried by two or more current reviews, with their ids and distinct users.

    One grouping by text after the latest-delivery step; each group keeps
    (review_id, user_id) pairs, from which the sorted ids and the distinct
    users of shared texts are read.
    """
    r = current_reviews(deliveries, "user_id", "text").withColumn("text", trim_ws("text")).where(F.col("text") != "")
    grouped = r.groupBy("text").agg(
        F.count(F.lit(1)).alias("reviews"), F.collect_list(F.struct("review_id", "user_id")).alias("_m")
    )
    shared = grouped.where(F.col("reviews") >= 2)
    return shared.select(
        "text",
        "reviews",
        F.array_sort(F.transform("_m", lambda m: m["review_id"])).alias("review_ids"),
        F.size(F.array_distinct(F.filter(F.transform("_m", lambda m: m["user_id"]), lambda u: u.isNotNull())))
        .cast("long")
        .alias("users"),
    )


def late_arrivals(deliveries: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Distinct deliveries that landed more than ``max_lag_days`` days after their review date."""
    d = deliveries.select(
        "review_id", "landed_at", calendar_date("date").alias("review_date")
    ).withColumn("lag_days", F.datediff(F.to_date("landed_at"), F.col("review_date")).cast("int"))
    late = d.where(F.col("lag_days") > max_lag_days)
    return late.dropDuplicates(["review_id", "landed_at"])


def reviewer_state_spread(deliveries: DataFrame, business_records: DataFrame) -> DataFrame:
    """Per reviewer: current reviews and the number of distinct states of the reviewed businesses."""
    pairs = current_reviews(deliveries, "user_id", "business_id").groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    states = _business_states(business_records)
    joined = spread_join(pairs, states, "business_id", "user_id")
    return joined.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("reviews"),
        F.count_distinct("state").alias("states_reviewed"),
    )


def approx_distinct_reviewers_by_state(deliveries: DataFrame, business_records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per raw business state: exact review rows and approximate distinct reviewers.

    Reviews are summarised per business first, as a row count and an HLL
    sketch of user ids (DataSketches, ``lg_k`` = 14: about 0.8% relative
    error); the per-business sketches are then unioned per state. Repeated
    deliveries cannot change a distinct count, and no join sees the hot
    business as more than one row.
    """
    per_business = deliveries.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("user_id", lg_k).alias("sketch")
    )
    states = _business_states(business_records).where(F.col("state").isNotNull())
    joined = per_business.join(states, "business_id")
    return joined.groupBy("state").agg(
        F.sum("n").cast("long").alias("reviews"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("long").alias("distinct_reviewers"),
    )


def approx_review_count_quantiles(business_records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per raw state: businesses with a stated review count, and approximate p50, p90 and p99 of it
    (rank error at most n / ``accuracy``)."""
    b = distinct_by_key(business_records.select("business_id", "state", "review_count"), "business_id")
    b = b.where(F.col("state").isNotNull() & F.col("review_count").isNotNull())
    q = F.percentile_approx("review_count", [0.5, 0.9, 0.99], accuracy)
    out = b.groupBy("state").agg(F.count(F.lit(1)).alias("businesses"), q.alias("_q"))
    return out.select(
        "state", "businesses",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def landed_on(deliveries: DataFrame, run_date: dt.date) -> DataFrame:
    """Deliveries that landed on ``run_date``, as a range on landed_at that reaches the Parquet scan."""
    start = dt.datetime.combine(run_date, dt.time())
    end = start + dt.timedelta(days=1)
    return deliveries.where((F.col("landed_at") >= local_timestamp(start)) & (F.col("landed_at") < local_timestamp(end)))


def review_vote_leaders_by_state(deliveries: DataFrame, business_records: DataFrame, k: int = 3) -> DataFrame:
    """Per raw business state, the ``k`` current reviews with the most useful votes (ties by review_id).

    Each business keeps its own ``k`` best reviews before the join, ranked within hash buckets of
    review_id first, so neither a business nor a state holding most reviews is sorted or joined
    whole in one task.
    """
    order = [F.desc_nulls_last("useful"), F.asc("review_id")]
    r = current_reviews(deliveries, "business_id", "useful", "stars")
    best = top_k_per_group(r, ["business_id"], order, k, spread_by="review_id").drop("rank")
    states = _business_states(business_records).where(F.col("state").isNotNull())
    ranked = top_k_per_group(best.join(states, "business_id"), ["state"], order, k, spread_by="review_id")
    return ranked.select("state", F.col("rank").cast("int").alias("rank"), "review_id", "business_id", "useful", "stars")


def business_rating_drift(deliveries: DataFrame, business_records: DataFrame, window_days: int = 730) -> DataFrame:
    """Per business: stated stars beside the mean stars of its current reviews dated within
    ``window_days`` before the latest review date in the data, and the difference (drift).

    Reviews are aggregated per business before the join, so the hot business is one row.
    """
    r = current_reviews(deliveries, "business_id", "date", "stars").withColumn("day", calendar_date("date"))
    latest = r.agg(F.max("day")).first()[0]
    if latest is None:
        recent = r.where(F.lit(False))
    else:
        start = latest - dt.timedelta(days=window_days)
        recent = r.where((F.col("day") > F.lit(start)) & (F.col("day") <= F.lit(latest)))
    per_business = recent.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("recent_reviews"), F.avg("stars").alias("recent_mean_stars")
    )
    b = distinct_by_key(business_records.select("business_id", "stars"), "business_id")
    out = b.join(per_business, "business_id", "left")
    return out.select(
        "business_id",
        F.col("stars").alias("stated_stars"),
        F.coalesce(F.col("recent_reviews"), F.lit(0)).cast("long").alias("recent_reviews"),
        "recent_mean_stars",
        (F.col("recent_mean_stars") - F.col("stars")).alias("drift"),
    )


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.REVIEW_RECORDS)


def _businesses(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.BUSINESS_RECORDS)


def _users(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.REVIEWER_RECORDS)


def run_business_review_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return business_review_reconciliation(_businesses(spark, root), _reviews(spark, root))


def run_user_review_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return user_review_reconciliation(_users(spark, root), _reviews(spark, root))


def run_orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    return orphan_reviews(_reviews(spark, root), _businesses(spark, root), _users(spark, root))


def run_review_monthly_by_state(spark: SparkSession, root: str) -> DataFrame:
    return review_monthly_by_state(_reviews(spark, root), _businesses(spark, root))


def run_business_yearly_ratings(spark: SparkSession, root: str) -> DataFrame:
    return business_yearly_ratings(_reviews(spark, root))


def run_review_length_by_stars(spark: SparkSession, root: str) -> DataFrame:
    return review_length_by_stars(_reviews(spark, root))


def run_review_word_counts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return review_word_counts(_reviews(spark, root), k)


def run_duplicate_review_texts(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_review_texts(_reviews(spark, root))


def run_late_arrivals(spark: SparkSession, root: str, max_lag_days: int = 7) -> DataFrame:
    return late_arrivals(_reviews(spark, root), max_lag_days)


def run_reviewer_state_spread(spark: SparkSession, root: str) -> DataFrame:
    return reviewer_state_spread(_reviews(spark, root), _businesses(spark, root))


def run_approx_distinct_reviewers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_reviewers_by_state(_reviews(spark, root), _businesses(spark, root))


def run_approx_review_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_review_count_quantiles(_businesses(spark, root))


# Reference SQL (DuckDB dialect, source tables as views).
_CURRENT = """
SELECT * FROM review_records
QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY landed_at DESC) = 1
"""
_UNIQUE_BUSINESSES = "SELECT DISTINCT ON (business_id) * FROM business_records"
_DAY = "CAST(COALESCE(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d')) AS DATE)"

MERGE_REVIEW_DELIVERIES_SQL = f"""
WITH cur AS ({_CURRENT}), n AS (SELECT review_id, COUNT(*) AS deliveries FROM review_records GROUP BY review_id)
SELECT cur.review_id, user_id, business_id, CAST(stars AS DOUBLE) AS stars, date, text, useful, funny, cool,
       landed_at, CAST(n.deliveries AS BIGINT) AS deliveries
FROM cur JOIN n USING (review_id)
"""

BUSINESS_REVIEW_RECONCILIATION_SQL = f"""
WITH cur AS ({_CURRENT}), b AS ({_UNIQUE_BUSINESSES}),
r AS (SELECT business_id, COUNT(*) AS n, AVG(stars) AS m FROM cur GROUP BY business_id)
SELECT b.business_id, b.review_count AS stated_review_count, CAST(COALESCE(r.n, 0) AS BIGINT) AS reviews_present,
       CAST(b.review_count - COALESCE(r.n, 0) AS BIGINT) AS count_gap, b.stars AS stated_stars, r.m AS mean_review_stars
FROM b LEFT JOIN r USING (business_id)
"""

USER_REVIEW_RECONCILIATION_SQL = f"""
WITH cur AS ({_CURRENT}), u AS (SELECT DISTINCT ON (user_id) * FROM reviewer_records),
r AS (SELECT user_id, COUNT(*) AS n, AVG(stars) AS m FROM cur GROUP BY user_id)
SELECT u.user_id, u.review_count AS stated_review_count, CAST(COALESCE(r.n, 0) AS BIGINT) AS reviews_present,
       u.average_stars AS stated_average_stars, r.m AS mean_review_stars
FROM u LEFT JOIN r USING (user_id)
"""

ORPHAN_REVIEWS_SQL = f"""
WITH cur AS ({_CURRENT}),
f AS (SELECT review_id, business_id, user_id,
             business_id NOT IN (SELECT business_id FROM business_records) AS missing_business,
             user_id NOT IN (SELECT user_id FROM reviewer_records) AS missing_user FROM cur)
SELECT * FROM f WHERE missing_business OR missing_user
"""

REVIEW_MONTHLY_BY_STATE_SQL = f"""
WITH cur AS ({_CURRENT}), b AS ({_UNIQUE_BUSINESSES})
SELECT b.state, CAST(date_trunc('month', {_DAY.format(c="cur.date")}) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS reviews, AVG(cur.stars) AS avg_stars
FROM cur JOIN b USING (business_id)
WHERE b.state IS NOT NULL AND {_DAY.format(c="cur.date")} IS NOT NULL
GROUP BY 1, 2
"""

BUSINESS_YEARLY_RATINGS_SQL = f"""
WITH cur AS (SELECT *, {_DAY.format(c="date")} AS day FROM ({_CURRENT}))
SELECT business_id, CAST(year(day) AS INTEGER) AS year, CAST(COUNT(*) AS BIGINT) AS reviews,
       AVG(stars) AS avg_stars, MIN(day) AS first_review, MAX(day) AS last_review
FROM cur WHERE day IS NOT NULL GROUP BY 1, 2
"""

REVIEW_LENGTH_BY_STARS_SQL = f"""
WITH cur AS ({_CURRENT})
SELECT stars, CAST(COUNT(*) AS BIGINT) AS reviews, AVG(length(text)) AS avg_length,
       CAST(MAX(length(text)) AS INTEGER) AS max_length,
       CAST(COUNT(*) FILTER (WHERE regexp_full_match(text, '\\s*')) AS BIGINT) AS empty_texts
FROM cur GROUP BY stars
"""

LATE_ARRIVALS_SQL = f"""
SELECT DISTINCT review_id, landed_at, {_DAY.format(c="date")} AS review_date,
       CAST(date_diff('day', {_DAY.format(c="date")}, CAST(landed_at AS DATE)) AS INTEGER) AS lag_days
FROM review_records
WHERE date_diff('day', {_DAY.format(c="date")}, CAST(landed_at AS DATE)) > 7
"""

REVIEWER_STATE_SPREAD_SQL = f"""
WITH cur AS ({_CURRENT}), b AS ({_UNIQUE_BUSINESSES})
SELECT cur.user_id, CAST(COUNT(*) AS BIGINT) AS reviews, CAST(COUNT(DISTINCT b.state) AS BIGINT) AS states_reviewed
FROM cur LEFT JOIN b USING (business_id) GROUP BY cur.user_id
"""

DUPLICATE_REVIEW_TEXTS_SQL = f"""
WITH cur AS (SELECT review_id, user_id, regexp_replace(text, '^\\s+|\\s+$', '', 'g') AS t FROM ({_CURRENT}))
SELECT t AS text, CAST(COUNT(*) AS BIGINT) AS reviews, list_sort(list(review_id)) AS review_ids,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM cur WHERE t <> '' GROUP BY t HAVING COUNT(*) >= 2
"""

REVIEW_WORD_COUNTS_SQL = f"""
WITH cur AS ({_CURRENT}),
w AS (SELECT stars, lower(unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+'))) AS word FROM cur),
n AS (SELECT stars, word, CAST(COUNT(*) AS BIGINT) AS occurrences FROM w GROUP BY ALL)
SELECT stars, CAST(rank AS INTEGER) AS rank, word, occurrences FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY stars ORDER BY occurrences DESC, word) AS rank FROM n
) WHERE rank <= 20
"""


def approx_near_duplicate_reviews(
    deliveries: DataFrame, min_words: int = 30, threshold: float = 0.8, bands: int = 26, rows: int = 12
) -> DataFrame:
    """Pairs of current reviews with at least ``min_words`` distinct words whose word sets have
    Jaccard index >= ``threshold``, found with banded MinHash and verified exactly."""
    # Taken from a list of one, so that a text is taken apart only once, not for the filter and again for its words.
    long_enough = F.filter(F.array(F.array_distinct(words("text"))), lambda ws: F.size(ws) >= min_words)
    r = current_reviews(deliveries, "text").select("review_id", F.explode(long_enough).alias("ws"))
    pairs = similar_set_pairs(r, "review_id", "ws", threshold, bands, rows)
    return pairs.select(
        F.col("id_a").alias("review_id_a"), F.col("id_b").alias("review_id_b"), F.col("similarity").cast("double")
    )


def run_review_vote_leaders_by_state(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return review_vote_leaders_by_state(_reviews(spark, root), _businesses(spark, root), k)


def run_business_rating_drift(spark: SparkSession, root: str) -> DataFrame:
    return business_rating_drift(_reviews(spark, root), _businesses(spark, root))


def run_approx_near_duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    return approx_near_duplicate_reviews(_reviews(spark, root))

REVIEW_VOTE_LEADERS_BY_STATE_SQL = f"""
WITH cur AS ({_CURRENT}), b AS ({_UNIQUE_BUSINESSES}),
j AS (SELECT b.state, cur.review_id, cur.business_id, cur.useful, cur.stars FROM cur JOIN b USING (business_id)
      WHERE b.state IS NOT NULL)
SELECT state, CAST(rank AS INTEGER) AS rank, review_id, business_id, useful, stars FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY state ORDER BY useful DESC NULLS LAST, review_id) AS rank FROM j
) WHERE rank <= 3
"""

BUSINESS_RATING_DRIFT_SQL = f"""
WITH cur AS (SELECT *, {_DAY.format(c="date")} AS day FROM ({_CURRENT})),
last AS (SELECT MAX(day) AS latest FROM cur),
r AS (SELECT business_id, COUNT(*) AS n, AVG(stars) AS m FROM cur, last
      WHERE day > latest - INTERVAL 730 DAY AND day <= latest GROUP BY business_id),
b AS ({_UNIQUE_BUSINESSES})
SELECT b.business_id, b.stars AS stated_stars, CAST(COALESCE(r.n, 0) AS BIGINT) AS recent_reviews,
       r.m AS recent_mean_stars, r.m - b.stars AS drift
FROM b LEFT JOIN r USING (business_id)
"""
