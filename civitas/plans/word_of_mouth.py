"""What reviewers say and whom they follow: telling words by category, and visits after friends' visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civitas.functions.dates import calendar_date
from civitas.functions.text import normalized_categories, words
from civitas.operators.joins import spread_join
from civitas.operators.topk import top_k_per_group
from civitas.plans.businesses import unique_businesses
from civitas.plans.reviews import current_reviews
from civitas.sources import tables


def praise_and_complaints(deliveries: DataFrame, records: DataFrame, k: int = 10) -> DataFrame:
    """Per category: the ``k`` words that lean most to good reviews ('praise') and to bad ones ('complaint').

    A word's lean is the share of good reviews (4 stars or more) that hold it minus the share of bad ones (2 or fewer).
    Reviews meet their categories before their texts are taken apart, so words are summed by category where they are
    read, and as few rows travel as there are words in each category.
    """
    reviews = current_reviews(deliveries, "business_id", "stars", "text").where("stars >= 4 OR stars <= 2")
    categories = unique_businesses(records, "categories").select("business_id", normalized_categories("categories").alias("categories"))
    judged = spread_join(reviews, categories, "business_id", "review_id", "inner").withColumn("is_good", F.col("stars") >= 4)
    good, bad = F.count_if("is_good"), F.count_if(~F.col("is_good"))
    totals = judged.select(F.explode("categories").alias("category"), "is_good").groupBy("category").agg(good.alias("n_good"), bad.alias("n_bad"))
    held = judged.select("categories", "is_good", F.explode(F.array_distinct(words("text"))).alias("word"))
    counts = held.select(F.explode("categories").alias("category"), "word", "is_good").groupBy("category", "word").agg(good.alias("good_reviews"), bad.alias("bad_reviews"))
    leaning = spread_join(counts, totals.where("n_good > 0 AND n_bad > 0"), "category", "word", "inner")
    # Within a category, leans over the common denominator n_good * n_bad compare exactly.
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    leaning = leaning.withColumn("_lean", whole("good_reviews") * whole("n_bad") - whole("bad_reviews") * whole("n_good")).where("_lean <> 0")
    leaning = leaning.withColumn("side", F.when(F.col("_lean") > 0, "praise").otherwise("complaint"))
    ranked = top_k_per_group(leaning, ["category", "side"], [F.desc(F.abs("_lean")), F.asc("word")], k, spread_by="word")
    return ranked.select(
        "category", "side", F.col("rank").cast("int").alias("rank"), "word", "good_reviews", "bad_reviews",
        (F.col("good_reviews") / F.col("n_good") - F.col("bad_reviews") / F.col("n_bad")).alias("lean"),
    )


def friends_reviewed_first(reviewer_records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per user: reviews, those of a business that a friend had reviewed on an earlier day, and the mean gap in stars.

    The gap is the difference between a review's stars and the mean stars of all friends' earlier reviews. Friends are
    looked up for the businesses a user reviewed, never all that friends reviewed, and each friend's earlier reviews are
    summed before they reach the user, so a much-listed friend with very many reviews doesn't multiply them. Reviews
    without a readable date are ignored.
    """
    reviews = current_reviews(deliveries, "user_id", "business_id", "stars", "date").withColumn("day", F.unix_date(calendar_date("date"))).where("day IS NOT NULL AND user_id IS NOT NULL")
    listed = reviewer_records.groupBy("user_id").agg(F.max(F.size("friends")).alias("listed"))
    totals = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews")).join(listed, "user_id")

    # One shuffle by visit serves the user's side, the friends' side and the join of both.
    visit = ["user_id", "business_id", "day"]
    days = reviews.where("business_id IS NOT NULL").select(*visit, "stars").repartition(*visit).groupBy(*visit, "stars").agg(F.count(F.lit(1)).alias("n"))

    # Users behind over a thousandth of all friends to look up, so fewer than a thousand users.
    asking = totals.select("user_id", (F.col("reviews") * F.col("listed")).alias("asks")).where("asks > 0")
    busy = asking.crossJoin(asking.agg(F.sum("asks").alias("all_asks"))).where("asks * 1000 > all_asks")
    users = reviewer_records.select("user_id", "friends").dropDuplicates(["user_id"])
    friends = F.filter(F.array_distinct("friends"), lambda f: f.isNotNull() & (f != F.col("user_id")))
    # A visit with two different ratings asks twice, which leaves the friends' mean as it is.
    asked = spread_join(days.select(*visit), users.select("user_id", friends.alias("friends")), "user_id", "business_id", "inner", hot=busy).select(*visit, F.explode("friends").alias("friend"))
    theirs = days.select(F.col("user_id").alias("friend"), "business_id", "day", F.col("n").alias("friend_n"), (F.col("n") * F.col("stars")).alias("friend_stars"))

    # A friend's reviews of one business and the visits of those who list the friend, in the order of days.
    before = Window.partitionBy("friend", "business_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    rows = asked.unionByName(theirs, allowMissingColumns=True).withColumns({"seen": F.sum("friend_n").over(before), "seen_stars": F.sum("friend_stars").over(before)})
    earlier = rows.where("user_id IS NOT NULL AND seen IS NOT NULL").groupBy(*visit).agg(F.sum("seen").alias("seen"), F.sum("seen_stars").alias("seen_stars"))
    # An inner join would add filters to its side of ``days``, which then couldn't share the shuffle.
    own = days.join(earlier, visit, "left")
    gap = F.abs(F.col("stars") - F.col("seen_stars") / F.col("seen"))
    after = F.sum(F.when(F.col("seen").isNotNull(), F.col("n")))
    gaps = own.groupBy("user_id").agg(after.alias("after_friend"), (F.sum(gap * F.col("n")) / after).alias("mean_gap"))
    return totals.join(gaps, "user_id", "left").select("user_id", "reviews", F.coalesce("after_friend", F.lit(0)).alias("after_friend"), "mean_gap")


def run_praise_and_complaints(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return praise_and_complaints(tables.read_table(spark, root, tables.REVIEW_RECORDS), tables.read_table(spark, root, tables.BUSINESS_RECORDS), k)


def run_friends_reviewed_first(spark: SparkSession, root: str) -> DataFrame:
    return friends_reviewed_first(tables.read_table(spark, root, tables.REVIEWER_RECORDS), tables.read_table(spark, root, tables.REVIEW_RECORDS))


# Reference SQL (DuckDB dialect, source tables as views).
_CURRENT = """
SELECT * FROM review_records
QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY landed_at DESC) = 1
"""

PRAISE_AND_COMPLAINTS_SQL = f"""
WITH c AS (
  SELECT DISTINCT business_id, lower(regexp_replace(c, '^\\s+|\\s+$', '', 'g')) AS category
  FROM business_records, unnest(categories) AS u(c) WHERE regexp_replace(c, '^\\s+|\\s+$', '', 'g') <> ''
), r AS (
  SELECT category, review_id, stars >= 4 AS good, text FROM ({_CURRENT}) JOIN c USING (business_id) WHERE stars >= 4 OR stars <= 2
), t AS (
  SELECT category, COUNT(*) FILTER (WHERE good) AS g, COUNT(*) FILTER (WHERE NOT good) AS b FROM r GROUP BY category
), w AS (
  SELECT DISTINCT category, review_id, good, lower(unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+'))) AS word FROM r
), n AS (
  SELECT category, word, COUNT(*) FILTER (WHERE good) AS good_reviews, COUNT(*) FILTER (WHERE NOT good) AS bad_reviews
  FROM w GROUP BY category, word
), l AS (
  SELECT *, good_reviews * b - bad_reviews * g AS exact FROM n JOIN t USING (category) WHERE g > 0 AND b > 0
)
SELECT category, CASE WHEN exact > 0 THEN 'praise' ELSE 'complaint' END AS side,
       CAST(ROW_NUMBER() OVER (PARTITION BY category, exact > 0 ORDER BY ABS(exact) DESC, word) AS INTEGER) AS rank,
       word, good_reviews, bad_reviews, good_reviews / g - bad_reviews / b AS lean
FROM l WHERE exact <> 0 QUALIFY rank <= 10
"""

FRIENDS_REVIEWED_FIRST_SQL = f"""
WITH r AS (
  SELECT review_id, user_id, business_id, stars,
         CAST(COALESCE(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%Y-%m-%d')) AS DATE) AS day
  FROM ({_CURRENT})
), f AS (
  SELECT DISTINCT user_id, friend FROM reviewer_records, unnest(friends) AS u(friend) WHERE friend <> user_id
), gap AS (
  SELECT r.review_id, ABS(ANY_VALUE(r.stars) - AVG(o.stars)) AS gap
  FROM r JOIN f USING (user_id) JOIN r o ON o.user_id = f.friend AND o.business_id = r.business_id AND o.day < r.day
  GROUP BY r.review_id
)
SELECT user_id, COUNT(*) AS reviews, COUNT(gap) AS after_friend, AVG(gap) AS mean_gap
FROM r LEFT JOIN gap USING (review_id)
WHERE day IS NOT NULL AND user_id IN (SELECT user_id FROM reviewer_records) GROUP BY user_id
"""
