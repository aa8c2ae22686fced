"""Analyses of reviewers: elite years, join cohorts, compliments and the friend lists.

Reviewer records may repeat a user as exact copies, so each analysis starts
from one row per user_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.functions.dates import parse_date_text
from civitas.functions.numbers import safe_ratio
from civitas.operators.graph import connected_components, pagerank
from civitas.operators.dedup import distinct_by_key
from civitas.operators.topk import top_k
from civitas.schemas import COMPLIMENT_COLUMNS
from civitas.sources import tables


def unique_users(records: DataFrame, *columns: str) -> DataFrame:
    cols = ["user_id", *[c for c in columns if c != "user_id"]]
    return distinct_by_key(records.select(*cols), "user_id")


def elite_by_year(records: DataFrame) -> DataFrame:
    """Number of users listing each elite year (a year listed twice by a user counts once)."""
    u = unique_users(records, "elite")
    years = u.select("user_id", F.explode(F.array_distinct("elite")).alias("year")).where(F.col("year").isNotNull())
    return years.groupBy("year").agg(F.count(F.lit(1)).alias("elite_users")).orderBy("year")


def user_cohorts(records: DataFrame) -> DataFrame:
    """Users by the calendar year they joined: size, mean average rating, mean review count, elite share."""
    u = unique_users(records, "member_since", "average_stars", "review_count", "elite")
    u = u.withColumn("cohort", F.year(parse_date_text("member_since"))).where(F.col("cohort").isNotNull())
    return u.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("average_stars").alias("avg_average_stars"),
        F.avg("review_count").alias("avg_review_count"),
        safe_ratio(F.count_if(F.coalesce(F.size("elite"), F.lit(0)) > 0), F.count(F.lit(1))).alias("elite_share"),
    )


def compliment_totals(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most compliments of all kinds together, ties by user_id."""
    u = unique_users(records, "name", *COMPLIMENT_COLUMNS)
    total = sum((F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in COMPLIMENT_COLUMNS), F.lit(0).cast("long"))
    scored = u.select("user_id", "name", total.alias("total_compliments"))
    ranked = top_k(scored, [F.desc("total_compliments"), F.asc("user_id")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "user_id", "name", "total_compliments")


def friend_edges(records: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """(user_id, friend_id): each user's distinct non-null listed friends other than itself.

    ``users`` may pass the already deduplicated (user_id, friends) rows.
    """
    u = users if users is not None else unique_users(records, "friends")
    return u.select("user_id", F.explode(F.array_distinct("friends")).alias("friend_id")).where(
        F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id"))
    )


def friend_degree(records: DataFrame) -> DataFrame:
    """Per user: friends listed, listed friends that exist as users, and friendships listed from both sides."""
    with_friends = unique_users(records, "friends")
    users = with_friends.select("user_id")
    edges = friend_edges(records, with_friends)
    known = users.withColumnRenamed("user_id", "friend_id").withColumn("_known", F.lit(1))
    reverse = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"), F.lit(1).alias("_mutual"))
    flagged = edges.join(known, "friend_id", "left").join(reverse, ["user_id", "friend_id"], "left")
    per_user = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friends_listed"),
        F.count("_known").alias("known_friends"),
        F.count("_mutual").alias("mutual_friends"),
    )
    out = users.join(per_user, "user_id", "left")
    return out.select(
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("friends_listed", "known_friends", "mutual_friends")],
    )


def _users(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.REVIEWER_RECORDS)


def run_elite_by_year(spark: SparkSession, root: str) -> DataFrame:
    return elite_by_year(_users(spark, root))


def run_user_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return user_cohorts(_users(spark, root))


def run_compliment_totals(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return compliment_totals(_users(spark, root), k)


def run_friend_degree(spark: SparkSession, root: str) -> DataFrame:
    return friend_degree(_users(spark, root))


# Reference SQL (DuckDB dialect, source tables as views).
_UNIQUE_USERS = "SELECT DISTINCT ON (user_id) * FROM reviewer_records"
_DATE = "COALESCE(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d'))"

ELITE_BY_YEAR_SQL = f"""
WITH u AS ({_UNIQUE_USERS}),
y AS (SELECT DISTINCT user_id, unnest(elite) AS year FROM u)
SELECT year, CAST(COUNT(*) AS BIGINT) AS elite_users FROM y WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""

USER_COHORTS_SQL = f"""
WITH u AS ({_UNIQUE_USERS})
SELECT CAST(year({_DATE.format(c="member_since")}) AS INTEGER) AS cohort, CAST(COUNT(*) AS BIGINT) AS users,
       AVG(average_stars) AS avg_average_stars, AVG(review_count) AS avg_review_count,
       CAST(COUNT(*) FILTER (WHERE len(COALESCE(elite, [])) > 0) AS DOUBLE) / COUNT(*) AS elite_share
FROM u WHERE {_DATE.format(c="member_since")} IS NOT NULL GROUP BY 1
"""

COMPLIMENT_TOTALS_SQL = f"""
WITH u AS ({_UNIQUE_USERS}),
t AS (SELECT user_id, name, CAST({" + ".join(f"COALESCE({c}, 0)" for c in COMPLIMENT_COLUMNS)} AS BIGINT) AS total_compliments FROM u)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_compliments DESC, user_id) AS INTEGER) AS rank, user_id, name, total_compliments
FROM t ORDER BY rank LIMIT 10
"""

FRIEND_DEGREE_SQL = f"""
WITH u AS ({_UNIQUE_USERS}),
e AS (SELECT DISTINCT user_id, f AS friend_id FROM u, unnest(u.friends) AS x(f) WHERE f IS NOT NULL AND f <> user_id),
d AS (
  SELECT e.user_id, COUNT(*) AS friends_listed,
         COUNT(*) FILTER (WHERE e.friend_id IN (SELECT user_id FROM u)) AS known_friends,
         COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM e r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)) AS mutual_friends
  FROM e GROUP BY e.user_id
)
SELECT u.user_id, CAST(COALESCE(d.friends_listed, 0) AS BIGINT) AS friends_listed,
       CAST(COALESCE(d.known_friends, 0) AS BIGINT) AS known_friends,
       CAST(COALESCE(d.mutual_friends, 0) AS BIGINT) AS mutual_friends
FROM u LEFT JOIN d USING (user_id)
"""


def known_friend_edges(records: DataFrame) -> DataFrame:
    """(src, dst) for each distinct listed friend that is itself a user, self-references excluded."""
    with_friends = unique_users(records, "friends")
    users = with_friends.select(F.col("user_id").alias("dst"))
    edges = friend_edges(records, with_friends)
    return edges.select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst")).join(users, "dst")


def friend_components(records: DataFrame) -> DataFrame:
    """Friendship communities: each user's connected component (its smallest user_id) and its size.

    Friendships are undirected; one side listing the other suffices.
    """
    vertices = unique_users(records).select(F.col("user_id").alias("id"))
    comps = connected_components(vertices, known_friend_edges(records))
    return comps.select(
        F.col("id").alias("user_id"), F.col("component").alias("component_id"), F.col("size").cast("long").alias("component_size")
    )


def friend_influence_rank(records: DataFrame) -> DataFrame:
    """PageRank of users over the directed friend graph (u -> f when u lists f)."""
    vertices = unique_users(records).select(F.col("user_id").alias("id"))
    scores = pagerank(vertices, known_friend_edges(records))
    return scores.select(F.col("id").alias("user_id"), "score")


def run_friend_components(spark: SparkSession, root: str) -> DataFrame:
    return friend_components(_users(spark, root))


def run_friend_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    return friend_influence_rank(_users(spark, root))
