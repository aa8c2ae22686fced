"""Erase users on request from stored tables: their records, their reviews and their place in friends lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from civitas.plans.warehouse import Warehouse, begin_run

USER_TABLES = ("users", "reviews")


def without_friends(users: DataFrame, requested: DataFrame) -> DataFrame:
    """``users`` with requested ids taken out of ``friends``, and ``_changed``, which tells whose list lost an entry.

    What remains keeps its order, nulls and repeats; a list emptied this way stays as an empty list.
    """
    listed = users.select(F.col("user_id").alias("_id"), F.explode(F.array_distinct("friends")).alias("friend"))
    found = listed.join(requested.withColumnRenamed("user_id", "friend"), "friend", "left_semi").groupBy("_id").agg(F.collect_set("friend").alias("_gone"))
    rows = users.join(found, F.col("user_id").eqNullSafe(F.col("_id")), "left")
    stays = lambda friend: ~F.coalesce(F.array_contains("_gone", friend), F.lit(False))
    # Records of one user may hold different lists, so each list is judged by itself.
    kept = F.when(F.col("_gone").isNull(), F.col("friends")).otherwise(F.filter("friends", stays))
    changed = F.coalesce(F.size(kept) < F.size("friends"), F.lit(False))
    return rows.select(*[kept.alias(c) if c == "friends" else F.col(c) for c in users.columns], changed.alias("_changed"))


def erase_users(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase every ``user_id`` in ``requests`` from the published tables ``users`` and ``reviews``.

    Returns, for each table, the rows removed, the remaining rows whose friends list lost an entry, and the rows that
    remain. Both tables are written anew and published together, so a failed run leaves them as they were. Unknown ids
    are ignored, and erasing again changes nothing. The warehouse must hold no other tables. Earlier runs keep
    their files until the deployment deletes them.
    """
    requested = requests.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    before = {name: warehouse.table(name) for name in USER_TABLES}
    wh, run_id = begin_run(warehouse.spark, warehouse.root)
    counts = []
    for name, rows in before.items():
        kept = rows.join(requested, "user_id", "left_anti").select(*rows.columns)
        kept = without_friends(kept, requested) if name == "users" else kept.withColumn("_changed", F.lit(False))
        seen = Observation()
        wh.stage(run_id, name, kept.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if("_changed").alias("changed")).drop("_changed"))
        counts.append((name, rows.count() - seen.get["rows"], seen.get["changed"], seen.get["rows"]))
    wh.commit(run_id)
    return wh.spark.createDataFrame(counts, "table_name string, removed_rows bigint, changed_rows bigint, remaining_rows bigint")
