"""Connected components of links between rows, in rounds of grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civitas.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked id: ``id`` and ``component``, its smallest id.

    ``links`` has the ids ``a`` and ``b``; direction, repeats and links to oneself don't matter,
    and ids without a link to another are left out. Each round links all neighbours of an id to
    the smallest of them, larger neighbours first and then smaller ones, until every id is
    linked to its component's smallest alone. Rounds grow with the logarithm of a component.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = staged(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = staged(small.unionAll(lowest.withColumnRenamed("low", "b")).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(links.select("b", "b").distinct())
