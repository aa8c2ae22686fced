"""Iterative graph algorithms over vertex and edge DataFrames.

Each iteration is a join plus an aggregation. The lineage is cut with
``checkpoint()`` every iteration (written to the folder named by
``spark.checkpoint.dir``), so plans stay small and a lost executor only
recomputes the current step.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from civitas.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def _numbered(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct vertices with a whole number ``n`` each, and the edges between these numbers.

    Each iteration shuffles the edges, and numbers are far smaller there than ids of text.
    """
    ids = vertices.select("id").distinct().withColumn("n", F.monotonically_increasing_id()).checkpoint()
    for end in ("src", "dst"):
        edges = edges.join(ids.select(F.col("id").alias(end), F.col("n").alias(f"_{end}")), end).drop(end)
    return ids, edges.select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).checkpoint()


def connected_components(vertices: DataFrame, edges: DataFrame, max_iterations: int = 200) -> DataFrame:
    """(id, component, size): each vertex labelled with the smallest id of its connected component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (direction ignored).
    Labels start as the vertex's own number; each round takes the smallest label
    among a vertex and its neighbours, then jumps each label to its own label
    (pointer jumping), which shortens long chains. At the fixed point every
    vertex holds its component's smallest number, which stands for the smallest id.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    ids, edges = _numbered(vertices, edges)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = ids.select(F.col("n").alias("id"), F.col("n").alias("label")).distinct().checkpoint()
    for round_no in range(1, max_iterations + 1):
        offered = both.join(labels.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "label")
        offered = offered.groupBy("id").agg(F.min("label").alias("offered"))
        lowest = labels.join(offered, "id", "left").select("id", F.least("label", "offered").alias("label"))
        jumped = (
            lowest.alias("v")
            .join(lowest.alias("p"), F.col("v.label") == F.col("p.id"), "left")
            .select(F.col("v.id").alias("id"), F.least(F.col("v.label"), F.coalesce(F.col("p.label"), F.col("v.label"))).alias("label"))
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old")).count()
        labels = jumped
        log.info("components round %d: %d labels changed", round_no, changed)
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_iterations} rounds")
    named = ids.join(labels.withColumnRenamed("id", "n"), "n").select("id", "label")
    components = named.groupBy("label").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size"))
    return named.join(components, "label").select("id", "component", "size")


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
) -> DataFrame:
    """(id, score): PageRank of a directed graph, iterated until the summed absolute change < ``tolerance``.

    Each vertex passes ``damping`` of its score equally along its out-edges;
    vertices without out-edges spread ``damping`` of theirs over all vertices;
    every vertex also receives ``(1 - damping) / N``. Scores sum to 1.
    ``edges`` must be distinct (src, dst) pairs between vertices, without self-loops.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    ids, edges = _numbered(vertices, edges)
    n = ids.count()
    if n == 0:
        return ids.select("id", F.lit(None).cast("double").alias("score"))
    out_degree = edges.groupBy(F.col("src").alias("n")).agg(F.count(F.lit(1)).alias("out"))
    state = ids.select("n").join(out_degree, "n", "left").select("n", "out", F.lit(1.0 / n).alias("score")).checkpoint()
    dangling_mass = state.agg(F.sum(F.when(F.col("out").isNull(), F.col("score")))).first()[0] or 0.0
    base = (1.0 - damping) / n
    for step in range(1, max_iterations + 1):
        received = (
            edges.join(state.select(F.col("n").alias("src"), (F.col("score") / F.col("out")).alias("passed")), "src")
            .groupBy(F.col("dst").alias("n"))
            .agg(F.sum("passed").alias("received"))
        )
        nxt = (
            state.join(received, "n", "left")
            .select(
                "n", "out",
                (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("received"), F.lit(0.0)) + F.lit(dangling_mass / n))).alias("score"),
                F.col("score").alias("previous"),
            )
            .checkpoint()
        )
        stats = nxt.agg(
            F.sum(F.abs(F.col("score") - F.col("previous"))).alias("change"),
            F.sum(F.when(F.col("out").isNull(), F.col("score"))).alias("dangling_mass"),
        ).first()
        state = nxt.drop("previous")
        dangling_mass = stats["dangling_mass"] or 0.0
        log.info("pagerank step %d: change %.3e", step, stats["change"])
        if stats["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"pagerank did not converge in {max_iterations} steps")
    return ids.join(state, "n").select("id", "score")
