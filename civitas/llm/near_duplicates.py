"""Near-duplicate documents: MinHash bands propose, sequential Bayesian tests prune, full sets decide.

Texts with equal sets of word shingles count as one. Texts that agree in a whole band of
MinHash values are candidates. Candidates are compared a batch of values at a time, and a pair
is dropped as soon as it is almost surely less similar than asked for. The sets themselves
decide on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.llm.components import connected_components
from civitas.llm.staging import staged
from civitas.llm.texts import NOT_SPACE, TextGroup, find_words, mix, run_hashes, text_groups
from civitas.sources.tables import read_table


@dataclass(frozen=True)
class Similarity:
    """What counts as near, and how carefully candidates are sought."""

    #: Words in a shingle.
    words: int = 5
    #: Least percentage of the shingles of two texts that both share.
    percent: int = 80
    #: Values in a band and number of bands. A pair at 80 % escapes all bands once in 20,000.
    rows: int = 5
    bands: int = 25
    #: The chance at which a pair is dropped although it is similar enough.
    miss: float = 1e-6


#: Most texts and shingles of candidates that one task compares with as many others.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 1_000_000


@lru_cache(maxsize=4)
def _multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(group: TextGroup, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of hashed shingles of each text, in a row, and where each begins.

    A shingle is ``length`` words in a row, or all words of a shorter text.
    """
    words = find_words(group, NOT_SPACE, True)
    hashes, first = run_hashes(words, length)
    rows = [words.row[first]]
    parts = [hashes]
    n_words = np.diff(words.bounds)
    for n in range(1, length):
        short = np.flatnonzero(n_words == n)
        if len(short):
            whole, first = run_hashes(words, n)
            own = np.searchsorted(first, words.bounds[short])
            parts.append(mix(whole[own] + np.uint64(n)))
            rows.append(short)
    hashes, rows = np.concatenate(parts), np.concatenate(rows)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(group) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values of each set; sets are not empty."""
    result = np.empty((len(bounds) - 1, n), np.uint32)
    product = np.empty_like(hashes)
    for i, factor in enumerate(_multipliers(n)):
        np.multiply(hashes, factor, out=product)
        result[:, i] = np.minimum.reduceat(product, bounds[:-1]) >> np.uint64(32)
    return result


@lru_cache(maxsize=4)
def least_matches(like: Similarity) -> tuple[int, ...]:
    """After each band of values, the fewest equal ones at which a pair stays in the test.

    With k of n values equal and all similarities alike at first, the similarity follows a
    beta distribution; a pair goes if its chance of reaching ``percent`` is below ``miss``.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    near = grid >= like.percent / 100
    needed = []
    for n in range(like.rows, like.rows * like.bands + 1, like.rows):
        for k in range(n + 1):
            density = np.exp(k * np.log(grid) + (n - k) * np.log1p(-grid) + lgamma(n + 2) - lgamma(k + 1) - lgamma(n - k + 1))
            if density[near].sum() / density.sum() >= like.miss:
                break
        needed.append(k)
    return tuple(needed)


def _facts(like: Similarity):
    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = mix(np.arange(like.bands, dtype=np.uint64) + np.uint64(77))
        for batch in batches:
            for group in text_groups(batch.column("text")):
                hashes, bounds = shingle_sets(group, like.words)
                n = np.diff(bounds)
                some = np.flatnonzero(n)
                kind, keys = np.zeros(len(group), np.uint64), np.zeros((len(group), like.bands), np.uint64)
                if len(some):
                    starts = np.append(bounds[some], len(hashes))
                    values = signatures(hashes, starts, like.rows * like.bands).astype(np.uint64).reshape(len(some), like.bands, like.rows)
                    key = np.broadcast_to(band, (len(some), like.bands)).copy()
                    for i in range(like.rows):
                        key = mix(key ^ values[:, :, i])
                    keys[some] = key
                    kind[some] = np.add.reduceat(mix(hashes ^ np.uint64(0xABCDEF)), starts[:-1])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(group) + 1, dtype=np.int32) * like.bands), pa.array(keys.view(np.int64).ravel()))
                columns = [batch.column("doc_id").slice(group.first, len(group)), pa.array(n), pa.array(kind.view(np.int64), mask=n == 0), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "kind", "bands"])

    return facts


def _sets(like: Similarity):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text")):
                hashes, bounds = shingle_sets(group, like.words)
                packed = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                own = batch.slice(group.first, len(group))
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("cluster"), own.column("parts"), packed], ["doc_id", "cluster", "parts", "shingles"])

    return sets


def _near_pairs(values: np.ndarray, left: np.ndarray, right: np.ndarray, like: Similarity) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of ``left``, the later ones of ``right`` that pass the sequential test."""
    needed = least_matches(like)
    for i in left:
        others = right[right > i] if left is right else right
        equal = np.zeros(len(others), np.int32)
        for step, least in enumerate(needed):
            batch = slice(step * like.rows, (step + 1) * like.rows)
            equal += (values[others, batch] == values[i, batch]).sum(axis=1)
            stay = equal >= least
            others, equal = others[stay], equal[stay]
            if not len(others):
                break
        if len(others):
            yield i, others


def _links(like: Similarity):
    """Links between the texts of two parts of a cluster, or within one: enough of them to connect what is linked."""

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, side = table["doc_id"].to_numpy(), table["side"].to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]]
        sizes = np.array([len(x) for x in sets])
        starts = np.cumsum(sizes) - sizes
        hashes = np.concatenate(sets)
        values = signatures(hashes, np.append(starts, len(hashes)), like.rows * like.bands)
        known, number = np.unique(hashes, return_inverse=True)
        group, held, found = np.arange(len(ids)), np.zeros(len(known), bool), []
        left = np.flatnonzero(side == 0)
        for i, others in _near_pairs(values, left, left if side.max() == 0 else np.flatnonzero(side == 1), like):
            others = others[group[others] != group[i]]
            if not len(others):
                continue
            own = slice(starts[i], starts[i] + sizes[i])
            held[number[own]] = True
            both = np.array([held[number[starts[j] : starts[j] + sizes[j]]].sum() for j in others])
            held[number[own]] = False
            for j in others[100 * both >= like.percent * (sizes[i] + sizes[others] - both)]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    found.append((ids[i], ids[j]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def near_duplicates(documents: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """The group of near copies of each row of ``documents`` (``doc_id``, ``text``).

    Two texts are linked if they share ``percent`` of all their shingles, words being compared
    without ASCII case. Returns one row for each row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` it is linked to, directly or not, or its own) and ``kept``, true for
    that smallest one. Null texts and texts without words are linked with nothing and kept. Rows
    with one ``doc_id`` are kept or not together.

    Groups of candidates are compared in parts of bounded size, each pair of parts by a task of its own.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    facts = staged(texts.mapInArrow(_facts(like), "doc_id long, n_shingles long, kind long, bands array<long>"), "shingles")
    kinds = staged(facts.where("kind is not null").groupBy("kind").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n")), "kinds")
    keys = kinds.select("first", F.explode("bands").alias("key"))
    lowest = keys.groupBy("key").agg(F.min("first").alias("low"), F.count("*").alias("n")).where("n > 1").select("key", "low")
    clusters = connected_components(keys.join(lowest, "key").select(F.col("first").alias("a"), F.col("low").alias("b")))
    sized = clusters.join(kinds.select(F.col("first").alias("id"), "n"), "id")
    parts = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    members = staged(sized.join(sized.groupBy("component").agg(parts.alias("parts")), "component").select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"), "parts"), "clusters")
    sets = texts.join(members, "doc_id").mapInArrow(_sets(like), "doc_id long, cluster long, parts int, shingles binary")
    part, other = F.pmod(F.hash("doc_id"), F.col("parts")), F.col("other")
    placed = sets.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("doc_id", "cluster", F.least("part", other).alias("one"), F.greatest("part", other).alias("two"), (F.col("part") > other).cast("int").alias("side"), "shingles")
    links = placed.groupBy("cluster", "one", "two").applyInArrow(_links(like), "a long, b long")
    groups = connected_components(links)
    named = kinds.select("kind", "first").join(groups.withColumnRenamed("id", "first"), "first", "left").select("kind", F.coalesce("component", "first").alias("component_id"))
    found = facts.drop("bands").join(named, "kind", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents below ``root`` that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), Similarity(words=3, percent=85))
