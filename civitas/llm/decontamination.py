"""Benchmark decontamination: one automaton over all test items finds their passages in documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.llm.texts import WORD_BYTES, find_words, text_groups
from civitas.sources.tables import read_table

WINDOW = 10
#: Most bytes of benchmark text that one automaton holds; about fifty times as much memory.
AUTOMATON_BYTES = 2 << 20

#: Lower-cases A-Z and turns every byte that isn't part of a word into a space.
_NORMAL = bytes(ord(chr(b).lower()) if b < 128 else b for b in range(256)).translate(bytes(b if b in WORD_BYTES else 32 for b in range(256)))

HITS = "doc_id long, n_words long, hit_words array<int>, items array<string>, passages array<struct<start:int,end:int>>"


def _normalised(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def _automaton(items: Iterable[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """All windows of the items as patterns; each knows its length, its words and its items.

    Bytes become characters of the same code, so that both sides are one byte a character.
    """
    found = defaultdict(set)
    for item, text in items:
        words = _normalised(text.encode())
        for i in range(max(1, len(words) - window + 1)) if words else ():
            found[b" %b " % b" ".join(words[i : i + window])].add(item)
    automaton = ahocorasick.Automaton()
    for pattern, of in found.items():
        automaton.add_word(pattern.decode("latin-1"), (len(pattern), pattern.count(b" ") - 1, sorted(of)))
    if found:
        automaton.make_automaton()
    return automaton


def _passages(text: str, hit: np.ndarray) -> list[dict]:
    """Runs of hit words as character offsets in the original text."""
    group = next(text_groups(pa.array([text])))
    words = find_words(group, WORD_BYTES, True)
    characters = np.concatenate([[0], np.cumsum((group.data & 0xC0) != 0x80)])
    breaks = np.flatnonzero(np.diff(hit) > 1)
    first, last = hit[np.concatenate([[0], breaks + 1])], hit[np.append(breaks, len(hit) - 1)]
    return [{"start": int(a), "end": int(b)} for a, b in zip(characters[words.starts[first]], characters[words.ends[last]])]


def _scan(items: list[tuple[str, str]], window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items, window)
        for batch in batches:
            rows = {"n_words": [], "hit_words": [], "items": [], "passages": []}
            for value in batch.column("text"):
                text = value.as_py() or ""
                words = _normalised(text.encode())
                line = b" %b " % b" ".join(words)
                hits = list(automaton.iter(line.decode("latin-1"))) if len(automaton) else []
                hit = np.empty(0, np.int64)
                if hits:
                    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
                    starts = np.searchsorted(spaces, [end - length + 1 for end, (length, _, _) in hits])
                    hit = np.unique(np.concatenate([np.arange(at, at + n) for at, (_, (_, n, _)) in zip(starts, hits)]))
                rows["n_words"].append(len(words))
                rows["hit_words"].append(hit)
                rows["items"].append(sorted({item for _, (_, _, of) in hits for item in of}))
                rows["passages"].append(_passages(text, hit) if hits else [])
            kinds = {"n_words": pa.int64(), "hit_words": pa.list_(pa.int32()), "items": pa.list_(pa.string()), "passages": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | {k: pa.array(v, kinds[k]) for k, v in rows.items()})

    return scan


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document stand in passages of ``benchmark`` (``item_id``, ``text``).

    A passage is ``window`` consecutive words of an item, or a whole shorter item; words are
    compared without ASCII case and punctuation. Returns one row for each ``doc_id`` of
    ``documents`` (``doc_id``, ``text``): ``n_words``, ``hit_words`` (places from 0), ``items``
    and ``passages`` (character offsets in the original text).

    An item without an id is listed as an empty string; null texts have no words. Rows with one
    ``doc_id`` count as one document. A benchmark of over ``AUTOMATON_BYTES`` is scanned for in
    parts of about that size, each with its own automaton and pass over the documents.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = 1 + size // AUTOMATON_BYTES
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        hits = texts.mapInArrow(_scan([tuple(row) for row in own.collect()], window), HITS)
        found = hits if found is None else found.unionAll(hits)
    together = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), together("hit_words"), together("items"), together("passages"))


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document below ``root`` stands in the benchmark, and in which items."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
