"""Line-first cleaning: judge every line, drop the failing ones, reject documents that lose too much."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.llm.texts import BASE, NOT_SPACE, TextGroup, Words, byte_table, find_words, mix, run_hashes, span_hashes, sums_by_row, text_groups, word_spans
from civitas.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
#: Last bytes of . ! ? : ; , " ' ) ] } and of the non-ASCII … ” ’ » 。 ！ ？
SENTENCE_ENDS = b".!?:;,\"')]}\xa6\x9d\x99\xbb\x82\x81\x9f"
NAVIGATION = b"|>"

#: Wording of page furniture. A short line that holds one of these fails.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "forgot password",
    "lorem ipsum", "privacy policy", "sign up", "skip to content", "subscribe to", "terms of service", "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules, and the share of words a document may lose."""

    #: Symbols per word above which a line is markup or junk.
    max_symbols: float = 0.2
    #: Share of a line's ASCII letters that may be capitals, for lines of ``long_line`` words or more.
    max_capitals: float = 0.6
    #: Share of ``|`` and ``>`` among a line's words above which it is a menu.
    max_navigation: float = 0.2
    #: Share of a line's words that repeat the word before them.
    max_repeats: float = 0.3
    #: Lines with fewer words may hold a heading; longer ones must end as a sentence does somewhere.
    long_line: int = 10
    #: Lines with boilerplate wording fail up to this many words.
    boilerplate_line: int = 30
    #: Largest share of a document's words that failing lines may hold.
    max_lost: float = 0.3


RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_lines long, n_failed_lines long, n_lost_words long"
)


def _phrases() -> np.ndarray:
    """Hashes of the boilerplate phrases, each of two or three words, as :func:`run_hashes` makes them."""
    hashes = []
    for phrase in BOILERPLATE:
        group = next(text_groups(pa.array([phrase])))
        words = find_words(group, NOT_SPACE, True)
        hashes.append(run_hashes(words, len(words.row))[0][0])
    return np.array(hashes, np.uint64)


def _repeated_words(words: Words) -> np.ndarray:
    """Per row, how many words lie in a three-word window that its text holds twice or more."""
    windows, first = run_hashes(words, 3)
    if not len(first):
        return np.zeros(len(words.bounds) - 1, np.int64)
    order = np.argsort(keys := windows ^ mix(words.row[first].astype(np.uint64)))
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    twice = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    covered = np.zeros(len(words.row), bool)
    at = first[order[twice]]
    for i in range(3):
        covered[at + i] = True
    return sums_by_row(covered, words.bounds)


def _failed_lines(group: TextGroup, words: Words, starts: np.ndarray, ends: np.ndarray, rules: LineRules, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each line breaks a rule, and its number of words."""
    at = np.searchsorted(words.starts, np.append(starts, len(group.data)))
    n = np.diff(at)
    count = lambda member: sums_by_row(member, np.append(starts, len(group.data)))
    upper = count((group.data >= 65) & (group.data <= 90))
    lower = count((group.data >= 97) & (group.data <= 122))
    repeats = np.zeros(len(words.row), bool)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    marks = np.zeros(len(words.row), bool)
    if len(words.row):
        marks = byte_table(SENTENCE_ENDS)[group.data[words.ends - 1]]
    boilerplate = np.zeros(len(words.row), bool)
    folded = replace(words, hashes=span_hashes(group.data, words.starts, words.ends, True))
    for length in (2, 3):
        hashes, first = run_hashes(folded, length)
        boilerplate[first] |= np.isin(hashes, phrases)
    in_line = lambda member: sums_by_row(member, at)
    long = n >= rules.long_line
    failed = count(byte_table(SYMBOLS)[group.data]) > rules.max_symbols * n
    failed |= long & (in_line(marks) == 0)
    failed |= long & (upper > rules.max_capitals * (upper + lower)) & (upper > n)
    failed |= (n > 2) & (count(byte_table(NAVIGATION)[group.data]) > rules.max_navigation * n)
    failed |= long & (in_line(repeats) > rules.max_repeats * n)
    failed |= (n <= rules.boilerplate_line) & (in_line(boilerplate) > 0)
    return failed & (n > 0), n


def _judge(group: TextGroup, rules: LineRules, phrases: np.ndarray) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The figures of each text of ``group``; starts, ends and rows of its failing lines."""
    words = find_words(group, NOT_SPACE, False)
    n_words = np.diff(words.bounds)
    in_word = byte_table(NOT_SPACE)[group.data]
    starts, ends = word_spans(group.data != 10, group.bounds)
    row = np.searchsorted(group.bounds, starts, "right") - 1
    lines = np.searchsorted(starts, group.bounds)
    failed, n = _failed_lines(group, words, starts, ends, rules, phrases)
    hashes = span_hashes(group.data, starts, ends, False) * np.uint64(BASE) ^ mix(row.astype(np.uint64))
    again = n > 0
    filled = np.flatnonzero(again)
    again[filled[np.unique(hashes[filled], return_index=True)[1]]] = False
    repeated = _repeated_words(words)
    lost = sums_by_row(np.where(failed, n, 0), lines)
    base_failed = (n_words < 50) | (100 * repeated > 50 * n_words)
    figures = {
        "n_words": n_words,
        "word_chars": sums_by_row(in_word & ((group.data & 0xC0) != 0x80), group.bounds),
        "n_symbols": sums_by_row(byte_table(SYMBOLS)[group.data], group.bounds),
        "n_dup_lines": sums_by_row(again, lines),
        "n_repeat_words": repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= rules.max_lost * n_words),
        "n_lines": sums_by_row(n > 0, lines),
        "n_failed_lines": sums_by_row(failed, lines),
        "n_lost_words": lost,
    }
    return figures, (starts[failed], ends[failed], row[failed])


def _without(group: TextGroup, failures: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[str]:
    """The texts of ``group`` without the given lines and the line breaks after them."""
    keep = np.ones(len(group.data) + 1, np.int8)
    starts, ends, row = failures
    for start, end, bound in zip(starts, ends, group.bounds[row + 1]):
        keep[start : min(end + 1, bound)] = 0
    keep = keep[:-1].astype(bool)
    kept = group.data[keep].tobytes()
    bounds = np.concatenate([[0], np.cumsum(sums_by_row(keep, group.bounds))])
    return [kept[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:])]


def judge_documents(documents: DataFrame, rules: LineRules = LineRules(), cleaned: bool = False) -> DataFrame:
    """Judge the whole ``text`` of every row of ``documents`` (``doc_id``, ``text``).

    Returns one row for each row: its figures and ``kept``; with ``cleaned`` also ``text``
    without the failing lines. Words are runs of anything but ASCII white space. A null text
    has no words, and a text of under 50 words, none included, is not kept; repeated rows are
    judged alike, each by itself. Other columns of ``documents`` are left out.
    """
    schema = RESULT + (", text string" if cleaned else "")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _phrases()
        for batch in batches:
            for group in text_groups(batch.column("text")):
                figures, failures = _judge(group, rules, phrases)
                out = {"doc_id": batch.column("doc_id").slice(group.first, len(group))}
                out |= {k: pa.array(v) for k, v in figures.items()}
                if cleaned:
                    out["text"] = pa.array(_without(group, failures), pa.string())
                yield pa.RecordBatch.from_pydict(out)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, schema)


def clean_documents(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The kept rows of ``documents`` with all their columns, failing lines taken out of ``text``."""
    columns = documents.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _phrases()
        for batch in batches:
            for group in text_groups(batch.column("text")):
                figures, failures = _judge(group, rules, phrases)
                kept = pa.array(figures["kept"])
                own = batch.slice(group.first, len(group))
                text = pa.array(_without(group, failures), pa.string())
                yield pa.RecordBatch.from_arrays([text if c == "text" else own.column(c) for c in columns], columns).filter(kept)

    return documents.mapInArrow(clean, documents.schema)


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document below ``root``."""
    return judge_documents(read_table(spark, root, "documents"))
