"""Whole texts as bytes inside Spark tasks: small groups of rows, and the hashed words of each.

``mapInArrow`` hands a task thousands of rows at a time. The functions here cut such a
batch into groups of about a megabyte, so that the arrays made from the bytes stay small,
and find words with array operations over a whole group instead of one text at a time.
A single longer text forms a group of its own: memory follows the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 20

#: Bytes of white space in ASCII; everything else belongs to a word.
SPACES = b" \t\n\v\f\r"
#: ASCII letters and digits and every byte of a non-ASCII character.
WORD_BYTES = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum())


@dataclass
class TextGroup:
    """Consecutive rows of a batch: their joined bytes, and where each text starts and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[TextGroup]:
    """Cut a string column into groups of rows; a null is an empty text."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + group_bytes, "right")) - 1)
        last = min(last, len(column))
        yield TextGroup(first, values[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


@lru_cache(maxsize=8)
def byte_table(members: bytes) -> np.ndarray:
    """True for each byte value in ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: An odd multiplier and its inverse modulo 2**64, for hashes of byte runs from running sums.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, log2_size: int) -> np.ndarray:
    steps = np.full(1 << log2_size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power 0, 1, 2 ... modulo 2**64."""
    return _powers(base, max(20, int(size).bit_length()))[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x51ED270B))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes; equal spans get equal hashes.

    ``fold_case`` hashes A-Z as a-z.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_byte_values(fold_case)[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])


@dataclass
class Words:
    """Words of a group of texts in order: byte spans, hashes, and the row of each word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row: np.ndarray
    #: Where each row's words begin in the arrays above; one entry more than rows.
    bounds: np.ndarray

    def position(self) -> np.ndarray:
        """The place of each word in its own text, from 0."""
        return np.arange(len(self.row)) - self.bounds[self.row]


def word_spans(member: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of True that don't cross ``bounds``."""
    edges = bounds[(bounds > 0) & (bounds < len(member))]
    start, end = member.copy(), member.copy()
    start[1:] &= ~member[:-1]
    end[:-1] &= ~member[1:]
    start[edges] = member[edges]
    end[edges - 1] = member[edges - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def find_words(group: TextGroup, letters: bytes, fold_case: bool) -> Words:
    """Split the texts of ``group`` into the longest runs of bytes in ``letters``."""
    starts, ends = word_spans(byte_table(letters)[group.data], group.bounds)
    bounds = np.searchsorted(starts, group.bounds)
    row = np.repeat(np.arange(len(group)), np.diff(bounds))
    return Words(starts, ends, span_hashes(group.data, starts, ends, fold_case), row, bounds)


NOT_SPACE = bytes(b for b in range(256) if b not in SPACES)


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive words of one text, and the first word of each."""
    n = len(words.row) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = words.hashes[:n].copy()
    for i in range(1, length):
        total = total * np.uint64(BASE) + words.hashes[i : i + n]
    first = np.flatnonzero(words.row[:n] == words.row[length - 1 :])
    return mix(total[first]), first


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, given where each run begins; 0 for empty runs."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
