"""Token counts of sections: encode a document once, then share its tokens out among its sections.

Encoding each section by itself would cut words at section borders and count other tokens
than training does. Here the whole text is encoded, and the tokens' places are joined to the
sections' places, both in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.llm.bpe import Encoder, Vocabulary, default_vocabulary
from civitas.llm.texts import TextGroup, text_groups
from civitas.sources.tables import read_table

#: Where a token that crosses a border counts: in the section that holds its first byte, in
#: the one that holds its last byte, or in each by its share of the token's bytes.
RULES = ("first", "last", "share")


def _lines(group: TextGroup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each line; a line break belongs to the line that it ends."""
    after = np.flatnonzero(group.data == 10) + 1
    starts = np.union1d(group.bounds[:-1][np.diff(group.bounds) > 0], after[after < len(group.data)])
    return np.searchsorted(group.bounds, starts, "right") - 1, starts, np.append(starts[1:], len(group.data))[: len(starts)]


def _given(group: TextGroup, sections: pa.Array, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of given sections, from character offsets; parts outside the text are cut off."""
    row = pc.list_parent_indices(sections).to_numpy()
    flat = pc.list_flatten(sections)
    byte = np.flatnonzero(np.append((group.data & 0xC0) != 0x80, True))
    first, size = characters[group.bounds[:-1]], np.diff(characters[group.bounds])
    place = lambda i: byte[first[row] + np.clip(pc.fill_null(pc.struct_field(flat, i), 0).to_numpy(zero_copy_only=False), 0, size[row])]
    return row, place(0), np.maximum(place(0), place(1))


def _tokens_before(borders: np.ndarray, places: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens count before each place; token i lies between borders i and i + 1."""
    if rule == "share":
        return np.interp(places, borders, np.arange(len(borders)))
    ends = borders[:-1] if rule == "first" else borders[1:] - 1
    return np.searchsorted(ends, places).astype(float)


def count_section_tokens(documents: DataFrame, vocabulary: Vocabulary, rule: str = "first") -> DataFrame:
    """Count the tokens of each section of each row of ``documents`` (``doc_id``, ``text``).

    A column ``sections``, an array of structs whose first two fields are start and end in
    characters, end excluded, names the sections, which may overlap and leave gaps. Without
    that column, each line is a section. ``rule`` is one of :data:`RULES`.

    Returns ``doc_id``, ``section`` (from 0), ``start``, ``end`` and ``n_tokens``, a row for each
    section; where sections tile a text, the counts add up to the text's tokens. A null or
    empty text has no lines and gives no rows; given sections of it are empty. Null sections
    give no rows, and repeated rows are counted alike.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    given = "sections" in documents.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for group in text_groups(batch.column("text")):
                tokens, _ = encoder.encode(group)
                characters = np.concatenate([[0], np.cumsum((group.data & 0xC0) != 0x80)])
                row, starts, ends = _given(group, batch.column("sections").slice(group.first, len(group)), characters) if given else _lines(group)
                borders = np.concatenate([[0], np.cumsum(vocabulary.lengths[tokens])])
                counts = _tokens_before(borders, ends, rule) - _tokens_before(borders, starts, rule)
                base = characters[group.bounds[row]]
                columns = [ids[group.first + row], np.arange(len(row)) - np.searchsorted(row, row), characters[starts] - base, characters[ends] - base, counts]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "section", "start", "end", "n_tokens"])

    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string"), *["sections"] * given]
    return documents.select(*columns).mapInArrow(count, "doc_id long, section long, start long, end long, n_tokens double")


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of every line of every document below ``root``; a token counts where it begins."""
    counts = count_section_tokens(read_table(spark, root, "documents"), default_vocabulary())
    return counts.withColumn("n_tokens", F.col("n_tokens").cast("long"))
