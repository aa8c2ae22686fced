"""License scan by diagonal voting: word runs shared with known wording vote for where it stands.

Every run of three words of a document is joined to the places where the known wording has
it. Runs copied together keep their distance, so their votes fall on one diagonal (place in
the document minus place in the wording). Small edits shift the diagonal by a few words;
neighbouring diagonals are therefore merged before a span is verified.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from civitas.llm.texts import WORD_BYTES, find_words, run_hashes, text_groups
from civitas.sources.tables import read_table

RUN = 3


@dataclass(frozen=True)
class Wording:
    """Text that marks a license. A ``phrase`` must stand word for word, other text nearly so."""

    label: str
    text: str
    phrase: bool = False
    base: bool = False


#: Short phrases that name a license, and the notices and grants that licenses ask to be copied.
WORDINGS = (
    Wording("mit", "under the mit license", phrase=True, base=True),
    Wording("apache-2", "apache license version 2", phrase=True, base=True),
    Wording("cc-by-nc", "cc by nc", phrase=True, base=True),
    Wording("gpl-3", "gnu general public license version 3", phrase=True),
    Wording("gpl-2", "gnu general public license version 2", phrase=True),
    Wording("lgpl", "gnu lesser general public license", phrase=True),
    Wording("agpl-3", "gnu affero general public license", phrase=True),
    Wording("mpl-2", "mozilla public license v 2 0", phrase=True),
    Wording("cc-by-sa", "cc by sa", phrase=True),
    Wording("cc-by-nd", "cc by nd", phrase=True),
    Wording(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Wording(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Wording(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    Wording(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS",
    ),
    Wording(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
)


def _wording_runs(spark: SparkSession, wordings: Sequence[Wording]) -> DataFrame:
    """One row for each place of each run of words in the given wordings."""
    rows = []
    for number, wording in enumerate(wordings):
        words = find_words(next(text_groups(pa.array([wording.text]))), WORD_BYTES, True)
        hashes, places = run_hashes(words, RUN)
        if not len(hashes):
            raise ValueError(f"a wording needs {RUN} words or more: {wording.text!r}")
        rows += [(int(h), number, int(at), len(hashes)) for h, at in zip(hashes.view(np.int64), places)]
    return spark.createDataFrame(rows, "run long, wording int, place int, n_runs int")


def _document_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of words with its place; besides, one row without a run for each text, with its number of words."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for group in text_groups(batch.column("text")):
            words = find_words(group, WORD_BYTES, True)
            hashes, first = run_hashes(words, RUN)
            own = ids[group.first : group.first + len(group)]
            run = pa.array(hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(own[words.row[first]]), pa.array(words.position()[first]), run], ["doc_id", "at", "run"])
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.diff(words.bounds)), pa.nulls(len(own), pa.int64())], ["doc_id", "at", "run"])


def _of(wordings: Sequence[Wording], field: str) -> Column:
    """A field of the wording that column ``wording`` numbers; null for none."""
    return F.get(F.array(*[F.lit(getattr(w, field)) for w in wordings]), F.col("wording"))


def license_spans(documents: DataFrame, wordings: Sequence[Wording] = WORDINGS, slack: int = 5, min_share: float = 0.8) -> DataFrame:
    """Every span of ``documents`` (``doc_id``, ``text``) that holds known license wording.

    Returns ``doc_id``, ``wording`` (its number), ``start`` and ``end`` (words from 0, end
    excluded), ``share`` (of the wording's runs found there) and ``verified``: a phrase needs
    all of its words in a row, other text ``min_share`` of its runs in a span hardly longer
    than itself. Diagonals up to ``slack`` words apart are merged, but for phrases. One more
    row for each document has no wording and its number of words as ``end``.

    Words are compared without ASCII case. Rows with one ``doc_id`` count as one document;
    repeated rows change nothing, and a null text has no words.
    """
    spark = documents.sparkSession
    phrase = _of(wordings, "phrase")
    runs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_document_runs, "doc_id long, at long, run long")
    # The wordings come from the caller, a few words each, so their runs fit any task.
    hits = runs.join(F.broadcast(_wording_runs(spark, wordings)), "run", "left").where("wording is not null or run is null")
    votes = (
        hits.withColumn("diagonal", F.col("at") - F.col("place"))
        .repartition("doc_id")
        .groupBy("doc_id", "wording", "diagonal", "n_runs")
        .agg(F.min("at").alias("start"), F.max("at").alias("last"), F.collect_set("place").alias("places"))
    )
    by_diagonal = Window.partitionBy("doc_id", "wording").orderBy("diagonal")
    apart = F.coalesce(phrase | (F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > slack), F.lit(True))
    merged = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(by_diagonal))
        .groupBy("doc_id", "wording", "span", "n_runs")
        .agg(F.min("start").alias("start"), (F.max("last") + RUN).alias("end"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
    )
    length = F.col("n_runs") + RUN - 1
    share = F.col("found") / F.col("n_runs")
    verified = F.when(phrase, F.col("found") == F.col("n_runs")).otherwise((share >= min_share) & (F.col("end") - F.col("start") <= 1.25 * length))
    return merged.select(
        "doc_id", "wording", "start",
        F.when(F.col("wording").isNull(), F.col("end") - RUN).otherwise(F.col("end")).alias("end"),
        share.alias("share"), F.coalesce(verified, F.lit(False)).alias("verified"),
    )


def scan_licenses(documents: DataFrame, wordings: Sequence[Wording] = WORDINGS) -> DataFrame:
    """The licenses named in each document: one row for each ``doc_id``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the wordings marked
    ``base``, ``labels`` of all. ``score`` is the largest share found of any wording.
    See :func:`license_spans` for nulls and repeated rows.
    """
    label = _of(wordings, "label")
    base = F.col("verified") & _of(wordings, "base")
    joined = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, label))), ",")
    return (
        license_spans(documents, wordings)
        .groupBy("doc_id")
        .agg(
            F.max(F.when(F.col("wording").isNull(), F.col("end"))).alias("n_words"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).alias("first_word"),
            F.max(F.when(base, F.col("start"))).alias("last_word"),
            joined(base).alias("base_labels"),
            joined(F.col("verified")).alias("labels"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
    )


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licenses named in every document below ``root``."""
    return scan_licenses(read_table(spark, root, "documents"))
