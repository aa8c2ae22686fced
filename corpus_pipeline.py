"""From raw documents to training tokens: clean, deduplicate, decontaminate, encode.

Every stage takes a table with the columns of ``documents`` and may get others, whatever their names; all but the last
return them all. A null text counts as empty, and the first stage drops it. Documents are judged by row, so a missing
or repeated ``doc_id`` changes nothing; only where an order of documents matters do missing ones come last. An empty
table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.llm.bpe import default_vocabulary, encode_documents
from civitas.llm.decontamination import find_contamination
from civitas.llm.near_duplicates import near_duplicates
from civitas.llm.quality import clean_documents
from civitas.llm.repeated_passages import without_repeated_passages
from civitas.llm.staging import staged
from civitas.sources.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` after the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out failing lines; drop documents that are too short, too repetitive or lose too much."""
    return _counted(clean_documents(docs))


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, stored so that it stays the same, and the name of that column."""
    name = "row"
    while name in docs.columns:
        name += "_"
    return staged(docs.withColumn(name, F.monotonically_increasing_id()), "rows"), name


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, equal rows included."""
    rows, row = _numbered(docs)
    kept = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias(row)), row, "left_semi").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has; drop documents of which nothing remains."""
    return _counted(without_repeated_passages(docs))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows, row = _numbered(docs)
    found = find_contamination(rows.select(F.col(row).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark")).where("size(items) > 0")
    return rows.join(staged(found.select(F.col("doc_id").alias(row)), "contaminated"), row, "left_anti").select(*docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text; returns its tokens, and the text they decode to."""
    return encode_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_documents),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each starts from the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
