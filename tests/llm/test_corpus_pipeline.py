"""The pipeline from documents to tokens: what its stages keep, on small made-up texts and on the test tables."""

import random

import numpy as np
import pytest

import corpus_pipeline
from civitas.llm.bpe import default_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _kind string, _found string, row string"


def article(seed, n=400):
    """A made-up text of sentences, different for each seed."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdefghiklmnoprstu") for _ in range(rnd.randrange(3, 8)))
    words = [word() for _ in range(n)]
    return " ".join(" ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n, 10))


def edited(text, n, seed=0):
    rnd, words = random.Random(seed), text.split()
    for _ in range(n):
        words[rnd.randrange(len(words))] = f"edit{rnd.randrange(1000)}"
    return " ".join(words)


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "en", "made up", len(text or ""), "clash", "clash", "clash") for i, text in rows], SCHEMA)


def by_text(rows):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in rows.collect())


def test_near_copies_go_whatever_their_ids(spark):
    first, second, third = article(1), article(2), article(3)
    rows = frame(spark, [(1, first), (1, first), (None, first), (None, second), (None, edited(second, 2)), (5, third), (5, article(4))]).coalesce(1)
    kept = corpus_pipeline.near_duplicate_documents(spark, rows, "")
    assert kept.columns == rows.columns
    assert by_text(kept) == by_text(frame(spark, [(1, first), (None, second), (5, third), (5, article(4))]))


def test_at_least_nine_of_ten_near_copies_are_found(spark):
    texts = [article(i) for i in range(60)]
    copies = [edited(text, i % 6, i) for i, text in enumerate(texts)]
    kept = corpus_pipeline.near_duplicate_documents(spark, frame(spark, enumerate(texts + copies)), "")
    assert 60 <= kept.count() <= 66


def test_passages_go_and_clashing_columns_stay(spark):
    shared = article(9, 60)
    rows = frame(spark, [(1, article(1) + shared), (2, article(2) + shared + article(3)), (None, article(4)), (None, "")])
    cut = {r.doc_id: r for r in corpus_pipeline.repeated_passages(spark, rows, "").collect()}
    assert set(cut) == {1, 2, None} and cut[1].text == article(1) + shared and cut[None].text == article(4)
    assert shared[60:] not in cut[2].text and cut[2].text.startswith(article(2)[:-1]) and cut[2].n_chars == len(cut[2].text)
    assert (cut[2]._kind, cut[2]._found, cut[2].row) == ("clash", "clash", "clash")


def test_benchmark_passages_go_whatever_their_ids(spark, tmp_path):
    item = article(7, 40)
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = frame(spark, [(None, article(1) + " " + item), (None, article(2)), (3, article(3)), (3, item.upper())])
    kept = corpus_pipeline.benchmark_decontamination(spark, rows, str(tmp_path))
    assert by_text(kept) == by_text(frame(spark, [(None, article(2)), (3, article(3))]))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_empty_tables_and_missing_texts(spark, data_root, stage):
    root = f"{data_root}/sf0.001"
    assert stage(spark, frame(spark, [(1, "x")]).limit(0), root).count() == 0
    assert stage(spark, frame(spark, [(None, None), (1, None), (2, "")]), root).count() <= 3


def test_whole_pipeline(spark, data_root):
    root = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{root}/documents.parquet")
    tokens = corpus_pipeline.run(spark, root).collect()
    assert 0 < len(tokens) < documents.count()
    assert {r.doc_id for r in tokens} <= {r.doc_id for r in documents.select("doc_id").collect()}
    row = max(tokens, key=lambda r: r.n_tokens)
    assert len(row.ids) == 4 * row.n_tokens and default_vocabulary().decode(np.frombuffer(row.ids, "<u4").astype(int)).decode() == row.decoded
