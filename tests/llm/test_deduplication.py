"""Near duplicates and repeated passages, against brute force over made-up texts."""

import random

import numpy as np
import pyarrow as pa

from civitas.llm import repeated_passages
from civitas.llm.components import connected_components
from civitas.llm.near_duplicates import Similarity, near_duplicates
from civitas.llm.repeated_passages import remove_repeated_passages, suffix_array, without_repeated_passages


def made_up_texts():
    """Random texts with copies, edited copies and shared passages, and odd ones."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefgé") for _ in range(rnd.randrange(2, 7)))
    base = [" ".join(word() for _ in range(120)) for _ in range(12)]
    texts = [None, "", "  ", "one", "One", "two words", "x" * 200, "y" + "x" * 120, *base, base[0], base[0].upper()]
    for text in base[:6]:
        for edits in (1, 3, 8, 30):
            own = text.split()
            for _ in range(edits):
                own[rnd.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += [word() + " " + base[7][100:190] + word() for _ in range(20)]
    return texts


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, kind string, row int")


def sets(texts, n):
    for text in texts:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        yield {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up_texts()
    for like in (Similarity(words=3, percent=85), Similarity()):
        shingles = list(sets(texts, like.words))
        group = list(range(len(texts)))
        for i, a in enumerate(shingles):
            for j, b in enumerate(shingles[:i]):
                if a and b and 100 * len(a & b) >= like.percent * len(a | b):
                    low, high = sorted((group[i], group[j]))
                    group = [low if g == high else g for g in group]
        found = {r.doc_id: r for r in near_duplicates(frame(spark, texts), like).collect()}
        assert [found[i].component_id for i in range(len(texts))] == group
        assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in shingles]
        assert all(found[i].kept == (group[i] == i) for i in found)


def test_components(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(50, 60), (60, 50), (7, 7), (99, 99)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 60: 50}


def test_suffix_array():
    rng = np.random.default_rng(3)
    for n in range(80):
        text = rng.integers(1, 4, n)
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def without_repeats(texts):
    """Bytes, removed bytes, removed runs and remaining bytes of each text."""
    seen, expected = {}, []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = [False] * len(data)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], i) < i:
                removed[at : at + 50] = [True] * 50
        spans = sum(r and not before for r, before in zip(removed, [False, *removed]))
        expected.append((len(data), sum(removed), spans, bytes(c for c, r in zip(data, removed) if not r)))
    return expected


def test_repeated_passages_equal_brute_force(spark):
    texts = made_up_texts()
    expected = without_repeats(texts)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected
    cut = without_repeated_passages(frame(spark, texts))
    assert cut.columns == ["doc_id", "text", "kind", "row"]
    assert {r.doc_id: r.text for r in cut.collect()} == {i: t for i, (*_, kept) in enumerate(expected) if (t := kept.decode(errors="ignore")).strip()}


def test_a_passage_of_many_documents_is_not_sorted_in_one_task(spark, monkeypatch):
    # Made-up texts that share a passage and differ before and after it; some go on alike.
    rnd = random.Random(7)
    own = lambda: "".join(rnd.choice("abcdefgh ") for _ in range(60))
    shared, ends = own() + own(), [own() for _ in range(40)]
    texts = [own() + shared + (ends[i % 40] if i % 3 else "") + own() for i in range(1500)]
    sort = repeated_passages._earlier

    def sort_few(table):
        assert table.num_rows < 700
        return sort(table)

    monkeypatch.setattr(repeated_passages, "_earlier", sort_few)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == without_repeats(texts)


def test_no_documents(spark):
    none = frame(spark, ["x"]).limit(0)
    assert near_duplicates(none).count() == 0 and remove_repeated_passages(none).count() == 0


def test_contexts_are_named_by_their_bytes():
    """Equal contexts are one, with the first of their documents, though only their bytes are handed over."""
    text = bytes(range(60))
    found = repeated_passages._earlier(pa.table({"first": [5, 3, 4], "part": pa.array([0, 0, 0], pa.int32()), "context": [text, text, text[5:]]}))
    assert sorted(zip(*(found[name].to_pylist() for name in ("first", "every", "early")))) == [(3, 2**11 - 1, 0), (4, 2**6 - 1, 2**6 - 1)]
