"""Packed token ids: round trips, and files against the tokenizer's own library."""

import copy
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from civitas.llm import bpe
from civitas.llm.bpe import VOCABULARY, Encoder, default_vocabulary, kept_encoder
from civitas.llm.packing import BLOCK, pack, unpack
from civitas.llm.texts import text_groups
from civitas.llm.token_files import read_token_ids, run_token_files, write_token_ids
from civitas.session import fresh_dir

#: Made up for the tests: null, empty, control characters, rare signs, equal texts and one very long text.
TEXTS = [None, "", " \n\t ", "a\x1cb\x85c   d", "Ünïcode wörds 日本語 🎉", "it's 3's\r\n\v\f x", "tie", "tie \x1c\x1f  e", "<|endoftext|>!", " ".join(f"w{i % 97}x{i}" for i in range(60_000))]


@pytest.mark.parametrize("values", [
    [], [7], [7] * 500, range(1000), [2**32 - 1, 0] * 100, [*range(300), 2**32 - 1, *range(90)], np.random.default_rng(0).integers(0, 50_257, 3 * BLOCK),
])
def test_packing_round_trip(values):
    values = np.array(list(values), np.uint32)
    data = pack(values)
    assert unpack(data).tolist() == values.tolist()
    for first, last in ((0, 0), (3, 130), (127, 129), (200, 900)):
        assert unpack(data, first, last).tolist() == values[first:last].tolist()


def test_token_files(spark):
    ids = [9, 3, 5, 1, None, 2, 7, 7, 8, 4]
    rows = [(i, text, 0, "clash") for i, text in zip(ids, TEXTS)]
    path = fresh_dir(spark, "token-ids")
    write_token_ids(spark.createDataFrame(rows, "doc_id long, text string, part int, hash string").repartition(3), default_vocabulary(), path)
    found = sorted(read_token_ids(spark, path).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    expected, start = [], 0
    for doc_id, text in sorted(zip(ids, TEXTS), key=lambda r: (r[0] is not None, r[0] or 0)):
        tokens = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, start, len(tokens), np.array(tokens, "<u4").tobytes()))
        start += len(tokens)
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in found] == expected


def test_no_documents(spark):
    path = fresh_dir(spark, "token-ids")
    write_token_ids(spark.createDataFrame([], "doc_id long, text string"), default_vocabulary(), path)
    assert read_token_ids(spark, path).count() == 0


def test_query_over_the_documents(spark, data_root):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokens = {i: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4") for i, text in documents.items()}
    found = run_token_files(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id: (r.n_tokens, r.ids_crc32) for r in found} == {i: (len(t), zlib.crc32(t.tobytes())) for i, t in tokens.items()}
    before = 0
    for row in sorted(found, key=lambda r: r.doc_id):
        assert row.start == before
        before += row.n_tokens


def test_words_are_remembered_for_later_tasks():
    """Each task gets its own copy of the vocabulary, but not an encoder that has to learn all words again."""
    vocabulary = default_vocabulary()
    encoder = kept_encoder(vocabulary)
    assert kept_encoder(copy.deepcopy(vocabulary)) is encoder
    other = copy.deepcopy(vocabulary)
    other.special["<made up>"] = 1
    assert kept_encoder(other) is not encoder


def test_common_words_are_encoded_once(monkeypatch):
    """When more words come than an encoder remembers, it forgets the rare ones."""
    monkeypatch.setattr(bpe, "REMEMBERED", 200)
    vocabulary, encoded = default_vocabulary(), []
    encode_words = vocabulary.encode_words
    monkeypatch.setattr(vocabulary, "encode_words", lambda words: encoded.append(len(words)) or encode_words(words))
    encoder = Encoder(vocabulary)
    letters = str.maketrans("0123456789", "abcdefghij")
    for i in range(20):
        common, rare = (" ".join(f"{kind}{n}" for n in numbers).translate(letters) for kind, numbers in (("c", range(50)), ("r", range(1000 + 50 * i, 1050 + 50 * i))))
        encoder.encode(next(text_groups(pa.array([f" {common} {rare}"]))))
    assert sum(encoded) == 50 + 20 * 50


def test_words_are_cut_as_the_tokenizer_cuts_them():
    """Texts made up of pieces that meet at borders of words, signs and special tokens."""
    pieces = [
        "'s", "'re", "'ll", "'d", "'", " ", "  ", "\n", "\u3000", "\xa0", "\x1c", "a", "ve", "7", "é", "日本", "🎉", "!", "\u0301", "½", "\U00020000", "<|endoftext|>", "<|endo", "ftext|>",
    ]
    choice = random.Random(3)
    texts = ["".join(choice.choices(pieces, k=choice.randrange(12))) for _ in range(3000)]
    tokenizer, encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), Encoder(default_vocabulary())
    for group in text_groups(pa.array(texts), 5000):
        ids, bounds = encoder.encode(group)
        for i, text in enumerate(texts[group.first : group.first + len(group)]):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
