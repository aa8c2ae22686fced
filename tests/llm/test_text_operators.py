"""Operators on single texts, against plain computations over small made-up texts."""

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from civitas.llm.bpe import default_vocabulary, encode_documents
from civitas.llm.decontamination import find_contamination
from civitas.llm.html_text import extract_main_text, main_text
from civitas.llm.licenses import scan_licenses
from civitas.llm.quality import clean_documents, judge_documents
from civitas.llm.shards import assign_shards, jump_hash
from civitas.llm.token_counts import RULES, count_section_tokens
from civitas.llm.toxicity import score_documents, segments, train

LONG = " ".join(f"word{i % 97}x{i}" for i in range(30_000)) + "."
SENTENCE = "the quick brown fox jumps over the lazy dog near the old stone bridge today "
#: Made up for the tests: null, empty, white space, non-ASCII, repeated and very long texts.
TEXTS = [
    None, "", " \n\t ", "Ünïcode wörds 日本語 🎉 mixed", "a b c a b c a b c", "Released under the MIT License. Under the MIT-license again",
    "Apache License, Version 2.0 and CC BY-NC 4.0", "x" * 3000, LONG, "one\ntwo\none\n\n  \none", "| Home | About | Login |\n" + SENTENCE * 5 + ".",
    "<|endoftext|> is  text\n\n\n here", "tie", "tie",
]


def documents(spark, texts=TEXTS):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(i, text, None, "s", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kind string, source string, n_words string")


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def words(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_quality_figures(spark):
    found = by_id(judge_documents(documents(spark)))
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(own, own[1:], own[2:]))
        twice = {w for w in windows if windows.count(w) > 1} if len(own) < 1000 else set()
        repeated = {j + k for j, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(own), sum(map(len, own)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))


def test_cleaning_drops_menus_and_keeps_columns(spark):
    source = documents(spark)
    cleaned = clean_documents(source)
    assert cleaned.columns == source.columns
    texts = {row.doc_id: row.text for row in cleaned.collect()}
    assert texts[8] == LONG and 0 not in texts
    assert all("Home" not in text for text in texts.values())


def test_license_phrases(spark):
    found = by_id(scan_licenses(documents(spark)))
    assert len(found) == len(TEXTS)
    assert (found[5].n_base, found[5].first_word, found[5].last_word, found[5].base_labels) == (2, 1, 5, "mit")
    assert (found[6].n_base, found[6].base_labels) == (2, "apache-2,cc-by-nc")
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].labels, found[0].score) == (0, 0, None, "", 0.0)


def test_license_text_with_small_edits(spark):
    grant = (
        "Permission to use, copy, modify, and/or distribute this fine software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    )
    row = scan_licenses(documents(spark, ["Intro words. " + grant, grant[:60]])).orderBy("doc_id").collect()
    assert row[0].labels == "isc" and 0.8 <= row[0].score < 1 and row[1].labels == ""


def test_decontamination_against_every_window(spark):
    item = "Which planet of the solar system has the largest number of known moons in orbit?"
    benchmark = spark.createDataFrame([("a", item), ("b", "Short one!"), ("c", None), (None, "  ")], "item_id string, text string")
    texts = ["Intro: " + item.upper() + " End.", "a short, ONE here short one", "Which planet of the solar system has", None, ""]
    found = by_id(find_contamination(documents(spark, texts), benchmark))
    assert (found[0]["items"], len(found[0].hit_words)) == (["a"], 15)
    start, end = found[0].passages[0]
    assert texts[0][start:end] == item.upper()[:-1]
    assert (found[1]["items"], found[1].hit_words) == (["b"], [1, 2, 4, 5])
    assert all(not found[i].hit_words for i in (2, 3, 4))
    assert find_contamination(documents(spark, texts), benchmark.limit(0)).where("size(hit_words) > 0").count() == 0


def test_encoding_equals_the_tokenizer_and_round_trips(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in encode_documents(documents(spark), default_vocabulary()).collect():
        text = TEXTS[row.doc_id] or ""
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.decoded == text


def test_section_counts_add_up(spark):
    vocabulary = default_vocabulary()
    totals = {row.doc_id: row.n_tokens for row in encode_documents(documents(spark), vocabulary).collect()}
    for rule in RULES:
        sums = {r.doc_id: r.n for r in count_section_tokens(documents(spark), vocabulary, rule).groupBy("doc_id").agg({"n_tokens": "sum"}).toDF("doc_id", "n").collect()}
        assert all(abs(sums.get(i, 0) - n) < 1e-6 for i, n in totals.items())
    with pytest.raises(ValueError):
        count_section_tokens(documents(spark), vocabulary, "none")


def test_shards_have_gapless_slots_and_grow_by_one(spark):
    rows = assign_shards(documents(spark, TEXTS * 20)).collect()
    assert len(rows) == 20 * len(TEXTS)
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    assert all(r.text_crc32 == zlib.crc32((TEXTS[r.doc_id % len(TEXTS)] or "").encode()) for r in rows)


def test_jump_hash_moves_a_fair_share():
    keys = np.random.default_rng(1).integers(0, 2**63, 100_000).astype(np.uint64)
    before, after = jump_hash(keys, 9), jump_hash(keys, 10)
    assert set(after[before != after]) == {9} and abs((before != after).mean() - 0.1) < 0.01


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='post-{0}'><h1>Head &amp; line</h1><p>First <b>bo</b>ld  text of the story<p>Second\npart of it</p>"
        "<div class='comments'><p>a reader's view</p></div></div><aside>more</aside><footer>end</footer>"
    )
    rows = [(i, "https://Host.example/x", page.format(i)) for i in range(3)] + [(3, None, None), (4, "no url", ""), (5, "https://host.example", "plain &lt;text")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "Head & line First bold text of the story Second part of it"
    assert [found[i].text for i in (3, 4, 5)] == ["", "", "plain <text"] and found[5].n_chars == 11


def test_main_text_holds_the_whole_article(spark):
    # Made-up pages: a heading and a lead beside the body, and one page with half of its article in another section.
    body = "<p>" + "A long story. " * 40 + "</p>"
    usual = f"<body><ul><li><a href='/'>Home</a> | <a href='/b'>More</a></ul><article><h1><a href='#'>Title</a></h1><p>Lead</p><div class=body>{body}</div></article></body>"
    plain = f"<body><article><div class=body>{body}{body}</div></article></body>"
    parted = f"<body><article><div class=body>{body}</div><section>{body}<p>End</p></section></article></body>"
    story = ("A long story. " * 40).strip()
    pages = {**{i: ("a", usual) for i in range(3)}, **{i: ("b", plain) for i in range(3, 6)}, 6: ("b", parted)}
    rows = [(i, f"https://{host}.example/{i}", page) for i, (host, page) in pages.items()]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == f"Title Lead {story}"
    assert found[3] == f"{story} {story}" and found[6] == f"{story} {story} End"


def test_only_page_furniture_is_dropped():
    # Made-up pages.
    story = "<h1>Title</h1><p>A story of some length.</p>"
    menu = "<div class='site-nav'>Go to <a href='/'>Home</a></div>"
    for page in (
        f"<body class='has-sidebar'>{menu}{story}</body>",
        f"<body>{menu}<div class='content no-sidebar'>{story}</div></body>",
        f"<body><form id=all>{menu}{story}<div class='comment-list'>{'<p>A view of a reader.</p>' * 9}</div></form></body>",
        f"<body>{menu}<div class='widget'>{story}</div><div class='ad-slot'>Buy</div></body>",
        f"<body>{menu}<article class='post related'><header><h1>Title</h1></header><p>A story of some length.</p></article></body>",
        f"<body>{menu}<main><article>{story}</article><aside>{'Other news of the day. ' * 9}</aside></main></body>",
        f"<head><title>T</title><body>{menu}{story}</body>",
        f"<body>{menu}<h1>Title</h1><p>A story <span class='share'>Share</span>of some length.</p></body>",
    ):
        assert main_text(page, None) == "Title A story of some length.", page


def test_segments_are_maximal():
    assert segments(np.array([0, 1, 50]), np.array([2.0, 1.0, 2.0]), 0.1) == [(0, 1, 3.0), (50, 50, pytest.approx(2.0))]
    assert segments(np.array([0, 3]), np.array([2.0, 2.0]), 0.1) == [(0, 3, pytest.approx(3.8))]


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults among neutral filler.
    toxic = lambda i: f"filler{i} text you {'grobnik' if i % 2 else 'snorfel'} of a neighbour{i} number{i % 7}"
    clean = lambda i: f"filler{i} text you friend of a neighbour{i} number{i % 7}"
    rows = [((toxic if i % 20 < 2 else clean)(i), int(i % 20 < 2), i // 20 % 2) for i in range(1000)]
    model = train(spark.createDataFrame([*rows, (None, 0, 0), ("x", None, 1)], "text string, toxic int, fold int"))
    found = by_id(score_documents(documents(spark, [toxic(900), clean(901), None, toxic(903), ""]), model))
    assert found[0].score > 0.7 < found[3].score and found[0].passages
    assert all(found[i].score < 0.7 and not found[i].passages for i in (1, 2, 4))
    untrained = train(spark.createDataFrame([], "text string, toxic int, fold int"))
    assert score_documents(documents(spark), untrained).where("score >= 0.7").count() == 0


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    vocabulary = default_vocabulary()
    for frame in (judge_documents(none), scan_licenses(none), encode_documents(none, vocabulary), count_section_tokens(none, vocabulary), assign_shards(none)):
        assert frame.count() == 0
