"""Main text of made-up pages whose furniture is longer than the article, or whose article is unusual."""

import pytest

from civitas.llm.html_text import extract_main_text, main_text

BODY = "<p>The bridge was opened in spring.</p><p>It is long and old.</p>"
TEXT = "The bridge was opened in spring. It is long and old."
LONG = "<p>" + "Many other words about our company stand here. " * 20 + "</p>"


@pytest.mark.parametrize("page,text", [
    (f"<body><div class='text'>{BODY}</div><aside>{LONG}</aside></body>", TEXT),
    (f"<body><div class='text'>{BODY}</div><div class='sidebar'>{LONG}</div><footer>{LONG}</footer></body>", TEXT),
    (f"<body><form>{BODY}</form><footer>© us</footer></body>", TEXT),
    (f"<body><aside>{BODY}</aside></body>", TEXT),
    (f"<body><article>{BODY}</article><article class='comment'>{LONG}</article></body>", TEXT),
    (f"<body><div><p><a href='/x'>The lead of this article is a link.</a></p><div class='body'>{BODY}</div></div></body>", "The lead of this article is a link. " + TEXT),
    (f"<body><div><div class='body'>{BODY}</div><p><a href='/x'>All that we know so far stands here.</a></p></div></body>", TEXT + " All that we know so far stands here."),
    ("<article><p>H<img src='x'>ello <ruby>w<rt>o</rt></ruby>rld<script>1</script>s, here.</p></article>", "Hello worlds, here."),
    ("", ""), ("<p", ""), ("<article><p>" + "word " * 300_000 + "</p></article>", ("word " * 300_000).strip()),
])
def test_article_without_furniture(page, text):
    assert main_text(page, None) == text


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
