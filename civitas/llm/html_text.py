"""Main text of web pages by consensus: pages of one host agree on where their articles stand.

Each page votes for the innermost container that holds all of its article: running text and
main headings outside of page furniture. Containers are named by tags and classes without numbers.
Spark counts the votes of each host, and every page is extracted again from the winning path,
or from its own container where that path would miss a part of its article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.llm.staging import staged
from civitas.sources.tables import read_table

#: Comments; elements whose content is no markup; tags; declarations and cut-off tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/a-z!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements that don't break a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark picture q rb rp rt rtc ruby s samp small source span strong sub sup time tt u var wbr".split())
#: Elements with text of their own kind, which ends the line around them; scripts and the like leave it whole.
SEPARATE = frozenset("title textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind.
REPEATED = frozenset("p li dt dd tr td th option".split())
#: Elements that hold no part of an article, unless most of a page's text is in them.
FURNITURE = frozenset("nav header footer aside form menu dialog button select head".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs footer header menu modal "
    "nav navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements and names of furniture that may hold more text than the article does.
LONG_FURNITURE = frozenset("aside footer nav sidebar navbar navigation menu breadcrumb breadcrumbs related newsletter".split())
#: Names of text by others than the author, which may be longer than the article.
FOREIGN_NAMES = frozenset("comment comments cookie cookies disqus".split())
#: Words that a name of furniture may have besides: ``site-footer`` is furniture, ``no-sidebar`` isn't.
PLACE_NAMES = frozenset(
    "area article articles bar block body bottom box button buttons col column container desktop dropdown entry fixed form global google group inner item items "
    "left links list main mobile outer page post posts primary right secondary section site slot sticky sub text thread top unit wrap wrapper".split()
)
#: Elements that are never furniture themselves, though an article may be a reader's comment.
CONTENT = frozenset("html body main article".split())
#: A sentence; a paragraph that is wholly a link but reads like one belongs to the article.
SENTENCE = re.compile(r"(?:\S+\s+){4,}.*[.!?…]['\")»”]*\Z")
PARAGRAPH = re.compile(r">p(?:\.[^>]*)?\Z")
IN_ARTICLE = re.compile(r">(main|article)(?=[.>]|\Z)")
#: Headings that belong to an article even if all of their text is a link.
HEADING = re.compile(r">h[12](?:[.>]|\Z)")
WORD = re.compile(r"\w")


def _named(name: str) -> str:
    """What a whole class, id or role says of its element: ``foreign``, ``header``, ``furniture``, ``long`` furniture or nothing."""
    words = {word for word in re.split(r"[\W\d_]+", name) if len(word) > 1}
    special = words - PLACE_NAMES
    if not special or not special <= FURNITURE_NAMES | FOREIGN_NAMES:
        return ""
    if special & FOREIGN_NAMES:
        return "foreign"
    if special == {"header"}:
        return "" if words & {"article", "entry", "page", "post"} else "header"
    return "long" if special & LONG_FURNITURE else "furniture"


@lru_cache(maxsize=10_000)
def _element(tag: str, attributes: str) -> tuple[str, str]:
    """The general name of an element, such as ``div.post``, and its kind of page furniture, if it is any."""
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in NAMES.finditer(attributes)}
    classes = sorted({re.sub(r"\d+", "", c) for c in found.get("class", "").split()} - {""})
    kinds = {_named(name) for names in found.values() for name in names.split()}
    if tag in FURNITURE:
        kinds.add("header" if tag == "header" else "long" if tag in LONG_FURNITURE else "furniture")
    possible = ("foreign", "long", "furniture", "header") if tag not in CONTENT else ("foreign",) if tag == "article" else ()
    kind = next((k for k in possible if k in kinds), "")
    return ".".join([tag, *classes]), kind


def _outside_furniture(blocks: list[tuple[str, str, int, int]], around: list[int], long: list[bool]) -> list[tuple[str, str, int]]:
    """The ``blocks`` that aren't in furniture; each has the number of the innermost element named so, or 0.

    ``around`` has the next such element around each. One that holds most running text is no furniture, unless
    the page has its article elsewhere; one that is ``long`` by nature must hold all of it.
    """
    # How well the text in each such element, and outside of all, is marked as an article: 2 in an article, 1 in a main part.
    held, marked = [0] * len(around), [0] * len(around)
    for path, _, running, at in blocks:
        mark = max((1 + (tag == "article") for tag in IN_ARTICLE.findall(path)), default=0) if running else 0
        if not at:
            marked[0] = max(marked[0], mark)
        while at:
            held[at] += running
            marked[at] = max(marked[at], mark)
            at = around[at]
    every = sum(running for _, _, running, _ in blocks)
    dropped = [False] * len(around)
    for i in range(1, len(around)):
        dropped[i] = dropped[around[i]] or held[i] <= every / 2 or (long[i] and held[i] < every) or marked[i] < marked[0]
    return [(path, text, running) for path, text, running, at in blocks if not dropped[at]]


def text_blocks(page: str) -> list[tuple[str, str, int]]:
    """The blocks of text of ``page`` outside of page furniture: path, text, and characters outside of links."""
    blocks: list[tuple[str, str, int, int]] = []
    # Elements named like furniture, each as the number of the one around it.
    around, long = [0], [False]
    # Open elements: tag, path, number of the innermost element named like furniture; -1 in foreign text.
    stack: list[tuple[str, str, int]] = [("", "", 0)]
    parts: list[str] = []
    unlinked: list[str] = []
    owner, inside, links, at = "", 0, False, 0

    def flush() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            # Signs between links, such as bars and dots, are no running text.
            running = html.unescape("".join(unlinked))
            blocks.append((owner, text, len(running) if WORD.search(running) else 0, inside))
        parts.clear()
        unlinked.clear()

    def add(text: str) -> None:
        nonlocal owner, inside
        if text and stack[-1][2] >= 0:
            if stack[-1][2] != inside:
                flush()
            if not parts:
                inside = stack[-1][2]
                owner = next(path for tag, path, _ in reversed(stack) if tag not in INLINE)
            parts.append(text)
            if not links:
                unlinked.append(text)

    for match in MARKUP.finditer(page):
        add(page[at : match.start()])
        at = match.end()
        if not match[3]:
            if match[1] and match[1].lower() in SEPARATE:
                flush()
            continue
        tag = match[3].lower()
        if tag not in INLINE:
            flush()
        if match[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in VOID:
            if tag in REPEATED:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)
                if stack[depth][0] == tag:
                    del stack[depth:]
            name, kind = _element(tag, match[4])
            _, path, number = stack[-1]
            if kind == "foreign":
                number = -1
            elif kind and number >= 0 and not (kind == "header" and IN_ARTICLE.search(path)):
                around.append(number)
                long.append(kind == "long")
                number = len(around) - 1
            stack.append((tag, f"{path}>{name}", number))
        links = any(t == "a" for t, _, _ in stack[-3:])
    add(page[at:])
    flush()
    return _outside_furniture(blocks, around, long)


def _holds(path: str, block: str) -> bool:
    return block == path or block.startswith(path + ">")


def _article(blocks: list[tuple[str, str, int]]) -> set[str]:
    """The paths of all blocks that belong to the article: those with running text, main headings, and linked sentences."""
    return {path for path, text, running in blocks if running or HEADING.search(path) or (PARAGRAPH.search(path) and SENTENCE.match(text))}


def main_container(blocks: list[tuple[str, str, int]]) -> str:
    """The path of the innermost container that holds the whole article; empty if only the page does."""
    article = _article(blocks)
    shared = ">".join(commonprefix([path.split(">") for path in article]))
    # A block's own element, such as a paragraph, is no container unless other blocks are in it.
    return shared.rpartition(">")[0] if article == {shared} else shared


def main_text(page: str, path: str | None) -> str:
    """The text below ``path``, or below the page's own main container if ``path`` misses a part of the article."""
    blocks = text_blocks(page)
    found = []
    if path and all(_holds(path, block) for block in _article(blocks)):
        found = [text for block, text, _ in blocks if _holds(path, block)]
    if not found:
        own = main_container(blocks)
        found = [text for block, text, _ in blocks if not own or _holds(own, block)]
    return " ".join(found)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [main_container(text_blocks(page.as_py() or "")) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "", path.as_py()) for page, path in zip(batch.column("html"), batch.column("path"))]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns one row for each row: ``page_id``, ``url``, ``text`` and ``n_chars``. Blocks are joined
    by one space, as is white space within them. Page furniture never counts: menus, headers,
    footers, sidebars, notices, adverts, forms and comments. An article's own header belongs to it,
    and so does what is named like furniture but holds most of the page's running text; a sidebar, menu or footer
    must hold all of it for that. A null or empty page gives an
    empty text; pages without a host vote together; repeated rows each vote.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col("page_id"), F.col("url"), F.col("html").cast("string").alias("html"), host.alias("host"))
    votes = rows.select("host", "html").mapInArrow(_vote, "host string, path string").where("path != ''").groupBy("host", "path").count()
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))
    # Staged, so that Spark knows whether the table of hosts is small enough to send to the pages.
    texts = rows.join(staged(winners, "article-paths"), "host", "left").select("page_id", "url", "html", "path")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return texts.mapInArrow(_extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string").withColumn("n_chars", F.length("text").cast("long"))


def run_html_extraction(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page below ``root``."""
    return extract_main_text(read_table(spark, root, "pages"))
