"""Tables in stored pages."""

import pytest

from civitas.sources.html_tables import html_tables, rank_rows

# Made-up pages: entities, no-break spaces, nested markup, a page without tables,
# a table with only a header and a note, and a decoy second table.
PAGES = [
    (1, "<html><table><tr><th>State</th><th>Overall&nbsp;Rank</th><th>C</th><th>I</th><th>S</th><th>P</th><th>U</th></tr>"
        "<tr><td> North&nbsp;&nbsp;Dakota </td><td> 2 </td><td>3</td><td>4</td><td>5</td><td>6</td><td><b>7</b></td></tr>"
        "<tr><td>A &amp; B</td><td>1</td><td>1</td><td>1</td><td>1</td><td>1</td><td>1</td></tr>"
        "<tr><td colspan='7'>Note: made up.</td></tr></table><table><tr><td>decoy</td></tr></table></html>"),
    (2, "<html><p>No tables here.</p></html>"),
    (3, "<TABLE><TR><TH>State</TH></TR><TR><TD>note</TD></TR></TABLE>"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id bigint, html string")


def test_every_table_row_is_listed(pages):
    rows = [(r.page_id, r.table_idx, r.row_idx, r.cells) for r in html_tables(pages).orderBy("page_id", "table_idx", "row_idx").collect()]
    assert rows[0] == (1, 1, 1, ["State", "Overall Rank", "C", "I", "S", "P", "U"])
    assert rows[1] == (1, 1, 2, ["North Dakota", "2", "3", "4", "5", "6", "7"])
    assert rows[2][3][0] == "A & B" and rows[3][3] == ["Note: made up."]
    assert rows[4] == (1, 2, 1, ["decoy"])
    assert [r[:3] for r in rows[5:]] == [(3, 1, 1), (3, 1, 2)]


def test_rank_rows_drop_header_and_note(pages):
    rows = rank_rows(pages).orderBy("page_id", "row_idx").collect()
    assert [(r.page_id, r.row_idx, r.state, r.overall_rank, r.unemployment_insurance_tax_rank) for r in rows] == [
        (1, 1, "North Dakota", 2, 7), (1, 2, "A & B", 1, 1)]


def test_missing_end_tags_and_nested_tables_lose_no_row(spark):
    # Made-up pages: no end tags at all, a table within a cell, and no page.
    pages = spark.createDataFrame([
        (1, "<table><tr><th>a<th>b<tr><td>1<td>2"),
        (2, "<table><tr><td>x<table><tr><td>in</td></tr></table></td><td>y</td></tr><tr><td>z</td></tr></table>"),
        (3, None),
    ], "page_id bigint, html string")
    assert sorted((r.page_id, r.table_idx, r.row_idx, r.cells) for r in html_tables(pages).collect()) == [
        (1, 1, 1, ["a", "b"]), (1, 1, 2, ["1", "2"]),
        (2, 1, 1, ["xin", "y"]), (2, 1, 2, ["z"]), (2, 2, 1, ["in"])]
