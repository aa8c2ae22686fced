"""Reports over the test tables, checked against direct Python computations."""

import re
from html.parser import HTMLParser

import pytest

from civitas.plans import warehouse
from civitas.sources import html_tables
from civitas.sources import tables
from tests.oracle import data_dir


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_constraint_report_counts(spark, data):
    root = data_dir(data)
    shaped = {name: df.collect() for name, df in warehouse.read_sources(spark, root).items()}
    specs = {s.name: s for s in warehouse.PUBLISHED_TABLES}
    got = {(r.table_name, r.column_name, r.rule): (r.limit_chars, r.violations) for r in warehouse.run_enforce_constraints(spark, root).collect()}
    expected = {}
    for name, rows in shaped.items():
        spec = specs[name]
        for col in spec.not_null:
            expected[(name, col, "not_null")] = (None, sum(getattr(r, col) is None for r in rows))
        for col in spec.string_columns():
            limit = spec.width(col)
            expected[(name, col, "max_length")] = (limit, sum(getattr(r, col) is not None and len(getattr(r, col)) > limit for r in rows))
    assert got == expected


class _Tables(HTMLParser):
    """Rows of cell texts of every table, read with the standard library's HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.cell = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            self.cell = []

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self.cell is not None:
            text = re.sub(r"\s+", " ", "".join(self.cell)).strip()
            self.tables[-1][-1].append(text)
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_html_tables_match_the_standard_parser(spark, data):
    pages = tables.read_table(spark, data_dir(data), tables.TAX_PAGES)
    expected = {}
    for p in pages.collect():
        parser = _Tables()
        parser.feed(p.html)
        for t, rows in enumerate(parser.tables, start=1):
            for i, cells in enumerate(rows, start=1):
                expected[(p.page_id, t, i)] = cells
    got = {(r.page_id, r.table_idx, r.row_idx): r.cells for r in html_tables.html_tables(pages).collect()}
    assert got == expected
    ranks = {(r.page_id, r.row_idx): r.state for r in html_tables.rank_rows(pages).collect()}
    per_page = {}
    for (p, t, i), cells in expected.items():
        if t == 1:
            per_page.setdefault(p, []).append((i, cells))
    want = {}
    for p, rows in per_page.items():
        rows.sort()
        for j, (_, cells) in enumerate(rows[1:-1], start=1):
            want[(p, j)] = cells[0]
    assert ranks == want


def test_run_sql_over_loaded_tables(spark):
    root = data_dir("odd")
    got = {r.state: (r.reviews, r.avg_stars) for r in warehouse.run_sql_statement(spark, root).collect()}
    reviews = tables.read_table(spark, root, tables.REVIEW_RECORDS).collect()
    states = {}
    for b in tables.read_table(spark, root, tables.BUSINESS_RECORDS).collect():
        states.setdefault(b.business_id, []).append(b.state)
    expected = {}
    for r in reviews:
        for s in states.get(r.business_id, []):
            n, total = expected.get(s, (0, 0))
            expected[s] = (n + 1, total + r.stars)
    assert got.keys() == expected.keys()
    for s, (n, total) in expected.items():
        assert got[s][0] == n and got[s][1] == pytest.approx(total / n)
