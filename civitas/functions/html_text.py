"""Tables in HTML pages, as rows of cell texts."""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, StringType

from civitas.functions.text import collapse_ws

# Ship this module's code with the UDF, so executors need only the standard library and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _OpenTable:
    """A table whose end has not been reached: its rows, and whether a row and a cell are open."""

    def __init__(self, rows: list):
        self.rows, self.in_row, self.in_cell = rows, False, False

    def start_row(self) -> None:
        self.rows.append([])
        self.in_row, self.in_cell = True, False

    def start_cell(self) -> None:
        if not self.in_row:
            self.start_row()
        self.rows[-1].append([])
        self.in_cell = True


class _TableReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list = []
        self.open: list[_OpenTable] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
            self.open.append(_OpenTable(self.tables[-1]))
        elif self.open and tag == "tr":
            self.open[-1].start_row()
        elif self.open and tag in ("td", "th"):
            self.open[-1].start_cell()

    def handle_endtag(self, tag):
        if not self.open:
            return
        if tag == "table":
            self.open.pop()
        elif tag == "tr":
            self.open[-1].in_row = self.open[-1].in_cell = False
        elif tag in ("td", "th"):
            self.open[-1].in_cell = False

    def handle_data(self, data):
        for table in self.open:
            if table.in_cell:
                table.rows[-1][-1].append(data)


def _read_tables(page: str | None) -> list:
    reader = _TableReader()
    reader.feed(page or "")
    reader.close()
    return [[["".join(cell) for cell in row] for row in rows] for rows in reader.tables]


@F.pandas_udf(ArrayType(ArrayType(ArrayType(StringType()))))
def _tables(pages: pd.Series) -> pd.Series:
    return pages.map(_read_tables)


def page_tables(page: Column | str) -> Column:
    """The tables of an HTML page, in the order they begin: an array of rows of cell texts each.

    End tags may be missing. A table inside a cell is listed by itself, and its text also belongs to
    that cell. Tags are removed, character references decoded, and white space (no-break spaces
    included) is trimmed and collapsed to single spaces. A null page has no tables.
    """
    clean = lambda row: F.transform(row, lambda cell: collapse_ws(cell))
    return F.transform(_tables(page), lambda rows: F.transform(rows, clean))
