"""Stored HTML pages: cells of the first table, lenient date and value parsing.

Markup is decoded per page by a small tokenizer built on the standard
library's ``html.parser`` inside ``mapInPandas``: Spark spreads the pages over
tasks, each page is one row, and everything after the cell extraction is
built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatpanel.functions.scalars import extract_number, parse_iso_date

ROW_SCHEMA = "page_id bigint, row_idx int, cells array<string>"

# Month-name dates of the pages ("Jun 1, 2026"); parsing is case-insensitive.
MONTH_NAME_FORMAT = "MMM d, yyyy"


class _FirstTableParser(HTMLParser):
    """Collects the rows of the first <table> of a document, as a browser builds them.

    A new cell or row closes the open one, so unclosed ``<td>`` / ``<tr>`` work;
    tag names arrive lower-cased; entities are decoded.  Tables nested inside
    the first table are skipped with their text.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0          # nesting depth inside the first table
        self.started = False
        self.done = False
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None

    def _close_cell(self):
        if self.cell is not None:
            self.row.append("".join(self.cell).strip())
            self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if not self.started:
                self.started, self.depth = True, 1
            else:
                self.depth += 1
            return
        if not self.started or self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = []
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row()

    def handle_endtag(self, tag):
        if self.done or not self.started:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag == "tr" or tag in ("thead", "tbody", "tfoot"):
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()

    def handle_data(self, data):
        if self.started and not self.done and self.depth == 1 and self.cell is not None:
            self.cell.append(data)

    def finish(self) -> list[list[str]]:
        self.close()
        if self.started and not self.done:
            self._close_row()
        return self.rows


def first_table_rows(html: str | None) -> list[list[str]]:
    if not html:
        return []
    p = _FirstTableParser()
    p.feed(html)
    return p.finish()


def _rows_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One frame per page, so that no more than one page's rows are held at a time."""
    for pdf in batches:
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            rows = first_table_rows(html)
            yield pd.DataFrame({"page_id": pd.Series([page_id] * len(rows), dtype="int64"),
                                "row_idx": pd.Series(range(len(rows)), dtype="int32"), "cells": rows})


def first_table_rows_df(pages: DataFrame) -> DataFrame:
    """One row per table row of each page's first table: (page_id, row_idx, cells)."""
    return pages.select("page_id", "html").mapInPandas(_rows_batches, ROW_SCHEMA)


def first_table_cells(pages: DataFrame) -> DataFrame:
    """One row per cell of each page's first table, columns numbered by position."""
    return (first_table_rows_df(pages)
            .select("page_id", "row_idx", F.posexplode("cells").alias("col_idx", "text"))
            .select("page_id", "row_idx", F.col("col_idx").cast("int").alias("col_idx"), "text"))


def parse_html_date(c) -> F.Column:
    """'Mon D, YYYY' (any case) or 'YYYY-MM-DD' text to a date, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_to_date(c, MONTH_NAME_FORMAT), parse_iso_date(c))


def value_rows(pages: DataFrame) -> DataFrame:
    """Data rows (after the header row) of each first table with parsed date and value."""
    rows = first_table_rows_df(pages).filter(F.col("row_idx") > 0)
    date_text = F.get(F.col("cells"), 0)
    value_text = F.get(F.col("cells"), 1)
    return rows.select("page_id", "row_idx", date_text.alias("date_text"), value_text.alias("value_text"),
                       parse_html_date(date_text).alias("date"), extract_number(value_text).alias("value"))
