"""First-table extraction from untidy markup, and the monthly HTML series."""

import datetime as dt

from heatpanel.plans.html_jobs import html_monthly_series
from heatpanel.sources.html_pages import first_table_cells, first_table_rows, value_rows

# made-up page with the markup quirks the feeds show
PAGE = """<html><body><p>intro</p>
<TABLE><THEAD><TR><TH>Date<TH>Value</TR></THEAD>
<tbody>
<tr><td>Jun 17, 2026<td>est. 32.56
<tr><td>Jun 1, 2026</td><td>&#x2002;1,032.79</td></tr>
<tr><td>2026-05-01</td><td>&dagger; 32.99 <table><tr><td>nested</td></tr></table></td></tr>
<tr><td>apr 1, 2026</td><td>n/a</td></tr>
<tr><td>Source: somewhere</td><td></td></tr>
</tbody></TABLE>
<table><tr><td>Mean</td><td>1</td></tr></table></body></html>"""


def test_rows_of_first_table():
    rows = first_table_rows(PAGE)
    assert rows[0] == ["Date", "Value"]
    assert rows[1] == ["Jun 17, 2026", "est. 32.56"]
    assert rows[2] == ["Jun 1, 2026", "1,032.79"]
    assert rows[3] == ["2026-05-01", "† 32.99"]
    assert len(rows) == 6
    assert first_table_rows("<p>no table</p>") == []


def _pages(spark, items):
    rows = [(pid, m, feed, "https://example.invalid", dt.datetime(2026, 6, day), html) for pid, m, feed, day, html in items]
    return spark.createDataFrame(rows, "page_id bigint, market string, feed string, url string, "
                                       "fetched_at timestamp, html string")


def test_cells_and_values(spark):
    pages = _pages(spark, [(1, "MK1", "valuation", 17, PAGE)])
    cells = first_table_cells(pages).orderBy("row_idx", "col_idx").collect()
    assert (cells[0]["row_idx"], cells[0]["col_idx"], cells[0]["text"]) == (0, 0, "Date")
    vals = {r["row_idx"]: (r["date"], r["value"]) for r in value_rows(pages).collect()}
    assert vals[1] == (dt.date(2026, 6, 17), None)
    assert vals[2] == (dt.date(2026, 6, 1), 1032.79)
    assert vals[3] == (dt.date(2026, 5, 1), 32.99)
    assert vals[4] == (dt.date(2026, 4, 1), None)
    assert vals[5] == (None, None)


def test_monthly_series_uses_latest_page_and_latest_date(spark):
    old = PAGE.replace("1,032.79", "7")
    pages = _pages(spark, [(1, "MK1", "long_price", 17, PAGE), (2, "MK1", "long_price", 10, old)])
    got = {r["date"]: r["value"] for r in html_monthly_series(pages).collect()}
    assert got == {dt.date(2026, 6, 30): 1032.79, dt.date(2026, 5, 31): 32.99}


def test_each_page_is_handed_on_before_the_next_is_parsed():
    import pandas as pd

    from heatpanel.sources.html_pages import _rows_batches
    pages = pd.DataFrame({"page_id": [1, 2, 3], "html": ["<table><tr><td>x<td>y<tr><td>z</table>", None, "<table><tr><td>w</table>"]})
    frames = list(_rows_batches(iter([pages])))
    assert [f.values.tolist() for f in frames] == [[[1, 0, ["x", "y"]], [1, 1, ["z"]]], [], [[3, 0, ["w"]]]]
