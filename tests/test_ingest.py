"""API-page ingest compared with its DuckDB check SQL on two table sets."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from heatpanel.plans import ingest
from heatpanel.sources.tables import read_table
from conftest import data_dir

TABLES = ("api_pages", "series_catalog")


def _duck(sql, folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(spark_rows, duck_rows, tol=1e-9):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (int, float)):
                assert abs(u - v) <= tol * max(1.0, abs(v))
            else:
                assert u == v, (x, y)


CASES = {
    "parse": (lambda p, c: ingest.parse_api_pages(p), ingest.PARSE_API_PAGES_SQL),
    "quarantine": (ingest.page_quarantine, ingest.PAGE_QUARANTINE_SQL),
    "vintage": (lambda p, c: ingest.latest_vintage_observations(p), ingest.LATEST_VINTAGE_SQL),
    "select": (ingest.select_catalog_series, ingest.SELECT_CATALOG_SERIES_SQL),
    "daily": (ingest.daily_macro_panel, ingest.DAILY_MACRO_PANEL_SQL),
    "monthly": (lambda p, c: ingest.macro_panel(p, c)[1], ingest.MONTH_END_PANEL_SQL),
    "coverage": (lambda p, c: ingest.series_coverage(ingest.daily_macro_panel(p, c)), ingest.SERIES_COVERAGE_SQL),
}


# large row-level outputs are checked on the smallest tables; panels also on the odd copy
PARAMS = [(c, "sf0.001") for c in CASES] + [(c, "odd") for c in ("quarantine", "daily", "monthly", "coverage")]


@pytest.mark.parametrize("case,scale", PARAMS)
def test_matches_duckdb_sql(spark, scale, case):
    folder = data_dir(scale)
    pages, cat = read_table(spark, folder, "api_pages"), read_table(spark, folder, "series_catalog")
    build, sql = CASES[case]
    _same(build(pages, cat).collect(), _duck(sql, folder))


def _pages(spark, bodies):
    rows = [(i, "MK1", code, dt.datetime(2024, 1, 1, 0, 0, i), status, 0, body)
            for i, (code, status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id bigint, market string, series_code string, fetched_at timestamp, "
                                       "http_status int, page_offset int, body string")


def test_quarantine_reasons_in_order(spark):
    cat = spark.createDataFrame([("A", "sp500", "daily", "u", "t")],
                                "series_code string, column_name string, frequency string, units string, title string")
    # made-up page bodies, including a truncated one
    pages = _pages(spark, [
        ("A", 500, '{"observations":[]}'),
        ("A", 200, '{"observations":[{"date":"2020-01-01","value":"1"}'),
        ("A", 200, ''),
        ("A", 200, '{"error_code":1}'),
        ("A", 200, '{"observations":"none"}'),
        ("A", 200, '{"observations":[{"date":"01/02/2020","value":"1"}]}'),
        ("A", 200, '{"observations":[{"date":"2020-02-30","value":"1"}]}'),
        ("B", 200, '{"observations":[{"date":"2020-01-01","value":"1"}]}'),
        ("A", 200, '{"observations":[{"date":"2020-01-01","value":"."}]}'),
    ])
    got = {r["page_id"]: r["reason"] for r in ingest.page_quarantine(pages, cat).collect()}
    assert got == {0: "http_status", 1: "bad_json", 2: "bad_json", 3: "no_observations", 4: "no_observations",
                   5: "bad_date", 6: "bad_date", 7: "uncatalogued"}


def test_vintage_prefers_latest_fetch_then_page(spark):
    pages = _pages(spark, [
        ("A", 200, '{"observations":[{"date":"2020-01-01","value":"1"}]}'),
        ("A", 200, '{"observations":[{"date":"2020-01-01","value":"."}]}'),
    ])
    rows = ingest.latest_vintage_observations(pages).collect()
    assert len(rows) == 1 and rows[0]["value"] is None and rows[0]["page_id"] == 1 and rows[0]["n_versions"] == 2
