"""API pages to observation tables, the daily macro panel and the month-end panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatpanel.functions.scalars import years_between
from heatpanel.operators import align
from heatpanel.sources import api_pages as ap
from heatpanel.spec import PANEL_COLUMNS, PANEL_START


def parse_api_pages(pages: DataFrame) -> DataFrame:
    """Every usable page to one row per observation, with raw and parsed value."""
    return ap.parse_observations(pages)


def page_quarantine(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    return ap.quarantine(pages, catalog)


def latest_vintage_observations(pages: DataFrame) -> DataFrame:
    """One current observation per (market, series_code, date), with its page and version count."""
    return align.latest_vintage(ap.parse_observations(pages))


def select_catalog_series(pages: DataFrame, catalog: DataFrame, start: str = PANEL_START) -> DataFrame:
    """Current observations of catalogued series from ``start``, in long form."""
    cur = latest_vintage_observations(pages)
    return align.catalogued(cur, catalog, start).select("market", "series", "date", "value")


def daily_macro_panel(pages: DataFrame, catalog: DataFrame, start: str = PANEL_START) -> DataFrame:
    """Wide daily panel per market on the union of its series' dates, unfilled.

    Vintage selection and the pivot happen in one keyed aggregation.
    """
    obs = align.catalogued(ap.parse_observations(pages), catalog, start)
    return align.pivot_latest(obs, PANEL_COLUMNS, keys=["market"])


def month_end_panel(daily: DataFrame, cols=PANEL_COLUMNS) -> DataFrame:
    """Month-end panel: last non-null value per month, empty months kept as NULL rows."""
    monthly = align.month_end_last(daily, cols, keys=["market"])
    return align.fill_month_gaps(monthly, cols, keys=["market"])


def macro_panel(pages: DataFrame, catalog: DataFrame, start: str = PANEL_START) -> tuple[DataFrame, DataFrame]:
    daily = daily_macro_panel(pages, catalog, start)
    return daily, month_end_panel(daily)


def series_coverage(daily: DataFrame, cols=PANEL_COLUMNS) -> DataFrame:
    """Per market and series: has data, first and last dates, counts and span in years.

    One aggregation per market computes all series at once; ``stack`` then turns
    the wide result into one row per series.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        d = F.when(F.col(c).isNotNull(), F.col("date"))
        aggs += [F.min(d).alias(f"{c}__first"), F.max(d).alias(f"{c}__last"), F.count(F.col(c)).alias(f"{c}__n")]
    wide = daily.groupBy("market").agg(*aggs)
    stack = "stack({}, {}) as (series, first_date, last_date, n_values)".format(
        len(cols), ", ".join(f"'{c}', `{c}__first`, `{c}__last`, `{c}__n`" for c in cols))
    return (wide.select("market", "n_rows", F.expr(stack))
            .select("market", "series", (F.col("n_values") > 0).alias("has_data"), "first_date", "last_date",
                    F.col("n_values").cast("long").alias("n_values"), F.col("n_rows").cast("long").alias("n_rows"),
                    years_between("first_date", "last_date").alias("span_years")))


def observation_revisions(pages: DataFrame) -> DataFrame:
    """How refetches revise values: each observation against the same date in the previous page holding it.

    Pages of a (market, series_code) are ordered by (fetched_at, page_id); the
    window is keyed by (market, series_code, date), so even the busiest market
    spreads over as many tasks as it has dates.
    """
    from pyspark.sql import Window
    obs = ap.parse_observations(pages).filter(F.col("date").isNotNull())
    # one value per page and date (the last position if a page repeats a date)
    per_page = (obs.groupBy("market", "series_code", "date", "fetched_at", "page_id")
                .agg(F.max_by("value", "obs_index").alias("value")))
    w = Window.partitionBy("market", "series_code", "date").orderBy("fetched_at", "page_id")
    prev = F.lag("value").over(w)
    rn = F.row_number().over(w)
    paired = per_page.select("market", "series_code", "value", prev.alias("prev"), (rn > 1).alias("pair"))
    changed = F.col("pair") & ~F.col("value").eqNullSafe(F.col("prev"))
    diff = F.when(F.col("pair"), F.abs(F.col("value") - F.col("prev")))
    return (paired.groupBy("market", "series_code")
            .agg(F.sum(F.col("pair").cast("long")).alias("n_compared"),
                 F.sum(changed.cast("long")).alias("n_changed"),
                 F.max(diff).alias("max_abs_change")))


def data_freshness(coverage: DataFrame, stale_days: int = 45) -> DataFrame:
    """Last observation per market and series against the newest date of that series anywhere."""
    have = coverage.filter(F.col("has_data"))
    # one row per series (nine): safe to broadcast
    newest = F.broadcast(have.groupBy("series").agg(F.max("last_date").alias("newest")))
    return (have.join(newest, "series").select("market", "series", "last_date", "newest")
            .withColumn("lag_days", F.datediff("newest", "last_date").cast("int"))
            .withColumn("stale", F.col("lag_days") > stale_days))


# Check SQL (DuckDB dialect) over the raw tables registered as views under
# their own names.  Tests compare the Spark jobs with these statements.
USABLE_OBSERVATIONS_SQL = r"""
WITH pages AS (
  SELECT *, json_extract(body, '$.observations') AS arr
  FROM api_pages
  WHERE http_status = 200 AND body <> '' AND json_valid(body)
),
items AS (
  SELECT page_id, market, series_code, fetched_at,
         CAST(json_extract_string(arr, '$[*].date') AS VARCHAR[]) AS dates,
         CAST(json_extract_string(arr, '$[*].value') AS VARCHAR[]) AS vals
  FROM pages WHERE arr IS NOT NULL AND json_type(arr) = 'ARRAY'
),
flat AS (
  SELECT page_id, market, series_code, fetched_at,
         CAST(generate_subscripts(dates, 1) - 1 AS INTEGER) AS obs_index,
         unnest(dates) AS d, unnest(vals) AS raw_value
  FROM items
)
SELECT page_id, obs_index, market, series_code, fetched_at,
       CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS date,
       raw_value,
       CASE WHEN regexp_full_match(raw_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(raw_value AS DOUBLE) END AS value
FROM flat
"""

PARSE_API_PAGES_SQL = USABLE_OBSERVATIONS_SQL

LATEST_VINTAGE_SQL = f"""
WITH obs AS ({USABLE_OBSERVATIONS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY market, series_code, date
                               ORDER BY fetched_at DESC, page_id DESC, obs_index DESC) AS rn,
         count(*) OVER (PARTITION BY market, series_code, date) AS n_versions
  FROM obs WHERE date IS NOT NULL
)
SELECT market, series_code, date, value, page_id, fetched_at, n_versions FROM ranked WHERE rn = 1
"""

SELECT_CATALOG_SERIES_SQL = f"""
SELECT v.market, c.column_name AS series, v.date, v.value
FROM ({LATEST_VINTAGE_SQL}) v JOIN series_catalog c ON v.series_code = c.series_code
WHERE v.date >= DATE '1990-01-01'
"""

DAILY_MACRO_PANEL_SQL = f"""
SELECT market, date,
  {", ".join(f"max(CASE WHEN series = '{c}' THEN value END) AS {c}" for c in PANEL_COLUMNS)}
FROM ({SELECT_CATALOG_SERIES_SQL}) s
GROUP BY market, date
"""

MONTH_END_PANEL_SQL = f"""
WITH daily AS ({DAILY_MACRO_PANEL_SQL}),
bounds AS (
  SELECT market, date_trunc('month', min(date)) AS lo, date_trunc('month', max(date)) AS hi FROM daily GROUP BY market
),
spine AS (
  SELECT market, CAST(last_day(m) AS DATE) AS date
  FROM bounds, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m)
),
monthly AS (
  SELECT market, CAST(last_day(date) AS DATE) AS date,
    {", ".join(f"arg_max({c}, CASE WHEN {c} IS NOT NULL THEN date END) AS {c}" for c in PANEL_COLUMNS)}
  FROM daily GROUP BY market, last_day(date)
)
SELECT s.market, s.date, {", ".join(f"m.{c}" for c in PANEL_COLUMNS)}
FROM spine s LEFT JOIN monthly m ON s.market = m.market AND s.date = m.date
"""

PAGE_QUARANTINE_SQL = r"""
WITH p AS (
  SELECT *, CASE WHEN body <> '' AND json_valid(body) THEN json_extract(body, '$.observations') END AS arr,
         body <> '' AND json_valid(body) AS ok
  FROM api_pages
),
r AS (
  SELECT p.*, CASE
    WHEN http_status <> 200 THEN 'http_status'
    WHEN NOT ok THEN 'bad_json'
    WHEN arr IS NULL OR json_type(arr) <> 'ARRAY' THEN 'no_observations'
    WHEN EXISTS (SELECT 1 FROM (SELECT unnest(CAST(json_extract_string(arr, '$[*].date') AS VARCHAR[])) AS d) x
                 WHERE d IS NULL OR NOT regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       OR try_strptime(d, '%Y-%m-%d') IS NULL) THEN 'bad_date'
    WHEN series_code NOT IN (SELECT series_code FROM series_catalog) THEN 'uncatalogued'
  END AS reason
  FROM p
)
SELECT page_id, market, series_code, fetched_at, http_status, reason FROM r WHERE reason IS NOT NULL
"""

SERIES_COVERAGE_SQL = f"""
WITH daily AS ({DAILY_MACRO_PANEL_SQL}),
lng AS (
  {" UNION ALL ".join(f"SELECT market, date, '{c}' AS series, {c} AS value, count(*) OVER (PARTITION BY market) AS n_rows FROM daily" for c in PANEL_COLUMNS)}
)
SELECT market, series, count(value) > 0 AS has_data,
       min(CASE WHEN value IS NOT NULL THEN date END) AS first_date,
       max(CASE WHEN value IS NOT NULL THEN date END) AS last_date,
       count(value) AS n_values, max(n_rows) AS n_rows,
       datediff('day', min(CASE WHEN value IS NOT NULL THEN date END),
                       max(CASE WHEN value IS NOT NULL THEN date END)) / 365.25 AS span_years
FROM lng GROUP BY market, series
"""
