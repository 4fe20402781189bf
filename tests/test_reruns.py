"""Whole jobs on tables without rows, and again in the same folder with a market less."""

import os

from pyspark.sql import functions as F

from heatpanel import jobs
from heatpanel.sources.tables import SCHEMAS
from conftest import data_dir

TABLES = ("api_pages", "series_catalog", "html_pages", "workbook_files")
WHOLE_JOBS = (jobs.macro_panel_job, jobs.html_monthly_series, jobs.heat_score_job, jobs.history_json_export,
              jobs.publish_scores_job, jobs.tactical_report_job, jobs.report_json_export, jobs.series_csv_export)


def few_markets(spark, folder, markets, without=()):
    """The stored tables with the rows of a few markets, and some tables without rows."""
    for name in TABLES:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir('sf0.01')}/{name}.parquet")
        market = {"api_pages": F.col("market"), "html_pages": F.col("market"),
                  "workbook_files": F.regexp_extract("path", "landing/([^/]*)/", 1)}.get(name)
        df = df if market is None else df.where(market.isin(*markets))
        df.where(F.lit(name not in without)).write.parquet(f"{folder}/{name}.parquet")
    return folder


# the first has every side source, the second HTML pages alone
MARKETS = ["MK000001", "MK000003"]


def test_no_rows_in_any_table_gives_no_rows(spark, scratch):
    empty = few_markets(spark, f"{scratch}/in", ["none"])
    for job in WHOLE_JOBS:
        assert job(spark, empty).count() == 0, job.__name__


def test_side_sources_are_optional(spark, scratch):
    bare = few_markets(spark, f"{scratch}/bare", MARKETS[:1], without=("html_pages", "workbook_files"))
    got = jobs.heat_score_job(spark, bare)
    assert got.where("heat_score is not null").count() > 0
    for name in ("api_pages", "series_catalog"):
        os.makedirs(f"{scratch}/absent", exist_ok=True)
        os.symlink(f"{bare}/{name}.parquet", f"{scratch}/absent/{name}.parquet")
    assert jobs.heat_score_job(spark, f"{scratch}/absent").exceptAll(got).count() == 0


def test_rerun_returns_only_the_markets_of_its_input(spark, scratch):
    both, one = (few_markets(spark, f"{scratch}/{len(m)}", m) for m in (MARKETS, MARKETS[:1]))
    for job in (jobs.macro_panel_job, jobs.publish_scores_job, jobs.series_csv_export):
        out = f"{scratch}/out/{job.__name__}"
        assert {r["market"] for r in job(spark, both, out).select("market").distinct().collect()} == set(MARKETS)
        again = job(spark, one, out)
        assert {r["market"] for r in again.select("market").distinct().collect()} == {MARKETS[0]}
    # the other market's rows are still there
    kept = spark.read.parquet(f"{scratch}/out/macro_panel_job/month_end_panel")
    assert {r["market"] for r in kept.select("market").distinct().collect()} == set(MARKETS)
