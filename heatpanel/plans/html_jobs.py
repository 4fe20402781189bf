"""Valuation and long-price HTML pages to one value per market, feed and month end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatpanel.operators import align
from heatpanel.sources import html_pages as hp

# Side-series column fed by each HTML feed.
FEED_COLUMNS = {"valuation": "cape", "long_price": "sp500_long"}


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per (market, feed) only the page with the greatest fetched_at, then page_id.

    The choice is made on the light metadata columns; the heavy ``html`` column
    is joined in afterwards for the winners only.
    """
    winners = (pages.select("market", "feed", "page_id", "fetched_at").groupBy("market", "feed")
               .agg(F.max(F.struct("fetched_at", "page_id")).alias("_w"))
               .select(F.col("_w.page_id").alias("page_id")))
    return pages.join(winners, "page_id", "left_semi")


def html_monthly_series(pages: DataFrame) -> DataFrame:
    """One value per (market, feed, month end): the latest-dated row of the month."""
    chosen = latest_pages(pages)
    rows = (hp.value_rows(chosen).filter(F.col("date").isNotNull() & F.col("value").isNotNull())
            .join(chosen.select("page_id", "market", "feed"), "page_id"))
    return (align.dedup_keep_last(rows.withColumn("orig_date", F.col("date")), ["value"], ["market", "feed"],
                                  ["orig_date", "row_idx"])
            .select("market", "feed", "date", "value"))


def feed_series(monthly: DataFrame, feed: str) -> DataFrame:
    """One feed of :func:`html_monthly_series` as a side series (market, date, column)."""
    return monthly.filter(F.col("feed") == feed).select("market", "date", F.col("value").alias(FEED_COLUMNS[feed]))
