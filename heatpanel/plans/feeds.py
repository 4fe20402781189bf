"""All intermediate tables of the heat-score workload, built lazily from the raw tables.

One ``Feeds`` object per input folder; each property is a DataFrame plan, built
once and shared by the jobs that need it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from heatpanel.plans import html_jobs, ingest, score, workbook_jobs
from heatpanel.session import materialize
from heatpanel.sources.tables import read_table


class Feeds:
    def __init__(self, spark: SparkSession, base_dir: str, checkpoints: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.checkpoints = checkpoints

    def _keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a table that several later steps read."""
        return materialize(df) if self.checkpoints else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("api_pages")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("series_catalog")

    @cached_property
    def daily(self) -> DataFrame:
        return self._keep(ingest.daily_macro_panel(self.pages, self.catalog))

    @cached_property
    def monthly(self) -> DataFrame:
        return self._keep(ingest.month_end_panel(self.daily))

    @cached_property
    def html_monthly(self) -> DataFrame:
        return self._keep(html_jobs.html_monthly_series(self.table("html_pages")))

    @cached_property
    def workbooks(self) -> workbook_jobs.WorkbookFeeds:
        return workbook_jobs.WorkbookFeeds(self.table("workbook_files"), keep=self._keep)

    @cached_property
    def sides(self) -> dict[str, DataFrame]:
        return {
            "cape": html_jobs.feed_series(self.html_monthly, "valuation"),
            "sp500_long": html_jobs.feed_series(self.html_monthly, "long_price"),
            "margin_debt": self._keep(self.workbooks.margin()),
            "naaim": self._keep(self.workbooks.exposure()),
            "aaii_spread": self._keep(self.workbooks.sentiment()),
        }

    @cached_property
    def flags(self) -> DataFrame:
        return score.side_source_flags(self.monthly, self.sides)

    @cached_property
    def filled(self) -> DataFrame:
        return self._keep(score.filled_panel_with_flags(self.monthly, self.sides))

    @cached_property
    def signals(self) -> DataFrame:
        return score.signal_table(self.filled)

    @cached_property
    def percentiles(self) -> DataFrame:
        return self._keep(score.signal_percentiles(self.signals))

    @cached_property
    def scores(self) -> DataFrame:
        return self._keep(score.heat_scores(self.percentiles))
