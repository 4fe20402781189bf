"""The fewest API requests that fetch what failed, truncated or missing pages have left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatpanel.sources import api_pages as ap

PAGE_SIZE = 500
REQUESTS = "array<struct<page_offset: bigint, n_missing: bigint>>"


def missing_ranges(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """(market, series_code, usable, ranges): per catalogued series its missing observation numbers, as sorted [low, high) ranges.

    A usable page holds as many numbers from its offset on as it has observations.
    Numbers run to the greatest ``count`` a page reports, or to the last one held.
    Pages are first reduced to the farthest end per offset, so a series that was
    fetched very often is a short list when its ranges are put in order.
    """
    codes = F.broadcast(catalog.select("series_code").distinct())
    n = F.when(F.col("usable") & (F.size("doc.observations") > 0), F.size("doc.observations"))
    count = F.when(F.col("usable"), F.expr("try_cast(doc.count as bigint)"))
    held = (ap.decode_pages(pages).join(codes, "series_code", "left_semi")
            .select("market", "series_code", "usable", "page_offset", (F.col("page_offset") + n).cast("bigint").alias("end"), count.alias("count"))
            .groupBy("market", "series_code", "page_offset")
            .agg(F.bool_or("usable").alias("usable"), F.max("end").alias("end"), F.max("count").alias("count")))
    series = Window.partitionBy("market", "series_code")
    before = series.orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    low = F.greatest(F.lit(0).cast("bigint"), F.max("end").over(before))
    # what lies between all earlier pages and this one
    high = F.when(F.col("end").isNotNull(), F.col("page_offset").cast("bigint"))
    gaps = held.select("market", "series_code", "usable", "end", "count", F.struct(low.alias("low"), high.alias("high")).alias("gap"))
    per = gaps.groupBy("market", "series_code").agg(
        F.bool_or("usable").alias("usable"), F.collect_list(F.when(F.col("gap.high") > F.col("gap.low"), F.col("gap"))).alias("gaps"),
        F.coalesce(F.max("end"), F.lit(0)).alias("held"), F.max("count").alias("total"))
    rest = F.when(F.col("total") > F.col("held"), F.array(F.struct(F.col("held").alias("low"), F.col("total").alias("high")))) \
        .otherwise(F.array().cast("array<struct<low: bigint, high: bigint>>"))
    return per.select("market", "series_code", "usable", F.concat(F.sort_array("gaps"), rest).alias("ranges"))


def refetch_plan(pages: DataFrame, catalog: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """(market, series_code, page_offset, n_missing): one row per request of ``page_size`` numbers from its offset on.

    Each request starts at the lowest missing number that no earlier one delivers,
    which takes the fewest requests.  A series without any usable page is asked for
    from its start, with an unknown number missing; complete series give no rows.
    """
    ranges = missing_ranges(pages, catalog)

    def take(done, gap):
        last = F.try_element_at(done, F.lit(-1))
        reach = F.coalesce(last["page_offset"] + page_size, F.lit(0))
        within = F.greatest(F.least(gap["high"], reach) - gap["low"], F.lit(0).cast("bigint"))
        low = F.greatest(gap["low"], reach)
        longer = F.when(within > 0, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
            last["page_offset"].alias("page_offset"), (last["n_missing"] + within).alias("n_missing"))))).otherwise(done)
        more = F.when(low < gap["high"], F.transform(F.sequence(low, gap["high"] - 1, F.lit(page_size).cast("bigint")), lambda x: F.struct(
            x.alias("page_offset"), F.least(F.lit(page_size).cast("bigint"), gap["high"] - x).alias("n_missing")))).otherwise(F.array().cast(REQUESTS))
        return F.concat(longer, more).cast(REQUESTS)

    requests = F.when(F.col("usable"), F.aggregate("ranges", F.array().cast(REQUESTS), take)).otherwise(
        F.array(F.struct(F.lit(0).cast("bigint").alias("page_offset"), F.lit(None).cast("bigint").alias("n_missing"))))
    return (ranges.select("market", "series_code", F.explode(requests).alias("r"))
            .select("market", "series_code", F.col("r.page_offset").cast("int").alias("page_offset"), "r.n_missing"))
