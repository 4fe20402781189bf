"""Vintage selection, alignment to a wide panel and calendar-month resampling.

Every operator takes the entity ``keys`` (e.g. ``["market"]``) and a ``date``
column; rows of different keys never interact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order in which competing observations of one (market, series, date) are
# ranked: the latest fetch wins, then the larger page id, then the later
# position within the page.
VINTAGE_ORDER = ("fetched_at", "page_id", "obs_index")


def _winner(value_cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in VINTAGE_ORDER], *[F.col(c) for c in value_cols])


def latest_vintage(obs: DataFrame, keys: Sequence[str] = ("market", "series_code", "date")) -> DataFrame:
    """One current observation per key: the one from the latest usable fetch.

    ``max(struct(fetched_at, page_id, obs_index, value))`` is an ordinary hash
    aggregate, so refetched copies are combined map-side before the shuffle.
    ``n_versions`` counts the usable observations of the key across pages.
    """
    keys = list(keys)
    return (obs.filter(F.col("date").isNotNull())
            .groupBy(*keys)
            .agg(F.max(_winner(["value"])).alias("_w"), F.count(F.lit(1)).alias("n_versions"))
            .select(*keys, F.col("_w.value").alias("value"), F.col("_w.page_id").alias("page_id"),
                    F.col("_w.fetched_at").alias("fetched_at"), "n_versions"))


def catalogued(obs: DataFrame, catalog: DataFrame, start: str | None = "1990-01-01") -> DataFrame:
    """Keep observations of catalogued codes (exact match) from ``start``; add ``series``.

    The catalogue is a fixed list of series, so it is broadcast.
    """
    cat = F.broadcast(catalog.select(F.col("series_code").alias("_code"), F.col("column_name").alias("series")))
    out = obs.join(cat, obs["series_code"] == cat["_code"], "inner").drop("_code")
    if start is not None:
        out = out.filter(F.col("date") >= F.lit(start).cast("date"))
    return out


def pivot_latest(obs: DataFrame, names: Sequence[str], keys: Sequence[str] = ("market",),
                 date: str = "date", series: str = "series") -> DataFrame:
    """Wide panel on the union of dates, each cell the latest vintage of its series.

    The vintage is chosen once per (keys, series, date); the pivot is then one
    hash aggregation keyed by (keys, date) with a ``first`` per series instead
    of N outer joins.  Dates whose values are all missing survive as NULL rows.
    Rows are shuffled by (keys, date) first, so both steps use one exchange and one sort.
    """
    keys = list(keys)
    current = latest_vintage(obs.repartition(*keys, date), [*keys, series, date])
    return pivot_values(current, names, keys, date, series)


def pivot_values(current: DataFrame, names: Sequence[str], keys: Sequence[str] = ("market",),
                 date: str = "date", series: str = "series", value: str = "value") -> DataFrame:
    """Long (keys, series, date, value), unique per (keys, series, date), to one column per series."""
    keys = list(keys)
    aggs = [F.first(F.when(F.col(series) == F.lit(n), F.col(value)), ignorenulls=True).alias(n) for n in names]
    return current.groupBy(*keys, date).agg(*aggs).select(*keys, date, *names)


def month_end_last(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("market",),
                   date: str = "date") -> DataFrame:
    """Last non-null value of each column per calendar month, stamped at month end.

    Only months holding at least one row appear; see :func:`fill_month_gaps`.
    """
    keys = list(keys)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(date))).alias(c) for c in cols]
    return (df.withColumn("_month", F.last_day(F.col(date)))
            .groupBy(*keys, "_month").agg(*aggs)
            .withColumnRenamed("_month", date)
            .select(*keys, date, *cols))


def fill_month_gaps(monthly: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("market",),
                    date: str = "date") -> DataFrame:
    """Insert all-NULL rows for the empty months between each key's first and last month.

    Each row is expanded up to the month before the next present row, so no join
    with a calendar is needed: one window over the key, then a generator.
    Months are stepped from their first day and stamped with ``last_day``.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(date)
    first = F.trunc(F.col(date), "month")
    nxt = F.col("_next")
    upto = F.when(nxt.isNull(), first).otherwise(F.add_months(F.trunc(nxt, "month"), -1))
    exploded = (monthly.withColumn("_next", F.lead(F.col(date)).over(w))
                .withColumn("_m", F.explode(F.sequence(first, upto, F.expr("interval 1 month")))))
    present = F.last_day(F.col("_m")) == F.col(date)
    return exploded.select(*keys, F.last_day(F.col("_m")).alias(date),
                           *[F.when(present, F.col(c)).alias(c) for c in cols])


def resample_mean(df: DataFrame, value: str, out: str | None = None, keys: Sequence[str] = ("market",),
                  date: str = "date") -> DataFrame:
    """Unweighted monthly mean of the non-null readings; months without one are dropped."""
    keys = list(keys)
    return (df.filter(F.col(value).isNotNull() & F.col(date).isNotNull())
            .groupBy(*keys, F.last_day(F.col(date)).alias(date))
            .agg(F.avg(F.col(value)).alias(out or value)))


def dedup_keep_last(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: Sequence[str],
                    date: str = "date") -> DataFrame:
    """Snap to month end and keep, per key and month, the row greatest by ``order``.

    ``order`` usually is (original date, row position): the latest reading of the
    month wins, and among equal dates the one lower in its table.
    """
    keys = list(keys)
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols]))
    return (df.groupBy(*keys, F.last_day(F.col(date)).alias("_month")).agg(winner.alias("_w"))
            .select(*keys, F.col("_month").alias(date), *[F.col(f"_w.{c}").alias(c) for c in cols]))


def forward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("market",),
                 date: str = "date") -> DataFrame:
    """Carry the last non-null value forward without limit; leading NULLs stay."""
    past = Window.partitionBy(*keys).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(*[F.last(F.col(c), ignorenulls=True).over(past).alias(c) if c in set(cols) else F.col(c)
                       for c in df.columns])
