"""Row-offset window operators per key, ordered by date.

All offsets count rows, not calendar time.  Every expression here is a plain
window expression, so several of them over the same (keys, date) spec plan as
one exchange, one sort and one window operator.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spec(keys: Sequence[str], date: str = "date"):
    return Window.partitionBy(*keys).orderBy(date)


def past(keys: Sequence[str], date: str = "date"):
    return spec(keys, date).rowsBetween(Window.unboundedPreceding, 0)


def lag_diff(c: Column, n: int, keys: Sequence[str], date: str = "date") -> Column:
    """x - x[t-n]; NULL when either is NULL."""
    return c - F.lag(c, n).over(spec(keys, date))


def pct_change(c: Column, n: int, keys: Sequence[str], date: str = "date") -> Column:
    """x / x[t-n] - 1; NULL for a NULL operand or a zero divisor."""
    return F.try_divide(c, F.lag(c, n).over(spec(keys, date))) - F.lit(1)


def rolling_mean(c: Column, n: int, keys: Sequence[str], date: str = "date") -> Column:
    """Mean of the last n rows (current included); NULL unless all n are present."""
    w = spec(keys, date).rowsBetween(1 - n, 0)
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def distance_from_mean(c: Column, n: int, keys: Sequence[str], date: str = "date") -> Column:
    """x / rolling_mean(x, n) - 1."""
    return F.try_divide(c, rolling_mean(c, n, keys, date)) - F.lit(1)


def forward_extrema(c: Column, horizon: int, keys: Sequence[str], date: str = "date") -> tuple[Column, Column]:
    """(max, min) of the next ``horizon`` rows, current excluded; NULL when fewer remain."""
    w = spec(keys, date).rowsBetween(1, horizon)
    full = F.count(F.lit(1)).over(w) == horizon
    return F.when(full, F.max(c).over(w)), F.when(full, F.min(c).over(w))


def expanding_percentile(c: Column, keys: Sequence[str], date: str = "date", min_periods: int = 36) -> Column:
    """Average-tie rank of the current value among all non-null values so far, 0-100.

    ``(less + (equal + 1) / 2) / n * 100`` with ``n`` and ``equal`` counting the
    current row; NULL for a NULL value or when ``n < min_periods``.  Only past
    rows enter the frame, so the value never looks ahead.  The frame keeps the
    key's history as an array, which suits a few short series;
    :func:`expanding_percentiles` ranks many columns and :func:`expanding_percentile_long`
    long daily series.
    """
    hist = F.collect_list(c).over(past(keys, date))

    def rank(past_values: Column) -> Column:
        n = F.size(past_values)
        less = F.size(F.filter(past_values, lambda v: v < c))
        equal = F.size(F.filter(past_values, lambda v: v == c))
        pct = (less + (equal + F.lit(1)) / F.lit(2)) / n * F.lit(100)
        return F.when(c.isNotNull() & (n >= min_periods), pct)

    # bound to one lambda variable, so that the array is built once per row and not once per use
    return F.get(F.transform(F.array(hist), rank), F.lit(0))


def _expanding_pct_numpy(values: np.ndarray, min_periods: int, block: int = 256) -> np.ndarray:
    """Exact expanding average-tie percentile of one series, O(n log n) in vectorised blocks.

    For each row: ``less`` = earlier values below it, found by binary search in
    the sorted values of all earlier blocks plus a comparison within its own
    block; ``equal`` = running count of its value.
    """
    out = np.full(len(values), np.nan)
    ok = ~np.isnan(values)
    v = values[ok]
    n = len(v)
    if n == 0:
        return out
    less, equal = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    prev = np.empty(0)
    for s in range(0, n, block):
        blk = v[s:s + block]
        inside = np.tril(blk[None, :] < blk[:, None], k=-1).sum(axis=1)
        same = np.tril(blk[None, :] == blk[:, None]).sum(axis=1)
        below = np.searchsorted(prev, blk, side="left")
        less[s:s + len(blk)] = below + inside
        equal[s:s + len(blk)] = np.searchsorted(prev, blk, side="right") - below + same
        prev = np.sort(np.concatenate([prev, blk]), kind="mergesort")
    count = np.arange(1, n + 1)
    pct = (less + (equal + 1) / 2) / count * 100
    pct[count < min_periods] = np.nan
    out[ok] = pct
    return out


def expanding_percentiles(df: DataFrame, keys: Sequence[str], values: Sequence[str], date: str = "date",
                          min_periods: int = 36) -> DataFrame:
    """(keys, date, values) with :func:`expanding_percentile` of every column in ``values``.

    One sorted pass per key ranks all columns, where the frame version reads the
    whole history again for each row and column.  A key has one row per date.
    """
    keys, values = list(keys), list(values)
    rows = df.select(*keys, date, *[F.col(v).cast("double").alias(v) for v in values])

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date, kind="stable")
        return pdf.assign(**{v: _expanding_pct_numpy(pdf[v].to_numpy(dtype="float64"), min_periods) for v in values})

    return rows.groupBy(*keys).applyInPandas(per_key, rows.schema)


def expanding_percentile_long(df: DataFrame, keys: Sequence[str], value: str = "value", date: str = "date",
                              min_periods: int = 36, out: str = "pct") -> DataFrame:
    """Expanding percentile for long series: one sorted pass per key in a Python worker.

    ``df`` holds one series per key (e.g. (market, series)) and only non-null
    values.  Spark shuffles by key; each group is one series whose length is
    bounded by the calendar (one row per day), and the Fenwick-tree pass is
    O(n log n) instead of the O(n^2) frame of :func:`expanding_percentile`.
    """
    keys = list(keys)
    schema = ", ".join([f"{k} {df.schema[k].dataType.simpleString()}" for k in keys]
                       + [f"{date} date", f"{out} double"])

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date, kind="stable")
        pct = _expanding_pct_numpy(pdf[value].to_numpy(dtype="float64"), min_periods)
        res = pdf[keys + [date]].copy()
        res[out] = pct
        return res

    return df.select(*keys, date, value).groupBy(*keys).applyInPandas(per_key, schema)


def expanding_percentile_blocks(df: DataFrame, keys: Sequence[str], value: str = "value", date: str = "date",
                                min_periods: int = 36, tolerance: float | None = None,
                                out: str = "pct") -> DataFrame:
    """Expanding percentile by a decomposition of each row's past into blocks, in Spark only.

    Positions in time are written in base 16.  Two rows of a key share the leading
    digits up to some level and differ in the next, so every earlier row is counted
    at exactly one level: among the rows with equal leading digits, ordered by value,
    it is one with a smaller next digit.  Each level is a window over one of these
    blocks; all of them use the same partitioning by key and no row is copied.

    With ``tolerance`` (e.g. 0.009) positions are rounded down to cells that hold at
    most ``2 * tolerance`` of the rows before them, which takes fewer levels.  Half
    of the earlier rows in a row's own cell count as smaller, so ``less`` is off by at
    most ``tolerance * t`` and the percentile by less than ``100 * tolerance`` points.
    ``n`` and ``equal`` are exact.
    """
    keys = list(keys)
    # cells are single rows up to twice this power of two, then double in width each time the position doubles
    exact_bits = 31 if tolerance is None else min(31, max(0, math.ceil(math.log2(1 / (2 * tolerance)))))
    n_cells = (32 - exact_bits) << exact_bits  # positions are 32-bit numbers
    ranked = (df.select(*keys, date, F.col(value).alias("_v"))
              .withColumn("_t", F.row_number().over(Window.partitionBy(*keys).orderBy(date)) - 1)
              .withColumn("_eq", F.row_number().over(Window.partitionBy(*keys, "_v").orderBy("_t")))
              .withColumn("_w", F.greatest(F.length(F.bin("_t")) - 1 - exact_bits, F.lit(0)))
              .withColumn("_cell", F.expr(f"_w * {1 << exact_bits}L + shiftright(_t, _w)"))
              # earlier rows of the own cell
              .withColumn("_own", F.expr("_t - shiftleft(shiftright(_t, _w), _w)")))
    none = F.lit(0).cast("long")
    ranked = ranked.withColumn("_less", none)
    for low in range(0, (n_cells - 1).bit_length(), 4):
        digit = F.expr(f"shiftright(_cell, {low}) & 15")
        # of equal values the latest come first, so that earlier ones are not counted
        block = (Window.partitionBy(*keys, F.expr(f"shiftright(_cell, {low + 4})")).orderBy("_v", F.desc("_cell"))
                 .rowsBetween(Window.unboundedPreceding, 0))
        smaller = [F.when(digit > d, F.count_if(digit == d).over(block)).otherwise(none) for d in range(15)]
        ranked = ranked.withColumn("_less", sum(smaller, F.col("_less")))
    n = F.col("_t") + 1
    pct = (F.col("_less") + F.col("_own") / F.lit(2.0) + (F.col("_eq") + F.lit(1)) / F.lit(2)) / n * F.lit(100)
    return ranked.select(*keys, date, F.when(n >= min_periods, pct).alias(out))
