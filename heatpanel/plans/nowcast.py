"""Estimates of the months that late series still lack, from the series that have arrived.

Monthly changes of a market's series are taken as normal with mean zero, independent
from month to month and correlated within a month.  The correlation is shared by all
markets; each market has its own scales.  A filter carries what is known of every
level through the months, and a backward pass adds what later months tell.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatpanel.spec import PANEL_COLUMNS

LEAST_MONTHS = 36
ESTIMATES = "market string, series string, date date, last_date date, last_value double, estimate double, sd double"


def _changes(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    month = Window.partitionBy("market").orderBy("date")
    return panel.select("market", *[(F.col(c) - F.lag(c).over(month)).alias(c) for c in columns])


def change_correlation(panel: DataFrame, columns: Sequence[str] = PANEL_COLUMNS, least_months: int = LEAST_MONTHS) -> np.ndarray:
    """Correlation of the series' scaled monthly changes, over all markets' months that have every one.

    A change is scaled by the root mean square of its market's changes in the
    series.  With fewer than ``least_months`` such months it is the identity.
    """
    changes = _changes(panel, columns)
    scales = changes.groupBy("market").agg(*[F.sqrt(F.avg(F.col(c) * F.col(c))).alias(f"{c}_scale") for c in columns])
    scaled = changes.dropna(subset=list(columns)).join(scales, "market").select(
        *[F.try_divide(c, f"{c}_scale").alias(c) for c in columns]).dropna()

    def product(a: str, b: str) -> Column:
        return F.avg(F.col(a) * F.col(b))

    n = len(columns)
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    row = scaled.agg(F.count(F.lit(1)), *[product(columns[i], columns[j]) for i, j in pairs]).first()
    if row[0] < least_months:
        return np.eye(n)
    mean = np.zeros((n, n))
    for (i, j), value in zip(pairs, row[1:]):
        mean[i, j] = mean[j, i] = value
    size = np.sqrt(np.diag(mean))
    return mean / np.outer(size, size)


def level_estimates(levels: np.ndarray, covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every level, given all that are known (not NaN).

    ``levels`` holds a row per month; changes from row to row have ``covariance``.
    Nothing is known of a series before its first value, which is why it joins the
    filter there: that value tells nothing of the other series.
    """
    n_months, n = levels.shape
    seen = ~np.isnan(levels)
    joined = np.maximum.accumulate(seen, 0)
    mean, spread = np.full((n_months, n), np.nan), np.zeros((n_months, n, n))
    now, cov = np.zeros(n), np.zeros((n, n))
    for t in range(n_months):
        before = joined[t - 1] if t else np.zeros(n, bool)
        cov = cov + covariance * np.outer(before, before)
        known = np.flatnonzero(seen[t] & before)
        if len(known):
            gain = cov[:, known] @ np.linalg.pinv(cov[np.ix_(known, known)], hermitian=True)
            now = now + gain @ (levels[t, known] - now[known])
            cov = cov - gain @ cov[known]
        now = np.where(seen[t], levels[t], now)
        exact = seen[t]
        cov[exact] = cov[:, exact] = 0
        mean[t], spread[t] = np.where(joined[t], now, np.nan), cov
    # backward to the first month that still lacks a value at the end
    first = min((int(np.flatnonzero(seen[:, i])[-1]) for i in range(n) if seen[:, i].any()), default=n_months)
    for t in range(n_months - 2, first, -1):
        own = np.flatnonzero(joined[t])
        ahead = spread[t][np.ix_(own, own)] + covariance[np.ix_(own, own)]
        back = spread[t][np.ix_(own, own)] @ np.linalg.pinv(ahead, hermitian=True)
        mean[t, own] += back @ (mean[t + 1, own] - mean[t, own])
        spread[t][np.ix_(own, own)] += back @ (spread[t + 1][np.ix_(own, own)] - ahead) @ back.T
    return mean, np.sqrt(np.maximum(np.diagonal(spread, axis1=1, axis2=2), 0))


def ragged_ends(panel: DataFrame, columns: Sequence[str] = PANEL_COLUMNS) -> DataFrame:
    """One row per market, series and month after the series' last value, with its estimate and standard deviation.

    ``panel`` has a row for every month of a market.  A series that never changed,
    or has a single value, stays outside the model: its estimate is its last value
    and it has no standard deviation.  A series without values gives no rows.
    """
    columns = list(columns)
    correlation = change_correlation(panel, columns)

    def estimate(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("date", ignore_index=True)
        levels = months[columns].to_numpy(float)
        changes = np.diff(levels, axis=0)
        n = (~np.isnan(changes)).sum(0)
        scale = np.sqrt(np.nansum(changes ** 2, 0) / np.maximum(n, 1))
        inside = np.flatnonzero(scale > 0)
        # in units of the scales, so that series of any size weigh alike
        mean, sd = level_estimates(levels[:, inside] / scale[inside], correlation[np.ix_(inside, inside)])
        found = []
        for i, name in enumerate(columns):
            last = np.flatnonzero(~np.isnan(levels[:, i]))
            if not len(last) or last[-1] == len(levels) - 1:
                continue
            last, at = int(last[-1]), np.searchsorted(inside, i)
            rows = months.loc[last + 1:, ["market", "date"]].assign(
                series=name, last_date=months["date"][last], last_value=levels[last, i], estimate=levels[last, i], sd=np.nan)
            if scale[i] > 0:
                rows["estimate"], rows["sd"] = mean[last + 1:, at] * scale[i], sd[last + 1:, at] * scale[i]
            found.append(rows)
        order = ["market", "series", "date", "last_date", "last_value", "estimate", "sd"]
        return pd.concat(found)[order] if found else pd.DataFrame(columns=order)

    # a market has one row per month, so a group is bounded by the calendar
    return (panel.select("market", "date", *columns).groupBy("market").applyInPandas(estimate, ESTIMATES)
            .withColumn("sd", F.nanvl("sd", F.lit(None))))
