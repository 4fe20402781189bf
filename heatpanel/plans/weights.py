"""Whether other pillar weights would have warned better than the current ones, year by year."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatpanel.operators.scoring import row_mean
from heatpanel.plans.analytics import forward_change
from heatpanel.plans.score import PILLAR_NAMES
from heatpanel.spec import ScoreSpec

STEPS = 20
CHOSEN = ("year int, " + ", ".join(f"{p} double" for p in PILLAR_NAMES)
          + ", n_train bigint, n_test bigint, corr_tuned double, corr_current double")


def candidate_weights(steps: int = STEPS) -> np.ndarray:
    """All weights of the five pillars in multiples of 1 / ``steps`` that sum to one, the first pillars' greatest first."""
    parts = range(steps, -1, -1)
    return np.array([(*w, steps - sum(w)) for w in product(parts, repeat=len(PILLAR_NAMES) - 1) if sum(w) <= steps]) / steps


def correlations(moments: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pearson correlation of each weighted pillar sum with the price change; NaN where it is undefined.

    ``moments`` holds the sums of products of (1, pillars, price change).
    """
    n, total, products = moments[0, 0], moments[0, 1:], moments[1:, 1:]
    spread = products - np.outer(total, total) / n
    own = np.einsum("wi,ij,wj->w", weights, spread[:-1, :-1], weights)
    # what is left of a constant is rounding
    own[own <= 1e-12 * np.einsum("wi,ij,wj->w", weights, products[:-1, :-1], weights)] = np.nan
    change = spread[-1, -1] if spread[-1, -1] > 1e-12 * products[-1, -1] else np.nan
    return weights @ spread[:-1, -1] / np.sqrt(own * change)


def tuned_weights(percentiles: DataFrame, prices: DataFrame, spec: ScoreSpec = ScoreSpec(), least_rows: int = 36) -> DataFrame:
    """One row per year with the weights chosen from the years before, and how they and the current ones did.

    Hotter should mean worse: the weights with the lowest correlation between their
    score and the price change over the next twelve months win, earlier candidates
    first among equals.  A year learns from months whose outcome was known before it
    began.  The rows of all markets are reduced to the sums of products of each year,
    a table bounded by the calendar, from which every candidate is judged.
    """
    pillars = [row_mean([F.col(m) for m in spec.pillars[p]]).alias(p) for p in PILLAR_NAMES]
    rows = percentiles.select("market", "date", *pillars).join(forward_change(prices), ["market", "date"]).dropna()
    # centred near their means, so that sums of squares keep their digits
    values = [F.lit(1.0), *[F.col(p) - 50 for p in PILLAR_NAMES], F.col("fwd")]
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    by_year = rows.groupBy(F.year("date").alias("year")).agg(*[F.sum(values[i] * values[j]) for i, j in pairs]).orderBy("year").collect()
    moments = {}
    for year, *sums in by_year:
        m = moments[year] = np.zeros((len(values), len(values)))
        for (i, j), s in zip(pairs, sums):
            m[i, j] = m[j, i] = s
    candidates, current = candidate_weights(), np.array([[spec.weights[p] for p in PILLAR_NAMES]])
    chosen = []
    for year, test in moments.items():
        # the twelfth month after one of the year before last ends before this year
        train = sum((m for y, m in moments.items() if y <= year - 2), np.zeros_like(test))
        if train[0, 0] < least_rows:
            continue
        found = correlations(train, candidates)
        if np.isnan(found).all():
            continue
        best = candidates[[int(np.nanargmin(found.round(12)))]]
        tuned, now = (None if np.isnan(c) else float(c) for w in (best, current) for c in correlations(test, w))
        chosen.append((year, *map(float, best[0]), int(train[0, 0]), int(test[0, 0]), tuned, now))
    return percentiles.sparkSession.createDataFrame(chosen, CHOSEN)
