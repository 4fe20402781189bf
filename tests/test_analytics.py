"""Cross-market views on small inputs worked by hand."""

import datetime as dt

import pytest

from heatpanel.plans import analytics
from heatpanel.plans.score import PILLAR_NAMES
from heatpanel.spec import SIGNALS

SCORES = "market string, date date, " + ", ".join(f"{p} double" for p in PILLAR_NAMES) + ", heat_score double, regime string"


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 28)


def test_rank_shares_ties_and_counts_markets(spark):
    scores = spark.createDataFrame([(m, month(0), *[1.0] * 5, s, "x") for m, s in (("A", 50.0), ("B", 70.0), ("C", 50.0), ("D", 10.0), ("E", None))], SCORES)
    got = {r["market"]: (r["rank"], r["n_markets"]) for r in analytics.market_rank(scores).collect()}
    assert got == {"B": (1, 4), "A": (2, 4), "C": (2, 4), "D": (4, 4)}


def test_analogues_are_the_nearest_months_with_a_known_outcome(spark):
    values = [10.0, 20.0, 20.0, 90.0] + [99.0] * 11 + [21.0]
    scores = spark.createDataFrame([("A", month(i), v, *[5.0] * 4, v, "x") for i, v in enumerate(values)], SCORES)
    prices = spark.createDataFrame([("A", month(i), 100.0 + i) for i in range(16)], "market string, date date, spx double")
    got = [(r["rank"], r["date"], r["distance"], r["as_of"]) for r in analytics.historical_analogues(scores, prices, 3).orderBy("rank").collect()]
    assert got == [(1, month(2), 1.0, month(15)), (2, month(1), 1.0, month(15)), (3, month(0), 11.0, month(15))]
    first = analytics.historical_analogues(scores, prices, 1).first()
    assert first["fwd_12m"] == pytest.approx(114 / 102 - 1)


def test_blockers_count_missing_pillars(spark):
    scores = spark.createDataFrame([("A", month(0), None, None, 1.0, 1.0, 1.0, None, None), ("A", month(1), None, 1.0, 1.0, 1.0, 1.0, None, None),
                                    ("A", month(2), *[1.0] * 5, 1.0, "x")], SCORES)
    got = {r["pillar"]: tuple(r)[2:] for r in analytics.score_blockers(scores).collect()}
    assert got[PILLAR_NAMES[0]] == (3, 2, 1, month(1), False)
    assert got[PILLAR_NAMES[1]] == (3, 1, 0, month(0), False) and got[PILLAR_NAMES[4]] == (3, 0, 0, None, False)


def test_signal_power_is_a_rank_correlation(spark):
    names = list(SIGNALS)
    pct = spark.createDataFrame([(m, month(0), *([v] + [None] * (len(names) - 1))) for m, v in (("A", 1.0), ("B", 2.0), ("C", 9.0))]
                                + [(m, month(1), *([5.0] * 1 + [None] * (len(names) - 1))) for m in "ABC"],
                                "market string, date date, " + ", ".join(f"{s} double" for s in names))
    prices = spark.createDataFrame([(m, month(i), 100.0 if i < 12 else end) for m, end in (("A", 130.0), ("B", 120.0), ("C", 90.0)) for i in range(14)],
                                   "market string, date date, spx double")
    [row] = analytics.signal_power(pct, prices).collect()
    assert (row["signal"], row["n_months"], row["n_pairs"], row["sd_ic"]) == (names[0], 1, 3, None) and row["mean_ic"] == pytest.approx(-1)
