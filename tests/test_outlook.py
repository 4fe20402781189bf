"""Price triggers, weight tuning and AUC bands against direct recomputation."""

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from heatpanel.functions.scalars import REGIME_LABELS
from heatpanel.plans import score, triggers, weights
from heatpanel.plans.feeds import Feeds
from heatpanel.spec import SIGNALS, ScoreSpec
from conftest import data_dir


def test_regimes_change_at_the_triggers(spark):
    """The score is worked out again with the latest price a little above and below each trigger."""
    f = Feeds(spark, data_dir("sf0.01"))
    got = {r["market"]: r for r in triggers.price_triggers(f.filled, f.signals, f.percentiles, f.scores).collect()}
    assert len(got) == f.scores.where("heat_score is not null").select("market").distinct().count()
    tries = []
    for r in got.values():
        assert r["cooler_at"] is None or r["cooler_at"] <= r["price"] * (1 + 1e-9)
        assert r["hotter_at"] is None or r["hotter_at"] >= r["price"] * (1 - 1e-9)
        tries += [(r["market"], r["date"], side, r[side] * (1 + e)) for side in ("hotter_at", "cooler_at") if r[side] for e in (-1e-7, 1e-7)]
        tries += [(r["market"], r["date"], side, r["price"] * x) for side, x in (("hotter_at", 1e9), ("cooler_at", 1e-9)) if r[side] is None]
    assert {t[2] for t in tries} == {"hotter_at", "cooler_at"}
    wanted = spark.createDataFrame([(*t, i) for i, t in enumerate(tries)], "market string, at date, side string, new double, i int")
    price = F.when(F.col("date") == F.col("at"), F.col("new"))
    varied = (f.filled.join(wanted, "market").where("date <= at").withColumn("market", F.col("i").cast("string"))
              .withColumns({c: F.coalesce(price, F.col(c)) for c in ("sp500", "sp500_long")}).select(*f.filled.columns))
    again = score.heat_scores(score.signal_percentiles(score.signal_table(varied))).join(
        wanted.select(F.col("i").cast("string").alias("market"), F.col("at").alias("date")), ["market", "date"])
    regimes = {int(r["market"]): REGIME_LABELS.index(r["regime"]) for r in again.collect()}
    for i, (market, _, side, new) in enumerate(tries):
        now, r = REGIME_LABELS.index(got[market]["regime"]), got[market]
        if side == "hotter_at":
            assert (regimes[i] > now) == (r[side] is not None and new > r[side])
        else:
            assert (regimes[i] < now) == (r[side] is not None and new < r[side])


def test_weights_are_chosen_from_earlier_years(spark):
    rng = np.random.default_rng(4)
    spec, rows = ScoreSpec(), []
    for market in "AB":
        price = 100 * np.exp(np.cumsum(rng.normal(0, 0.05, 72)))
        for i in range(72):
            # made-up percentiles; one is missing now and then
            pct = [None if rng.random() < 0.05 else float(v) for v in rng.uniform(0, 100, len(SIGNALS))]
            rows.append((market, dt.date(2015 + i // 12, i % 12 + 1, 28), float(price[i]), *pct))
    schema = "market string, date date, spx double, " + ", ".join(f"{s} double" for s in SIGNALS)
    df = spark.createDataFrame(rows, schema)
    got = {r["year"]: r for r in weights.tuned_weights(df, df.select("market", "date", "spx")).collect()}

    table = pd.DataFrame(rows, columns=["market", "date", "spx", *SIGNALS])
    table["fwd"] = table.groupby("market")["spx"].shift(-12) / table["spx"] - 1
    for p, members in spec.pillars.items():
        table[f"p_{p}"] = table[list(members)].astype(float).mean(axis=1)
    pillars = [f"p_{p}" for p in score.PILLAR_NAMES]
    table = table.dropna(subset=[*pillars, "fwd"])
    year = np.array([d.year for d in table["date"]])
    candidates = [w for w in product(range(21), repeat=5) if sum(w) == 20]
    assert len(candidates) == len(weights.candidate_weights()) == 10626

    def correlation(part, w):
        x, y = part[pillars].to_numpy() @ np.array(w).T, part["fwd"].to_numpy()
        x, y = x - x.mean(0), y - y.mean()
        return (x * y[:, None]).sum(0) / np.sqrt((x ** 2).sum(0) * (y ** 2).sum())

    expected = [y for y in sorted(set(year)) if (year <= y - 2).sum() >= 36]
    assert list(got) == expected and len(expected) >= 2
    for y in expected:
        train, test = table[year <= y - 2], table[year == y]
        best = np.array(candidates[int(np.argmin(correlation(train, candidates)))]) / 20
        r = got[y]
        assert np.allclose([r[p] for p in score.PILLAR_NAMES], best)
        assert (r["n_train"], r["n_test"]) == (len(train), len(test))
        current = [spec.weights[p] for p in score.PILLAR_NAMES]
        assert np.allclose([r["corr_tuned"], r["corr_current"]], correlation(test, [best, current]), atol=1e-9)
    assert weights.tuned_weights(df.limit(0), df.select("market", "date", "spx")).count() == 0
