"""The tactical model of one made-up market, recomputed step by step without Spark."""

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest

from heatpanel.plans import tactical
from heatpanel.spec import ALL_FEATURES, PANEL_COLUMNS, TARGETS

AHEAD = 63
SCHEMA = "market string, date date, " + ", ".join(f"{c} double" for c in PANEL_COLUMNS)


def made_up_panel(market="A", rows=900, seed=1):
    """A price with slow swings and noise; every third day, so that the history spans over seven years."""
    rng = np.random.default_rng(seed)
    t = np.arange(rows)
    data = {"sp500": 100 * np.exp(0.12 * np.sin(t / 50) + np.cumsum(rng.normal(0, 0.003, rows)))}
    for i, c in enumerate(PANEL_COLUMNS[1:]):
        data[c] = 10 + i + np.sin(t / (30 + 7 * i)) + 0.1 * rng.normal(size=rows)
    df = pd.DataFrame(data)
    df.loc[rng.random(rows) < 0.1, "vix"] = np.nan
    df.insert(0, "date", [dt.date(2015, 1, 1) + dt.timedelta(days=3 * int(i)) for i in t])
    df.insert(0, "market", market)
    return df


def features(panel, credit):
    """Features and labels of one market, by position."""
    f = panel.ffill()
    out = pd.DataFrame({"date": f["date"], "vix": f["vix"], "sp_3m_mom": f["sp500"] / f["sp500"].shift(AHEAD) - 1,
                        "dgs2_3m_chg": f["us_2y_yield"] - f["us_2y_yield"].shift(AHEAD), "breakeven": f["us_10y_breakeven"],
                        "nfci": f["nfci"], "curve_10y2y": f["us_10y_yield"] - f["us_2y_yield"], "credit": f[credit],
                        "credit_3m_chg": f[credit] - f[credit].shift(AHEAD)})
    price = f["sp500"].to_numpy()
    after = [price[i + 1:i + 1 + AHEAD] if i + AHEAD < len(price) else None for i in range(len(price))]
    out["rally"] = [np.nan if a is None else float(a.max() / p - 1 >= 0.05) for a, p in zip(after, price)]
    out["decline"] = [np.nan if a is None else float(a.min() / p - 1 <= -0.05) for a, p in zip(after, price)]
    return out


def fit(x, y, strength=0.5):
    """Penalised logistic coefficients, by Newton steps on standardised columns."""
    a, beta = np.c_[np.ones(len(x)), x], np.zeros(x.shape[1] + 1)
    keep = np.r_[0, np.ones(x.shape[1])]
    for _ in range(60):
        p = 1 / (1 + np.exp(-a @ beta))
        step = np.linalg.solve(np.diag(keep) + strength * a.T @ (a * (p * (1 - p))[:, None]), keep * beta + strength * a.T @ (p - y))
        beta = beta - step
    assert np.abs(step).max() < 1e-10
    return beta


@pytest.fixture(scope="module")
def market(spark):
    panel = made_up_panel()
    rows = [tuple(None if isinstance(v, float) and np.isnan(v) else v for v in r) for r in panel.itertuples(index=False)]
    filled = tactical.filled_daily(spark.createDataFrame(rows, SCHEMA))
    return filled, tactical.TacticalModel(filled), features(panel, "baa_spread")


def test_features_and_labels(market):
    filled, _, want = market
    got = tactical.tactical_features(filled).toPandas().sort_values("date", ignore_index=True)
    for c in (*ALL_FEATURES, *TARGETS):
        assert np.allclose(got[c].astype(float), want[c], equal_nan=True), c
    assert set(want["rally"].dropna()) == set(want["decline"].dropna()) == {0.0, 1.0}


def test_auc_net_probability_contributions_and_report(market):
    _, model, want = market
    train = want.dropna()
    x, n = train[list(ALL_FEATURES)].to_numpy(), len(train)
    block, mean, scale = n // 6, x.mean(0), x.std(0)
    latest = want.dropna(subset=list(ALL_FEATURES)).iloc[-1]
    z = (latest[list(ALL_FEATURES)].to_numpy(float) - mean) / scale
    auc, p, coefs = {}, {}, {}
    for target in TARGETS:
        y, values = train[target].to_numpy(), []
        for j in range(5):
            start = n - (5 - j) * block
            past, test, label = x[:start], x[start:start + block], y[start:start + block]
            if len(set(y[:start])) < 2 or len(set(label)) < 2:
                continue
            beta = fit((past - past.mean(0)) / past.std(0), y[:start])
            score = beta[0] + (test - past.mean(0)) / past.std(0) @ beta[1:]
            above = score[label == 1][:, None] - score[label == 0][None, :]
            values.append(((above > 0) + 0.5 * (above == 0)).mean())
        auc[target] = (np.mean(values), len(values))
        coefs[target] = fit((x - mean) / scale, y)
        p[target] = 1 / (1 + np.exp(-coefs[target][0] - z @ coefs[target][1:]))

    got = {r["target"]: (r["auc"], r["n_folds"]) for r in model.walk_forward_auc().collect()}
    for target in TARGETS:
        assert got[target][1] == auc[target][1] > 0 and abs(got[target][0] - auc[target][0]) < 1e-9
    bands = {r["target"]: r for r in model.auc_confidence_bands().collect()}
    for target in TARGETS:
        assert abs(bands[target]["auc"] - auc[target][0]) < 1e-9 and bands[target]["low"] < auc[target][0] < bands[target]["high"]
        assert bands[target]["n_blocks"] == auc[target][1] * -(-block // AHEAD)
    net = model.net_probability().first()
    assert net["as_of"] == latest["date"]
    assert np.allclose([net["p_rally"], net["p_decline"], net["net"]], [p["rally"], p["decline"], p["rally"] - p["decline"]], atol=1e-7)

    part = dict(zip(ALL_FEATURES, (coefs["rally"] - coefs["decline"])[1:] * z))
    ranked = sorted(part, key=part.get, reverse=True)
    rows = {r["feature"]: r for r in model.feature_contributions().collect()}
    assert [rows[f]["rank"] for f in ranked] == list(range(1, 9))
    for f in ranked:
        assert abs(rows[f]["contribution"] - part[f]) < 1e-6
        assert rows[f]["direction"] == ("toward rally" if part[f] >= 0 else "toward decline")

    report = json.loads(tactical.report_json(model.report()).first()["report"])
    assert list(report["contributions"]) == list(ALL_FEATURES)
    assert (report["as_of"], report["n_samples"], report["history_start"], report["credit_series"]) == (
        str(latest["date"]), n, str(train["date"].iloc[0]), "baa_spread")
    assert abs(report["net"] - (p["rally"] - p["decline"])) < 6e-5 and abs(report["auc_rally"] - auc["rally"][0]) < 6e-4


def test_credit_series_needs_seven_years(spark):
    start = dt.date(2010, 1, 1)

    def rows(market, baa_days, hy_days):
        for days in sorted({0, baa_days, hy_days, 4000}):
            yield market, start + dt.timedelta(days=days), 1.0 if days in (0, baa_days) else None, 1.0 if days in (0, hy_days) else None

    # seven years are 2556.75 days
    data = [*rows("long", 2557, 3000), *rows("short", 2556, 2557), *rows("none", 2556, 2556)]
    panel = spark.createDataFrame(data, "market string, date date, baa_spread double, hy_oas double")
    got = {r["market"]: r["credit_series"] for r in tactical.credit_series_selection(panel).collect()}
    assert got == {"long": "baa_spread", "short": "hy_oas", "none": None}


def test_folds_that_lack_a_class_are_not_usable(spark):
    model = tactical.TacticalModel.__new__(tactical.TacticalModel)
    # fold 0 trains on one class of rally, fold 1 tests one class of it; decline has both throughout
    parts = {(0, "train"): [0, 0], (0, "test"): [0, 1], (1, "train"): [0, 1], (1, "test"): [1, 1], (2, "train"): [0, 1], (2, "test"): [1, 0]}
    data = [("A", fold, role, float(v), float(i)) for (fold, role), values in parts.items() for i, v in enumerate(values)]
    model.folds = spark.createDataFrame([*data, ("A", -1, "train", 1.0, 1.0)], "market string, fold int, role string, rally double, decline double")
    got = {(r["target"], r["fold"]): (r["usable"], r["n_train"], r["n_test"]) for r in model.fold_class_check().collect()}
    assert {f: got["rally", f][0] for f in range(3)} == {0: False, 1: False, 2: True}
    assert all(got["decline", f] == (True, 2, 2) for f in range(3)) and len(got) == 6
