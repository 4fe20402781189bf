"""Ragged ends against the joint normal distribution of all changes, and refetch plans against a greedy walk."""

import datetime as dt
import json
import random

import numpy as np
import pytest

from heatpanel.plans import nowcast, refetch


def conditional(levels, covariance):
    """Mean and standard deviation of every level after its series' first value, from one joint distribution."""
    months, n = levels.shape
    changes = np.kron(np.eye(months - 1), covariance)
    first = [int(np.flatnonzero(~np.isnan(levels[:, i]))[0]) for i in range(n)]

    def since_first(t, i):
        row = np.zeros((months - 1, n))
        row[first[i]:t, i] = 1
        return row.ravel()

    known = [(t, i) for i in range(n) for t in range(first[i] + 1, months) if not np.isnan(levels[t, i])]
    a = np.array([since_first(t, i) for t, i in known])
    y = np.array([levels[t, i] - levels[first[i], i] for t, i in known])
    gain = changes @ a.T @ np.linalg.inv(a @ changes @ a.T)
    mean, cov = gain @ y, changes - gain @ a @ changes

    def of(t, i):
        row = since_first(t, i)
        return levels[first[i], i] + row @ mean, np.sqrt(max(row @ cov @ row, 0))

    return of


@pytest.mark.parametrize("seed", range(6))
def test_estimates_equal_the_joint_distribution(seed):
    rng = np.random.default_rng(seed)
    mix = rng.normal(size=(4, 4))
    covariance = mix @ mix.T + 0.1 * np.eye(4)
    levels = 50 + np.cumsum(rng.multivariate_normal(np.zeros(4), covariance, 14), 0)
    levels[rng.random(levels.shape) < 0.25] = np.nan  # gaps, late starts
    levels[5] = 50 + rng.normal(size=4)
    for i, missing in enumerate((0, 2, 5, 7)):
        levels[len(levels) - missing:, i] = np.nan
    mean, sd = nowcast.level_estimates(levels, covariance)
    of = conditional(levels, covariance)
    for i in range(4):
        last = np.flatnonzero(~np.isnan(levels[:, i]))[-1]
        for t in range(last + 1, len(levels)):
            assert np.allclose((mean[t, i], sd[t, i]), of(t, i), atol=1e-8)


def test_ragged_ends_of_markets(spark):
    def month(i):
        return (dt.date(2020 + i // 12, i % 12 + 1, 28))

    rng = np.random.default_rng(1)
    a = np.cumsum(rng.normal(size=48))
    rows = [("A", month(i), float(a[i]), float(3 * a[i] + 0.1 * rng.normal()) if i < 45 else None, 7.0 if i < 40 else None) for i in range(48)]
    rows += [("B", month(0), None, 1.0, None), ("B", month(1), 2.0, None, None)]
    panel = spark.createDataFrame(rows, "market string, date date, x double, y double, z double")
    got = {(r["market"], r["series"], r["date"]): r for r in nowcast.ragged_ends(panel, ["x", "y", "z"]).collect()}
    assert {k for k in got if k[0] == "B"} == {("B", "y", month(1))}
    one = got["B", "y", month(1)]
    assert (one["last_date"], one["last_value"], one["estimate"], one["sd"]) == (month(0), 1.0, 1.0, None)
    assert len(got) == 1 + 3 + 8
    assert all(got["A", "z", month(i)]["estimate"] == 7.0 and got["A", "z", month(i)]["sd"] is None for i in range(40, 48))
    # a series that never changes leaves no month with all three, so changes count as unrelated
    assert [round(got["A", "y", month(i)]["estimate"] - rows[44][3], 9) for i in (45, 46, 47)] == [0, 0, 0]
    # without it, y follows x
    follows = {r["date"]: r for r in nowcast.ragged_ends(panel.where("market = 'A'"), ["x", "y"]).collect()}
    for i in (45, 46, 47):
        assert abs(follows[month(i)]["estimate"] - 3 * a[i]) < 5 * follows[month(i)]["sd"] + 0.5 < 2.5
    assert nowcast.ragged_ends(panel.limit(0), ["x", "y", "z"]).count() == 0


def test_correlation_of_changes(spark):
    rows = [("A", dt.date(2020 + i // 12, i % 12 + 1, 28), float(i % 3), float(-2 * (i % 3))) for i in range(40)]
    panel = spark.createDataFrame(rows, "market string, date date, x double, y double")
    assert np.allclose(nowcast.change_correlation(panel, ["x", "y"]), [[1, -1], [-1, 1]])
    assert (nowcast.change_correlation(panel.where("date < '2021-01-01'"), ["x", "y"]) == np.eye(2)).all()


def test_refetch_plan_equals_a_greedy_walk(spark):
    pick = random.Random(2)
    pages, want = [], set()
    for s in range(60):
        missing, total, usable = set(), 0, False
        held = set()
        for _ in range(pick.randint(1, 6)):
            offset, n, count = pick.randrange(0, 40), pick.randrange(0, 12), pick.choice([None, 0, 35, 60])
            ok = pick.random() < 0.7
            # made-up responses; a body that was cut off can't be used
            body = json.dumps({"count": count, "observations": [{"date": "2020-01-01", "value": "1"}] * n})
            pages.append((len(pages), f"M{s}", "S", None, 200, offset, body if ok else body[:-3]))
            if ok:
                usable = True
                held |= set(range(offset, offset + n))
                total = max(total, count or 0)
        total = max(total, max(held, default=-1) + 1)
        missing = sorted(set(range(total)) - held)
        if not usable:
            want.add((f"M{s}", "S", 0, None))
        while missing:
            taken = [m for m in missing if m < missing[0] + 10]
            want.add((f"M{s}", "S", missing[0], len(taken)))
            missing = missing[len(taken):]
    schema = "page_id bigint, market string, series_code string, fetched_at timestamp, http_status int, page_offset int, body string"
    df = spark.createDataFrame([*pages, (-1, "M0", "other", None, 200, 9, "{}")], schema)
    catalog = spark.createDataFrame([("S",)], "series_code string")
    got = [tuple(r) for r in refetch.refetch_plan(df, catalog, page_size=10).collect()]
    assert len(got) == len(want) and set(got) == want
    assert refetch.refetch_plan(df.limit(0), catalog).count() == 0
