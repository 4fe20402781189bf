"""Scalar expressions and single-series window operators on small hand-made inputs."""

import datetime as dt
import math

from pyspark.sql import functions as F

from heatpanel.functions import scalars as S
from heatpanel.operators import align, windows as W


def _num(v, typ="double"):
    return float(v) if typ == "double" and v is not None else v


def _col(spark, values, typ="double"):
    return spark.createDataFrame([(i, _num(v, typ)) for i, v in enumerate(values)], f"i int, x {typ}")


def _series(spark, values):
    d0 = dt.date(2020, 1, 31)
    rows = [("k", d0 + dt.timedelta(days=31 * i), _num(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "market string, date date, x double")


def _collect(df, col):
    return [r[col] for r in df.orderBy("date" if "date" in df.columns else "i").collect()]


def test_regime_bands(spark):
    df = _col(spark, [29.99, 30, 59.96, 60, 75, 85, None])
    got = _collect(df.select("i", S.band("x").alias("b")), "b")
    assert got == ["Cold", "Normal", "Normal", "Warm", "Overheated", "Extreme", None]


def test_asymmetry_bands(spark):
    df = _col(spark, [0.20, 0.05, -0.05, -0.20, 0.21, -0.3])
    got = _collect(df.select("i", S.asymmetry_band("x").alias("b")), "b")
    assert got == ["Mild bullish asymmetry", "Neutral", "Neutral", "Mild downside asymmetry",
                   "Strong upside asymmetry", "Strong downside asymmetry"]


def test_extract_number_loses_sign_and_rejects_text(spark):
    df = _col(spark, ["-1,234.5 est", "abc", "est. 4.5", "† 35.62", "1.2.3"], "string")
    got = _collect(df.select("i", S.extract_number("x").alias("v")), "v")
    assert got == [1234.5, None, None, 35.62, None]


def test_half_even_rounding(spark):
    df = _col(spark, [0.25, 0.35, 66.25, -0.25])
    got = _collect(df.select("i", S.round_half_even("x", 1).alias("v")), "v")
    assert got == [0.2, 0.4, 66.2, -0.2]


def test_decimal_parse(spark):
    df = _col(spark, ["1.5", ".", "1e5", "-2", "+.5", "NaN", " 3", "4."], "string")
    got = _collect(df.select("i", S.parse_decimal("x").alias("v")), "v")
    assert got == [1.5, None, None, -2.0, 0.5, None, None, 4.0]


def test_forward_fill(spark):
    df = _series(spark, [None, 1, None, 2])
    got = _collect(align.forward_fill(df, ["x"]), "x")
    assert got == [None, 1, 1, 2]


def test_pct_change_zero_divisor(spark):
    df = _series(spark, [2, 0, 3])
    got = _collect(df.select("date", W.pct_change(F.col("x"), 1, ["market"]).alias("v")), "v")
    assert got == [None, -1, None]


def test_rolling_mean_needs_full_window(spark):
    df = _series(spark, [1, 2, 3, None, 5])
    got = _collect(df.select("date", W.rolling_mean(F.col("x"), 3, ["market"]).alias("v")), "v")
    assert got == [None, None, 2, None, None]


def test_expanding_percentile_ties(spark):
    df = _series(spark, [10, 20, 20, 5, 20])
    got = _collect(df.select("date", W.expanding_percentile(F.col("x"), ["market"], min_periods=1).alias("v")), "v")
    assert [round(v, 6) for v in got] == [100, 100, round(250 / 3, 6), 25, 80]


def test_expanding_percentile_skips_nulls(spark):
    df = _series(spark, [10, None, 5])
    got = _collect(df.select("date", W.expanding_percentile(F.col("x"), ["market"], min_periods=2).alias("v")), "v")
    assert got == [None, None, 50]


def test_long_series_percentile_matches_frame_version(spark):
    import random
    rnd = random.Random(7)
    # made-up series with many ties and a few gaps
    vals = [float(rnd.randint(0, 30)) if rnd.random() > 0.1 else None for _ in range(700)]
    df = _series(spark, vals)
    exact = df.select("date", W.expanding_percentile(F.col("x"), ["market"], min_periods=36).alias("v"))
    fast = W.expanding_percentile_long(df.filter("x is not null").withColumnRenamed("x", "value"), ["market"],
                                       min_periods=36)
    a = {r["date"]: r["v"] for r in exact.collect() if r["v"] is not None}
    b = {r["date"]: r["pct"] for r in fast.collect() if r["pct"] is not None and not math.isnan(r["pct"])}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_forward_extrema_and_labels(spark):
    from heatpanel.plans.tactical import forward_move_labels
    from heatpanel.spec import TacticalSpec
    df = _series(spark, [100, 105, 95, 100]).withColumnRenamed("x", "sp500")
    got = forward_move_labels(df, TacticalSpec(horizon=2)).orderBy("date").collect()
    assert [r["rally"] for r in got] == [1.0, 0.0, None, None]
    assert [r["decline"] for r in got] == [1.0, 1.0, None, None]


def test_resample_last_keeps_empty_months(spark):
    rows = [("k", dt.date(2020, 1, 2), 1.0), ("k", dt.date(2020, 1, 30), None), ("k", dt.date(2020, 3, 2), 3.0)]
    df = spark.createDataFrame(rows, "market string, date date, x double")
    m = align.fill_month_gaps(align.month_end_last(df, ["x"]), ["x"])
    got = [(r["date"], r["x"]) for r in m.orderBy("date").collect()]
    assert got == [(dt.date(2020, 1, 31), 1.0), (dt.date(2020, 2, 29), None), (dt.date(2020, 3, 31), 3.0)]
    mean = align.resample_mean(df, "x")
    assert [(r["date"], r["x"]) for r in mean.orderBy("date").collect()] == [
        (dt.date(2020, 1, 31), 1.0), (dt.date(2020, 3, 31), 3.0)]


def test_month_end_dedup_keeps_latest_date(spark):
    rows = [("k", dt.date(2020, 6, 1), 40.0, 1), ("k", dt.date(2020, 6, 18), 41.0, 0)]
    df = spark.createDataFrame(rows, "market string, date date, value double, row_idx int")
    out = align.dedup_keep_last(df.withColumn("orig", F.col("date")), ["value"], ["market"], ["orig", "row_idx"])
    assert [(r["date"], r["value"]) for r in out.collect()] == [(dt.date(2020, 6, 30), 41.0)]


def test_row_mean_and_weighted_score(spark):
    from heatpanel.operators.scoring import row_mean, weighted_score
    df = spark.createDataFrame([(10.0, None, 30.0)], "a double, b double, c double")
    r = df.select(row_mean([F.col("a"), F.col("b"), F.col("c")]).alias("m"),
                  weighted_score({"a": 0.5, "b": 0.5}).alias("w")).first()
    assert r["m"] == 20 and r["w"] is None


def test_dyadic_percentile_exact_and_bounded(spark):
    import random
    rnd = random.Random(9)
    d0 = dt.date(2001, 1, 1)
    # made-up series with ties, long enough for the approximation to drop blocks
    rows = [("k", d0 + dt.timedelta(days=i), float(rnd.randint(0, 60))) for i in range(1500)]
    df = spark.createDataFrame(rows, "market string, date date, value double")
    ref = {r["date"]: r["pct"] for r in W.expanding_percentile_long(df, ["market"]).collect()}
    exact = {r["date"]: r["pct"] for r in W.expanding_percentile_blocks(df, ["market"]).collect()}
    approx = {r["date"]: r["pct"] for r in W.expanding_percentile_blocks(df, ["market"], tolerance=0.009).collect()}
    for day, want in ref.items():
        if want is None or math.isnan(want):
            assert exact[day] is None and approx[day] is None
        else:
            assert exact[day] == want
            assert abs(approx[day] - want) < 1.0


def test_block_percentile_keeps_one_row_per_value(spark):
    rows = [(m, dt.date(2001, 1, 1) + dt.timedelta(days=i), float(i * 7 % 11)) for m in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "market string, date date, value double")
    ranked = W.expanding_percentile_blocks(df, ["market"], tolerance=0.009)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Expand" not in plan and "Union" not in plan
    # every level reuses the one partitioning by key
    assert plan.count("Exchange hashpartitioning") == 1
    assert ranked.count() == len(rows)


def test_percentiles_of_many_columns_match_frame_version(spark):
    import random
    rnd = random.Random(3)
    # made-up columns with ties and gaps, one of them empty
    value = lambda: float(rnd.randint(-9, 9)) if rnd.random() > 0.2 else None
    rows = [(m, dt.date(2001, 1, 1) + dt.timedelta(days=i), value(), value(), None) for m in ("a", None) for i in range(300)]
    df = spark.createDataFrame(rows, "market string, date date, x double, y double, z double").orderBy("x")
    cols = ["x", "y", "z"]
    want = df.select("market", "date", *[W.expanding_percentile(F.col(c), ["market"]).alias(c) for c in cols])
    got = W.expanding_percentiles(df, ["market"], cols)
    assert got.columns == want.columns
    assert set(map(tuple, got.collect())) == set(map(tuple, want.collect()))


def test_signal_percentiles_keep_no_history_per_row(spark):
    from heatpanel.plans.score import signal_percentiles
    from heatpanel.spec import SIGNALS
    signals = spark.createDataFrame([], "market string, date date, " + ", ".join(f"{s} double" for s in SIGNALS))
    assert "collect_list" not in signal_percentiles(signals)._jdf.queryExecution().optimizedPlan().toString()


def test_iso_dates_are_cast_and_not_parsed_by_a_format(spark):
    from heatpanel.functions.scalars import parse_iso_date
    texts = ["2024-02-29", "2023-02-29", "2024-2-9", " 2024-02-09", "2024-02-09 ", "2024-02-09T00:00", "2024", "", None]
    df = spark.createDataFrame([(x,) for x in texts], "x string").select("x", parse_iso_date("x").alias("d"))
    assert [r["d"] for r in df.collect()] == [dt.date(2024, 2, 29)] + [None] * 8
    assert "gettimestamp" not in df._jdf.queryExecution().optimizedPlan().toString()
