"""History documents and the expanding percentile, on small inputs worked by hand."""

import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from heatpanel import sinks
from heatpanel.operators.windows import expanding_percentile
from heatpanel.plans import score


def test_history_documents_hold_an_array_a_date_and_flags(spark, scratch):
    pillars = ", ".join(f"{p} double" for p in score.PILLAR_NAMES)
    rows = [("A", dt.date(2020, 2, 29), 1.0, None, 3.0, 4.0, 5.0, 60.0, "Warm"), ("A", dt.date(2020, 1, 31), *[2.0] * 5, 50.0, "Normal"),
            ("A", dt.date(2020, 3, 31), *[None] * 7)]
    scores = spark.createDataFrame(rows, f"market string, date date, {pillars}, heat_score double, regime string")
    flags = spark.createDataFrame([("A", True, False, None, True)], "market string, has_cape boolean, has_margin boolean, has_naaim boolean, has_aaii boolean")
    docs = score.history_json(scores, flags).select("market", score.history_document().alias("doc"))
    sinks.write_json_per_market(docs, f"{scratch}/json", "doc")
    [path] = glob.glob(f"{scratch}/json/market=A/*.txt")
    with open(path) as f:
        doc = json.load(f)
    assert [r["date"] for r in doc["records"]] == ["2020-01-31", "2020-02-29"]
    assert doc["records"][1][score.PILLAR_NAMES[1]] is None and doc["records"][1]["heat_score"] == 60.0
    assert {k: v for k, v in doc.items() if k != "records"} == {
        "last_updated": "2020-02-29", "has_cape": True, "has_margin": False, "has_naaim": None, "has_aaii": True}


def test_expanding_percentile_builds_its_history_once(spark):
    rows = spark.createDataFrame([("A", dt.date(2020, 1, d), v) for d, v in ((1, 3.0), (2, 1.0), (3, None), (4, 3.0))], "market string, date date, v double")
    ranked = rows.select("date", expanding_percentile(F.col("v"), ["market"], min_periods=2).alias("pct"))
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(") == 1
    assert [r["pct"] for r in ranked.orderBy("date").collect()] == [None, 50.0, None, (1 + 1.5) / 3 * 100]


def test_latest_reading_and_last_rows(spark):
    def row(market, month, value, regime):
        # pillars next to the edges of their bands; a month without a score still has some
        return (market, dt.date(2024, month, 28), 29.9, 30.0, 74.9, 75.0, None if value is None else 85.0, value, regime)

    rows = [row("A", m, None, None) for m in (1, 2)] + [row("A", m, 50.0 + m, "Normal") for m in range(3, 8)] + [row("A", 8, None, None)]
    rows.append(row("B", 1, None, None))
    scores = spark.createDataFrame(rows, "market string, date date, " + ", ".join(f"{p} double" for p in score.PILLAR_NAMES)
                                   + ", heat_score double, regime string")
    got = {r["component"]: tuple(r)[2:] for r in score.current_reading(scores).collect()}
    day = dt.date(2024, 7, 28)
    assert got == {"heat_score": (day, 57.0, "Normal"), "valuation": (day, 29.9, "Cold"), "momentum": (day, 30.0, "Normal"),
                   "sentiment": (day, 74.9, "Warm"), "credit_liq": (day, 75.0, "Overheated"), "macro_gap": (day, 85.0, "Extreme")}
    last = score.latest_rows(scores).orderBy("market", "rank_from_end").collect()
    assert [(r["market"], r["rank_from_end"], r["date"].month, r["heat_score"]) for r in last] == [
        ("A", 1, 8, None), *[("A", 9 - m, m, 50.0 + m) for m in (7, 6, 5, 4, 3)], ("B", 1, 1, None)]
