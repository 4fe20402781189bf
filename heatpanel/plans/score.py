"""Composite heat score: side series on the month-end spine, signals, percentiles, pillars.

The month-end panel and the side series are stacked and grouped once by
(market, date); from there every step is a window over ``market`` ordered by
date, so the whole score reuses one hash partitioning by market.  A market's
history is bounded by the calendar (one row per month), so each window task
holds a bounded amount of data however many markets there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatpanel.functions.scalars import band, iso_date, round_half_even
from heatpanel.operators import windows as W
from heatpanel.operators.align import forward_fill
from heatpanel.operators.scoring import row_mean, weighted_score
from heatpanel.spec import PANEL_COLUMNS, SIDE_COLUMNS, SIGNALS, ScoreSpec

KEYS = ["market"]
PILLAR_NAMES = ("valuation", "momentum", "sentiment", "credit_liq", "macro_gap")
FLAG_OF_SIDE = {"cape": "has_cape", "sp500_long": "has_long_price", "margin_debt": "has_margin",
                "naaim": "has_naaim", "aaii_spread": "has_aaii"}
FLAGS = tuple(FLAG_OF_SIDE.values())


def side_source_flags(panel: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
    """Per market of the month-end panel: whether each side series has any row for it."""
    parts = [panel.select("market", F.lit("_panel").alias("src"))]
    for name, df in sides.items():
        parts.append(df.select("market", F.lit(name).alias("src")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    aggs = [F.bool_or(F.col("src") == "_panel").alias("_in_panel")]
    aggs += [F.bool_or(F.col("src") == s).alias(FLAG_OF_SIDE[s]) for s in SIDE_COLUMNS]
    return stacked.groupBy("market").agg(*aggs).filter("_in_panel").drop("_in_panel")


def filled_panel_with_flags(panel: DataFrame, sides: dict[str, DataFrame], keys: list[str] = KEYS) -> DataFrame:
    """Spine rows with the side columns attached by exact date, every column carried forward.

    Spine and side rows are stacked and grouped once by (market, date).  Flags
    (whether a side has any row for the market, on the spine or not) come from
    a window over the market before off-spine rows are dropped; the forward fill
    then runs on the same partitioning.
    """
    spine_cols = list(PANEL_COLUMNS)
    side_cols = list(SIDE_COLUMNS)
    keys = list(keys)
    parts = [panel.select(*keys, "date", F.lit(True).alias("_spine"), F.lit(None).cast("string").alias("_src"),
                          *[F.col(c).cast("double") for c in spine_cols],
                          *[F.lit(None).cast("double").alias(c) for c in side_cols])]
    for name in side_cols:
        if name not in sides:
            continue
        parts.append(sides[name].select(
            *keys, "date", F.lit(False).alias("_spine"), F.lit(name).alias("_src"),
            *[F.lit(None).cast("double").alias(c) for c in spine_cols],
            *[(F.col(name) if c == name else F.lit(None)).cast("double").alias(c) for c in side_cols]))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    # every market's rows in one partition: later windows reuse this layout
    stacked = stacked.repartition(*keys)
    grouped = (stacked.groupBy(*keys, "date")
               .agg(F.bool_or("_spine").alias("_spine"),
                    *[F.bool_or(F.col("_src") == s).alias(f"_has_{s}") for s in side_cols],
                    *[F.first(F.col(c), ignorenulls=True).alias(c) for c in spine_cols + side_cols]))
    whole = Window.partitionBy(*keys)
    flagged = grouped.select(*keys, "date", "_spine", *spine_cols, *side_cols,
                             *[F.coalesce(F.max(F.col(f"_has_{s}")).over(whole), F.lit(False)).alias(FLAG_OF_SIDE[s])
                               for s in side_cols])
    on_spine = flagged.filter("_spine").drop("_spine")
    return forward_fill(on_spine, spine_cols + side_cols, keys=keys)


def filled_score_panel(panel: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
    return filled_panel_with_flags(panel, sides).select("market", "date", *PANEL_COLUMNS, *SIDE_COLUMNS)


def with_price(filled: DataFrame) -> DataFrame:
    """Add ``spx``: the long price series if the market has one, else the panel price."""
    return filled.withColumn("spx", F.when(F.col("has_long_price"), F.col("sp500_long")).otherwise(F.col("sp500")))


def signal_table(filled: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """The twelve monthly heat signals per market, from the filled panel with flags.

    Higher always means hotter: volatility, credit spread, its change and the
    financial-conditions index are negated before ranking.
    """
    f = with_price(filled)
    spx, credit = F.col("spx"), F.col("baa_spread")
    k = list(keys)
    mom_12m = W.pct_change(spx, 12, k)
    sig = {
        "valuation": F.when(F.col("has_cape"), F.col("cape")).otherwise(-F.col("us_10y_yield")),
        "mom_3m": W.pct_change(spx, 3, k),
        "mom_12m": mom_12m,
        "dist_12m_avg": W.distance_from_mean(spx, 12, k),
        "vix_inv": -F.col("vix"),
        "naaim": F.when(F.col("has_naaim"), F.col("naaim")),
        "aaii": F.when(F.col("has_aaii"), F.col("aaii_spread")),
        "credit_inv": -credit,
        "credit_chg_3m_inv": -W.lag_diff(credit, 3, k),
        "nfci_inv": -F.col("nfci"),
        "margin_yoy": F.when(F.col("has_margin"), W.pct_change(F.col("margin_debt"), 12, k)),
        "macro_gap": mom_12m - W.pct_change(F.col("consumer_sentiment"), 12, k),
    }
    return f.select(*k, "date", *[sig[s].alias(s) for s in SIGNALS])


def signal_percentiles(signals: DataFrame, spec: ScoreSpec = ScoreSpec(), keys: list[str] = KEYS) -> DataFrame:
    """Each signal ranked against its own past, 0-100, NULL during the warm-up."""
    return W.expanding_percentiles(signals, keys, SIGNALS, min_periods=spec.min_periods)


def heat_scores(pct: DataFrame, spec: ScoreSpec = ScoreSpec(), keys: list[str] = KEYS) -> DataFrame:
    """Pillars (means of their members' percentiles), weighted score and regime; rounded last.

    The regime is taken from the unrounded score, then pillars and score are
    rounded half to even.
    """
    pillars = {p: row_mean([F.col(m) for m in members]).alias(p) for p, members in spec.pillars.items()}
    with_pillars = pct.select(*keys, "date", *pillars.values())
    scored = (with_pillars.withColumn("heat_score", weighted_score(spec.weights))
              .withColumn("regime", band("heat_score")))
    return scored.select(*keys, "date",
                         *[round_half_even(F.col(p), spec.places).alias(p) for p in PILLAR_NAMES],
                         round_half_even(F.col("heat_score"), spec.places).alias("heat_score"), "regime")


def score_history(panel: DataFrame, sides: dict[str, DataFrame], spec: ScoreSpec = ScoreSpec(),
                  keys: list[str] = KEYS) -> DataFrame:
    filled = filled_panel_with_flags(panel, sides, keys)
    return heat_scores(signal_percentiles(signal_table(filled, keys), spec, keys), spec, keys)


COMPONENTS = ("heat_score",) + PILLAR_NAMES


def current_reading(scores: DataFrame) -> DataFrame:
    """Latest scored month per market; the score and each pillar banded from its rounded value."""
    latest = (scores.filter(F.col("heat_score").isNotNull()).groupBy("market")
              .agg(F.max_by(F.struct("date", *COMPONENTS), F.col("date")).alias("_r")))
    stack = "stack({}, {}) as (component, value)".format(
        len(COMPONENTS), ", ".join(f"'{c}', _r.{c}" for c in COMPONENTS))
    return (latest.select("market", F.col("_r.date").alias("date"), F.expr(stack))
            .select("market", "component", "date", "value", band("value").alias("band")))


HISTORY_FIELDS = ("date",) + PILLAR_NAMES + ("heat_score", "regime")


def history_json(scores: DataFrame, flags: DataFrame) -> DataFrame:
    """Per market with a scored month: its scored rows as an ordered JSON array, last date and flags.

    A market's history is one row per month, so the array per market is bounded.
    """
    rec = F.struct(F.col("date").alias("_d"), *[
        (iso_date("date") if c == "date" else F.col(c)).alias(c) for c in HISTORY_FIELDS])
    per = (scores.filter(F.col("heat_score").isNotNull()).groupBy("market")
           .agg(F.sort_array(F.collect_list(rec)).alias("_rows"), F.max("date").alias("last_updated")))
    records = F.to_json(F.transform("_rows", lambda r: r.dropFields("_d")), {"ignoreNullFields": "false"})
    return (per.join(flags, "market", "left")
            .select("market", records.alias("records"), "last_updated",
                    "has_cape", "has_margin", "has_naaim", "has_aaii"))


def history_document() -> Column:
    """One JSON document from a row of :func:`history_json`: the records as an array, last date and flags."""
    rest = F.to_json(F.struct("last_updated", "has_cape", "has_margin", "has_naaim", "has_aaii"), {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"records":'), F.col("records"), F.lit(","), rest.substr(F.lit(2), F.length(rest)))


def latest_rows(scores: DataFrame, n: int = 6) -> DataFrame:
    """The last ``n`` rows of each market (warm-up rows included), 1 = latest."""
    w = Window.partitionBy("market").orderBy(F.col("date").desc())
    return (scores.withColumn("rank_from_end", F.row_number().over(w)).filter(F.col("rank_from_end") <= n)
            .select("market", "date", F.col("rank_from_end").cast("int"), *PILLAR_NAMES, "heat_score", "regime"))


def pillar_contributions(pct: DataFrame, spec: ScoreSpec = ScoreSpec()) -> DataFrame:
    """Each pillar's weighted share of the score per market and month (points out of 100).

    ``weight * pillar`` from the unrounded pillars; the five parts add up to the
    unrounded score on scored months.  Rows only for months with a score.
    """
    pillars = {p: row_mean([F.col(m) for m in members]) for p, members in spec.pillars.items()}
    wide = pct.select("market", "date", *[v.alias(p) for p, v in pillars.items()])
    wide = wide.withColumn("_score", weighted_score(spec.weights)).filter(F.col("_score").isNotNull())
    pairs = ", ".join(f"'{p}', `{p}` * {spec.weights[p]}" for p in PILLAR_NAMES)
    return (wide.select("market", "date", "_score", F.expr(f"stack({len(PILLAR_NAMES)}, {pairs}) as (pillar, points)"))
            .select("market", "date", "pillar", "points",
                    (F.col("points") / F.col("_score")).alias("share")))
