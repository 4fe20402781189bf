"""Cross-market views of the score history: breadth, regions, transitions, spells, ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatpanel.functions.scalars import REGIME_LABELS
from heatpanel.plans.score import PILLAR_NAMES
from heatpanel.spec import SIGNALS


def regime_breadth(scores: DataFrame) -> DataFrame:
    """Per month: markets scored and how many sit in each regime; share in the two hottest."""
    s = scores.filter(F.col("regime").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_scored")]
    aggs += [F.sum((F.col("regime") == r).cast("long")).alias(r.lower()) for r in REGIME_LABELS]
    g = s.groupBy("date").agg(*aggs)
    return g.withColumn("share_hot", (F.col("overheated") + F.col("extreme")) / F.col("n_scored"))


def regional_summary(scores: DataFrame, markets: DataFrame) -> DataFrame:
    """Mean, min and max heat score per region and month, over markets with a score."""
    m = markets.select(F.col("market_id").alias("market"), "region")
    s = scores.filter(F.col("heat_score").isNotNull()).join(m, "market")
    return s.groupBy("region", "date").agg(
        F.count(F.lit(1)).alias("n_markets"), F.avg("heat_score").alias("mean_score"),
        F.min("heat_score").alias("min_score"), F.max("heat_score").alias("max_score"))


def regime_transitions(scores: DataFrame) -> DataFrame:
    """Counts of (regime, next month's regime) pairs per market, same-regime pairs included."""
    w = Window.partitionBy("market").orderBy("date")
    pairs = scores.select("market", F.lag("regime").over(w).alias("from_regime"), F.col("regime").alias("to_regime"))
    return (pairs.filter(F.col("from_regime").isNotNull() & F.col("to_regime").isNotNull())
            .groupBy("market", "from_regime", "to_regime").agg(F.count(F.lit(1)).alias("n")))


def regime_spells(scores: DataFrame) -> DataFrame:
    """Maximal runs of consecutive spine months in one regime (a NULL regime ends a run)."""
    w = Window.partitionBy("market").orderBy("date")
    prev = F.lag("regime").over(w)
    starts = scores.select("market", "date", "regime",
                           (prev.isNull() | (prev != F.col("regime")) | F.col("regime").isNull())
                           .cast("long").alias("_new"))
    run = starts.withColumn("_spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (run.filter(F.col("regime").isNotNull()).groupBy("market", "_spell")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.first("regime").alias("regime"),
                 F.count(F.lit(1)).alias("n_months"))
            .drop("_spell"))


def forward_change(prices: DataFrame, horizon: int = 12) -> DataFrame:
    """(market, date, fwd): price change over the next ``horizon`` spine rows, null where it can't be known."""
    ahead = F.lead("spx", horizon).over(Window.partitionBy("market").orderBy("date"))
    return prices.select("market", "date", F.when(F.col("spx") != 0, F.try_divide(ahead, F.col("spx")) - 1).alias("fwd"))


def forward_returns(scores: DataFrame, prices: DataFrame, horizon: int = 12) -> DataFrame:
    """Average forward price change over ``horizon`` spine rows after each regime, across markets."""
    fwd = forward_change(prices, horizon).filter(F.col("fwd").isNotNull())
    j = scores.filter(F.col("regime").isNotNull()).join(fwd, ["market", "date"])
    return j.groupBy("regime").agg(F.count(F.lit(1)).alias("n"), F.avg("fwd").alias("mean_fwd"),
                                   F.avg((F.col("fwd") < 0).cast("double")).alias("share_negative"))


def market_rank(scores: DataFrame) -> DataFrame:
    """Per month, each scored market's rank by rounded score (ties share a rank).

    Markets are counted per month and score first.  Only those counts, at most
    one per possible score, are ordered within a month and joined back.
    """
    s = scores.filter(F.col("heat_score").isNotNull())
    month = Window.partitionBy("date")
    above = month.orderBy(F.col("heat_score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = s.groupBy("date", "heat_score").agg(F.count(F.lit(1)).alias("_n")).select(
        "date", "heat_score", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).alias("rank"),
        F.sum("_n").over(month).alias("n_markets"))
    return s.join(ranks, ["date", "heat_score"]).select("date", "market", "heat_score", "rank", "n_markets")


def historical_analogues(scores: DataFrame, prices: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` past months whose pillars were nearest to each market's latest reading, and what prices did next.

    Squared distances are added up as decimals, so that equal ones are ties; of
    those the later month comes first.
    """
    scored = scores.filter(F.col("heat_score").isNotNull())
    now = scored.groupBy("market").agg(F.max_by(F.struct("date", *PILLAR_NAMES), "date").alias("now"))
    past = scored.join(forward_change(prices), ["market", "date"]).join(now, "market").filter(
        (F.col("date") < F.col("now.date")) & F.col("fwd").isNotNull())
    exact = lambda c: F.col(c).cast("decimal(9,4)")
    gaps = [exact(p) - exact(f"now.{p}") for p in PILLAR_NAMES]
    near = past.withColumn("_square", sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]))
    rank = F.row_number().over(Window.partitionBy("market").orderBy("_square", F.col("date").desc()))
    return near.withColumn("rank", rank).filter(F.col("rank") <= n).select(
        "market", "rank", F.col("now.date").alias("as_of"), "date", F.sqrt(F.col("_square").cast("double")).alias("distance"),
        "heat_score", "regime", F.col("fwd").alias("fwd_12m"))


def score_blockers(scores: DataFrame) -> DataFrame:
    """Per market and pillar, the months it is missing in, alone or not, and whether it is missing now."""
    missing = sum((F.col(p).isNull().cast("int") for p in PILLAR_NAMES), F.lit(0))
    pairs = ", ".join(f"'{p}', `{p}` is null" for p in PILLAR_NAMES)
    long = scores.select("market", "date", missing.alias("_all"), F.expr(f"stack({len(PILLAR_NAMES)}, {pairs}) as (pillar, gone)"))
    return long.groupBy("market", "pillar").agg(
        F.count(F.lit(1)).alias("n_months"), F.count_if("gone").alias("n_missing"),
        F.count_if(F.col("gone") & (F.col("_all") == 1)).alias("n_sole"),
        F.max(F.when(F.col("gone"), F.col("date"))).alias("last_missing"), F.max_by("gone", "date").alias("missing_now"))


def signal_power(percentiles: DataFrame, prices: DataFrame, min_markets: int = 3) -> DataFrame:
    """Mean monthly rank correlation, across markets, of each signal with the price change that followed."""
    pairs = ", ".join(f"'{s}', `{s}`" for s in SIGNALS)
    long = (percentiles.select("market", "date", F.expr(f"stack({len(SIGNALS)}, {pairs}) as (signal, pct)"))
            .join(forward_change(prices), ["market", "date"]).filter(F.col("pct").isNotNull() & F.col("fwd").isNotNull()))

    def average_rank(c: str):
        own = Window.partitionBy("signal", "date")
        return F.rank().over(own.orderBy(c)) + (F.count(F.lit(1)).over(Window.partitionBy("signal", "date", c)) - 1) / 2

    monthly = (long.withColumns({"x": average_rank("pct"), "y": average_rank("fwd")}).groupBy("signal", "date")
               .agg(F.count(F.lit(1)).alias("n"),
                    # null where a ranking is all ties
                    F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("ic"))
               .filter((F.col("n") >= min_markets) & F.col("ic").isNotNull()))
    return monthly.groupBy("signal").agg(
        F.count(F.lit(1)).alias("n_months"), F.sum("n").alias("n_pairs"), F.avg("ic").alias("mean_ic"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("ic")).alias("sd_ic"))


QUANTILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def signal_quantiles(signals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of every signal pooled over markets and months (rank error <= n / accuracy)."""
    pairs = ", ".join(f"'{s}', `{s}`" for s in SIGNALS)
    long = signals.select(F.expr(f"stack({len(SIGNALS)}, {pairs}) as (signal, value)")).filter(F.col("value").isNotNull())
    g = long.groupBy("signal").agg(F.percentile_approx("value", list(QUANTILES), accuracy).alias("_v"),
                                   F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return (g.select("signal", F.posexplode("_v").alias("_i", "value"), "n")
            .select("signal", F.element_at(qs, F.col("_i") + 1).alias("q"), "value", "n"))
