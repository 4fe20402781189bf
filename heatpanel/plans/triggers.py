"""At which price a market's current regime would turn hotter or cooler."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatpanel.functions.scalars import REGIME_LABELS, band
from heatpanel.operators.scoring import row_mean, weighted_score
from heatpanel.plans.score import with_price
from heatpanel.spec import ScoreSpec

# the signals that follow this month's price, all rising with it
PRICED = ("mom_3m", "mom_12m", "dist_12m_avg", "macro_gap")


def _crossings(now: DataFrame, signals: DataFrame) -> DataFrame:
    """(market, price, signal): the prices at which this month's signals would pass their own past values."""
    passes = {
        "mom_3m": F.col("price_3m") * (1 + F.col("mom_3m")),
        "mom_12m": F.col("price_12m") * (1 + F.col("mom_12m")),
        # the twelve-month mean moves with the price
        "dist_12m_avg": F.try_divide((1 + F.col("dist_12m_avg")) * F.col("sum_11m"), 11 - F.col("dist_12m_avg")),
        "macro_gap": F.col("price_12m") * (1 + F.col("macro_gap") + F.col("confidence_change")),
    }
    past = signals.select("market", F.col("date").alias("then"), *PRICED).join(now, "market").where("then < date")
    return past.select("market", F.explode(F.array(*[F.struct(p.alias("price"), F.lit(s).alias("signal")) for s, p in passes.items()]))
                       .alias("c")).select("market", "c.*").where("price is not null")


def price_triggers(filled: DataFrame, signals: DataFrame, percentiles: DataFrame, scores: DataFrame,
                   spec: ScoreSpec = ScoreSpec()) -> DataFrame:
    """(market, date, price, heat_score, regime, hotter_at, cooler_at) for every market with a score.

    Only the price of the latest scored month varies.  Between two crossings no
    percentile changes, so the score is a staircase over at most four prices per
    past month; counting the crossings below each step gives its percentiles.  A
    trigger is null where no positive price brings the change.  Markets whose price
    was ever zero or negative are left out.
    """
    by_date = Window.partitionBy("market").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    latest = (scores.where("heat_score is not null").groupBy("market")
              .agg(F.max_by(F.struct("date", "heat_score", "regime"), "date").alias("l")).select("market", "l.*"))
    confidence = F.col("consumer_sentiment")
    now = with_price(filled).select(
        "market", "date", F.col("spx").alias("price_now"), F.lag("spx", 3).over(by_date).alias("price_3m"),
        F.lag("spx", 12).over(by_date).alias("price_12m"), F.sum("spx").over(by_date.rowsBetween(-11, -1)).alias("sum_11m"),
        (F.try_divide(confidence, F.lag(confidence, 12).over(by_date)) - 1).alias("confidence_change"),
        F.min("spx").over(so_far).alias("least")).join(latest, ["market", "date"]).where("least > 0")

    known = signals.select("market", "date", *[F.count(s).over(so_far).alias(f"{s}_n") for s in PRICED])
    fixed = percentiles.select("market", "date", *[row_mean([F.col(m) for m in members]).alias(p) for p, members in spec.pillars.items()
                                                   if not set(members) & set(PRICED)],
                               *[F.col(s).isNotNull().alias(f"{s}_counts") for s in PRICED])
    start = now.select("market", F.lit(0.0).alias("price"), F.lit("").alias("signal"))
    below = Window.partitionBy("market").orderBy("price").rangeBetween(Window.unboundedPreceding, 0)
    steps = _crossings(now, signals).union(start).select("market", "price", *[
        F.count_if(F.col("signal") == s).over(below).alias(f"{s}_below") for s in PRICED]).where("price >= 0").distinct()
    steps = steps.join(now.select("market", "date", "price_now", "heat_score", F.col("regime").alias("regime_now"))
                       .join(known, ["market", "date"]).join(fixed, ["market", "date"]), "market")
    percentile = {s: F.when(F.col(f"{s}_counts"), (F.col(f"{s}_below") + 1) / F.col(f"{s}_n") * 100) for s in PRICED}
    moved = {p: row_mean([percentile[m] for m in members]) for p, members in spec.pillars.items() if set(members) & set(PRICED)}
    place = lambda regime: F.array_position(F.array(*[F.lit(r) for r in REGIME_LABELS]), regime)
    steps = steps.withColumns(moved).withColumn("step", place(band(weighted_score(spec.weights)))).withColumn("own", place(F.col("regime_now")))
    reached = F.min(F.when(F.col("step") >= F.col("own"), F.col("price")))
    return (steps.groupBy("market", "date", F.col("price_now").alias("price"), "heat_score", F.col("regime_now").alias("regime"))
            .agg(F.min(F.when(F.col("step") > F.col("own"), F.col("price"))).alias("hotter_at"), F.nullif(reached, F.lit(0.0)).alias("cooler_at")))
