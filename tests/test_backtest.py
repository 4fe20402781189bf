"""The pooled backtest and model against per-market and pairwise recomputations."""

import numpy as np
from pyspark.sql import functions as F
from heatpanel.plans import tactical
from heatpanel.spec import ALL_FEATURES


def label(net):
    cuts = ((0.20, "Strong upside asymmetry"), (0.05, "Mild bullish asymmetry"))
    for cut, name in cuts:
        if net > cut:
            return name
    return "Neutral" if net >= -0.05 else "Mild downside asymmetry" if net >= -0.2 else "Strong downside asymmetry"


def test_status_names_markets_without_a_model(spark):
    rows = [("A", 0.0), ("A", 1.0), ("B", 1.0), ("B", 1.0), ("C", None)]
    features = spark.createDataFrame([(m, v, v) for m, v in rows], "market string, rally double, decline double").select(
        "*", *[F.lit(1.0).alias(f) for f in ALL_FEATURES], F.lit("baa_spread").alias("credit_series"))
    model = tactical.TacticalModel.__new__(tactical.TacticalModel)
    model.features = features
    assert dict(map(tuple, model.status().collect())) == {"A": "ok", "B": "single_class", "C": "no_training_rows"}
