"""Names, weights and parameters shared by the jobs.

The defaults describe the market-heat model: nine macro series per market,
five optional side series, twelve monthly signals grouped into five weighted
pillars, and a tactical model on up to eight daily features.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Panel columns in catalogue order.
PANEL_COLUMNS = ("sp500", "vix", "consumer_sentiment", "us_10y_yield", "us_2y_yield",
                 "us_10y_breakeven", "nfci", "hy_oas", "baa_spread")

# Optional side series attached to the month-end spine, in attachment order.
SIDE_COLUMNS = ("cape", "sp500_long", "margin_debt", "naaim", "aaii_spread")

PANEL_START = "1990-01-01"

# The twelve monthly signals, in output order.
SIGNALS = ("valuation", "mom_3m", "mom_12m", "dist_12m_avg", "vix_inv", "naaim", "aaii",
           "credit_inv", "credit_chg_3m_inv", "nfci_inv", "margin_yoy", "macro_gap")

# Pillars: name -> member signals, and the weights of the composite score.
PILLARS = {
    "valuation": ("valuation",),
    "momentum": ("mom_3m", "mom_12m", "dist_12m_avg"),
    "sentiment": ("vix_inv", "naaim", "aaii"),
    "credit_liq": ("credit_inv", "credit_chg_3m_inv", "nfci_inv", "margin_yoy"),
    "macro_gap": ("macro_gap",),
}
WEIGHTS = {"valuation": 0.25, "momentum": 0.20, "sentiment": 0.20, "credit_liq": 0.20, "macro_gap": 0.15}


@dataclass(frozen=True)
class ScoreSpec:
    """Parameters of the composite heat score."""
    min_periods: int = 36
    pillars: dict = field(default_factory=lambda: dict(PILLARS))
    weights: dict = field(default_factory=lambda: dict(WEIGHTS))
    places: int = 1


# Tactical model features in model order; the last two exist only when a
# credit series qualifies.
CORE_FEATURES = ("vix", "sp_3m_mom", "dgs2_3m_chg", "breakeven", "nfci", "curve_10y2y")
CREDIT_FEATURES = ("credit", "credit_3m_chg")
ALL_FEATURES = CORE_FEATURES + CREDIT_FEATURES
TARGETS = ("rally", "decline")
CREDIT_CANDIDATES = ("baa_spread", "hy_oas")


@dataclass(frozen=True)
class TacticalSpec:
    """Parameters of the tactical forward-move model."""
    horizon: int = 63
    threshold: float = 0.05
    min_years: float = 7.0
    n_splits: int = 5
    gap: int = 0
    C: float = 0.5
