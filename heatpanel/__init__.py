"""heatpanel: PySpark jobs that score large panels of market time series.

The library turns raw feeds (stored API responses, HTML pages with a monthly
table, spreadsheet workbooks) into dated series per market, aligns them to a
month-end spine, derives momentum / valuation / sentiment / credit signals,
ranks each signal against its own past without looking ahead, and combines the
ranks into a weighted 0-100 heat score with a regime label.  A tactical model
labels forward price moves on the daily panel, fits penalised logistic models
with walk-forward validation and explains each prediction feature by feature.

Every operator is a DataFrame transformation keyed by market, so the same code
serves one market or many thousands.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
