"""Scalar column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, no
# exponent, no spaces.  Anything else ("." for missing, "n/a", "1e5") is NULL.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Regime bands of the heat score: upper bounds (exclusive) and their labels.
REGIME_CUTS = (30.0, 60.0, 75.0, 85.0)
REGIME_LABELS = ("Cold", "Normal", "Warm", "Overheated", "Extreme")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c, strip_commas: bool = False) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    c = _col(c)
    if strip_commas:
        c = F.regexp_replace(c, ",", "")
    return F.when(c.rlike(DECIMAL_PATTERN), c.cast("double"))


def parse_iso_date(c) -> Column:
    """'YYYY-MM-DD' text to a date; anything else (or an impossible date) is NULL."""
    c = _col(c)
    # a cast reads this form much faster than a parser with a format does
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def extract_number(c) -> Column:
    """Commas removed, then the first run of digits and dots as a double.

    A leading minus sign is not part of the run, so it is lost; a run that is
    not a number (".", "1.2.3") gives NULL.
    """
    run = F.regexp_extract(F.regexp_replace(_col(c), ",", ""), r"([0-9.]+)", 1)
    return F.when(run.rlike(r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), run.cast("double"))


def month_end(c) -> Column:
    """Roll a date forward to the last day of its month (a month end stays)."""
    return F.last_day(_col(c))


def iso_date(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def years_between(start, end) -> Column:
    """Whole days between two dates divided by 365.25."""
    return F.datediff(_col(end), _col(start)) / F.lit(365.25)


def round_half_even(c, places: int) -> Column:
    """Round half to even, on the double value (as NumPy / pandas round)."""
    return _bround_double(_col(c), places)


def _bround_double(c: Column, places: int) -> Column:
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def band(c, cuts: Sequence[float] = REGIME_CUTS, labels: Sequence[str] = REGIME_LABELS) -> Column:
    """Place a number in bands: below cuts[0] -> labels[0], ..., else labels[-1]; NULL stays NULL."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for cut, label in zip(cuts, labels):
        expr = expr.when(c < F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def asymmetry_band(net) -> Column:
    """Label of the tactical net probability (rally minus decline)."""
    c = _col(net)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c > 0.20, F.lit("Strong upside asymmetry"))
            .when(c > 0.05, F.lit("Mild bullish asymmetry"))
            .when(c >= -0.05, F.lit("Neutral"))
            .when(c >= -0.20, F.lit("Mild downside asymmetry"))
            .otherwise(F.lit("Strong downside asymmetry")))


def keyword_match(c, include: Sequence[str], exclude: Sequence[str] = ()) -> Column:
    """Lower-cased text contains any include word and none of the exclude words."""
    low = F.lower(_col(c))
    inc = F.lit(False)
    for w in include:
        inc = inc | low.contains(w.lower())
    exc = F.lit(False)
    for w in exclude:
        exc = exc | low.contains(w.lower())
    return inc & ~exc
