"""Row-wise combination of percentiles into pillars, a weighted score and bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_mean(cols: Sequence[Column]) -> Column:
    """Mean of the non-null columns of a row (left-to-right sum); NULL if all are NULL."""
    total = reduce(add, [F.coalesce(c, F.lit(0.0)) for c in cols])
    count = reduce(add, [c.isNotNull().cast("int") for c in cols])
    return F.when(count > 0, total / count)


def weighted_score(parts: Mapping[str, float]) -> Column:
    """Left-to-right weighted sum; any NULL part makes the score NULL (no re-weighting)."""
    return reduce(add, [F.col(k) * F.lit(w) for k, w in parts.items()])
