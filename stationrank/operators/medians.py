"""Exact and approximate medians per group.

``median`` is Spark's exact percentile at 0.5 with linear interpolation (the
mean of the two middle values for an even count).  It aggregates partially on
the map side into a value-to-count map per group, so the shuffle carries one
entry per distinct value rather than one per row.  Temperatures are whole
tenths of a degree, so these maps stay small however many rows a group has,
including a hot group that holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_median(value: str) -> Column:
    """Interpolated median of the non-null values; NULL when there are none."""
    return F.median(F.col(value))


def approx_median(value: str, rank_error: float = 0.01) -> Column:
    """Median within a relative rank error, from Spark's quantile sketch.

    ``percentile_approx`` returns a value whose rank is within
    ``rank_error * n`` of the middle; its accuracy parameter is ``1 / error``.
    """
    accuracy = max(int(round(1.0 / rank_error)), 1)
    return F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy)
