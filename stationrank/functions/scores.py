"""Scalar pieces of the hotness score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationrank.settings import HOT_MARGIN, RANK_BUCKETS


def hot_flag(city_median: Column, baseline_median: Column, margin: float = HOT_MARGIN) -> Column:
    """1 when the town beat the baseline by at least ``margin``, else 0; NULL if either is NULL."""
    return (city_median >= baseline_median + F.lit(margin)).cast("int")


def decile_bucket(percentile: Column, buckets: int = RANK_BUCKETS) -> Column:
    """``floor(percentile * buckets)`` with the top value folded into the last bucket.

    A NULL percentile stays NULL (``least`` would turn it into the last bucket).
    """
    b = F.floor(percentile * F.lit(buckets))
    return F.when(b == F.lit(buckets), F.lit(buckets - 1)).otherwise(b).cast("int")
