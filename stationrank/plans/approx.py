"""Cheaper approximate versions of the daily medians, station counts and ranking.

Medians come from Spark's quantile sketch (``percentile_approx``), whose
answer has a rank within ``rank_error * n`` of the middle; its memory per group
is bounded by the accuracy, not by the number of rows.  Distinct station
counts come from HyperLogLog sketches merged across tasks, which hold small sets
as they are and so count them exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.functions.scores import hot_flag
from stationrank.operators.medians import approx_median
from stationrank.operators.ranking import rank_deciles
from stationrank.plans.heat import DEFAULT_AS_OF, hotness, trailing_window, with_town
from stationrank.settings import HOT_MARGIN

# Rank error the sketches are built for; the stated bound is 0.01 n, so the
# sketch is ten times tighter than it needs to be.
SKETCH_RANK_ERROR = 0.001
# Size of the distinct-count sketch as a power of two; its standard error is below 1 %.
SKETCH_BITS = 14


def approx_daily_baseline(readings: DataFrame, rank_error: float = SKETCH_RANK_ERROR) -> DataFrame:
    """``obs_date, approx_median`` for days with a non-null reading."""
    return (
        readings.where(F.col("reading").isNotNull())
        .groupBy("obs_date")
        .agg(approx_median("reading", rank_error).alias("approx_median"))
    )


def approx_city_daily_median(
    readings: DataFrame, city_stations: DataFrame, rank_error: float = SKETCH_RANK_ERROR
) -> DataFrame:
    """``obs_date, name, approx_median`` per town-day with a reading row (NULL when all are NULL)."""
    return (
        with_town(readings, city_stations)
        .groupBy("obs_date", "name")
        .agg(approx_median("reading", rank_error).alias("approx_median"))
    )


def approx_reporting_stations(
    observations: DataFrame, keys: Sequence[str] = ("obs_date", "element")
) -> DataFrame:
    """Estimated distinct stations per day and element, from one pass of mergeable sketches."""
    sketch = F.hll_sketch_agg("station_id", SKETCH_BITS)
    return observations.groupBy(*keys).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("approx_stations"))


def approx_city_rank(
    readings: DataFrame,
    city_stations: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    margin: float = HOT_MARGIN,
    rank_error: float = SKETCH_RANK_ERROR,
) -> DataFrame:
    """Town deciles as ``city_rank`` computes them, from sketch medians."""
    window = trailing_window(readings, as_of)
    base = approx_daily_baseline(window, rank_error).withColumnRenamed("approx_median", "baseline_median")
    daily = approx_city_daily_median(window, city_stations, rank_error).withColumnRenamed(
        "approx_median", "city_median"
    )
    flags = daily.join(base, "obs_date", "left").select(
        "obs_date", "name", hot_flag(F.col("city_median"), F.col("baseline_median"), margin).alias("hot")
    )
    return rank_deciles(hotness(flags)).select("name", "hotness", "percentile", "percentile_id")
