"""Daily medians, hot days and the hotness ranking over a trailing year.

A town-day is hot when the town's median maximum temperature is at least the
margin (3 degrees, in tenths) above the national median of that day.  The
national median covers every loaded reading, that is every station mapped to
a town.  Towns are grouped by name by default, so towns sharing a name merge;
``key`` may add the coordinates to keep them apart.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.functions.dates import window_start
from stationrank.functions.scores import hot_flag
from stationrank.operators.medians import exact_median
from stationrank.operators.ranking import rank_deciles
from stationrank.settings import HOT_MARGIN, WINDOW_MONTHS

DEFAULT_AS_OF = "2021-03-31"


def as_date(value: str | dt.date) -> dt.date:
    """A ``yyyy-MM-dd`` string or date as a date; anything else raises."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def trailing_window(readings: DataFrame, as_of: str | dt.date, months: int = WINDOW_MONTHS) -> DataFrame:
    """Readings from ``as_of`` minus ``months`` to ``as_of``, both ends included.

    The bounds are literals, so the filter reaches the Parquet scan.
    """
    end = as_date(as_of)
    return readings.where(F.col("obs_date").between(window_start(F.lit(end), months), F.lit(end)))


def daily_baseline(readings: DataFrame) -> DataFrame:
    """``obs_date, baseline_median``: exact interpolated median of each day's readings."""
    return readings.groupBy("obs_date").agg(exact_median("reading").alias("baseline_median"))


def with_town(readings: DataFrame, city_stations: DataFrame, key: Sequence[str] = ("name",)) -> DataFrame:
    """Give each reading its station's town columns (inner join on the one-row-per-station mapping)."""
    return readings.join(city_stations.select("station_id", *key), "station_id")


def city_daily(
    readings: DataFrame, city_stations: DataFrame, key: Sequence[str] = ("name",)
) -> DataFrame:
    """``obs_date, *key, city_median, n_readings`` per town and day with a reading row."""
    return (
        with_town(readings, city_stations, key)
        .groupBy("obs_date", *key)
        .agg(
            exact_median("reading").alias("city_median"),
            F.count("reading").alias("n_readings"),
        )
    )


def hot_days(
    readings: DataFrame,
    city_stations: DataFrame,
    baseline: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    margin: float = HOT_MARGIN,
    key: Sequence[str] = ("name",),
) -> DataFrame:
    """Town-days in the trailing window with both medians and the 0/1 hot flag."""
    daily = city_daily(trailing_window(readings, as_of), city_stations, key)
    return daily.join(baseline, "obs_date").select(
        "obs_date", *key, "city_median", "baseline_median",
        hot_flag(F.col("city_median"), F.col("baseline_median"), margin).alias("hot"),
    )


def hotness(flags: DataFrame, key: Sequence[str] = ("name",), extra: Sequence[str] = ()) -> DataFrame:
    """Number of hot days per town; NULL when every flag is NULL."""
    return flags.groupBy(*extra, *key).agg(F.sum("hot").cast("bigint").alias("hotness"))


def city_rank(
    readings: DataFrame,
    city_stations: DataFrame,
    baseline: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    margin: float = HOT_MARGIN,
    key: Sequence[str] = ("name",),
) -> DataFrame:
    """``*key, hotness, percentile, percentile_id`` for towns with a day in the window.

    Percent rank orders hotness ascending with NULLs last; the decile is the
    percentile's tenth, the top folded into 9.
    """
    scores = hotness(hot_days(readings, city_stations, baseline, as_of, margin, key), key)
    return rank_deciles(scores).select(*key, "hotness", "percentile", "percentile_id")



def city_daily_mean(readings: DataFrame, city_stations: DataFrame, key: Sequence[str] = ("name",)) -> DataFrame:
    """``obs_date, *key, city_mean``: arithmetic mean of each town-day's non-null readings."""
    return (
        with_town(readings, city_stations, key)
        .groupBy("obs_date", *key)
        .agg(F.avg("reading").alias("city_mean"))
    )


def baseline_with_counts(readings: DataFrame) -> DataFrame:
    """Daily national median with the readings, stations and NULL readings behind it."""
    has_value = F.col("reading").isNotNull()
    return readings.groupBy("obs_date").agg(
        exact_median("reading").alias("baseline_median"),
        F.count("reading").alias("n_readings"),
        F.count_distinct(F.when(has_value, F.col("station_id"))).alias("n_stations"),
        F.count(F.when(~has_value, True)).alias("n_null"),
    )


def town_coverage(
    readings: DataFrame, city_stations: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Per town name: days with a value, stations with a reading row, and reading rows in the window."""
    rows = with_town(trailing_window(readings, as_of), city_stations)
    return rows.groupBy("name").agg(
        F.count_distinct(F.when(F.col("reading").isNotNull(), F.col("obs_date"))).alias("days"),
        F.count_distinct("station_id").alias("stations"),
        F.count(F.lit(1)).alias("readings"),
    )


def hotness_margin_sweep(
    readings: DataFrame,
    city_stations: DataFrame,
    baseline: DataFrame,
    margins: Sequence[int] = (0, 10, 20, 30, 40, 50),
    as_of: str | dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Hotness and decile per margin, from one pass over the town-day medians."""
    daily = city_daily(trailing_window(readings, as_of), city_stations).join(baseline, "obs_date")
    per_margin = daily.select(
        "obs_date", "name", "city_median", "baseline_median",
        F.explode(F.array(*[F.lit(int(m)) for m in margins])).alias("margin"),
    )
    flags = per_margin.withColumn(
        "hot", (F.col("city_median") >= F.col("baseline_median") + F.col("margin")).cast("int")
    )
    scores = hotness(flags, ["name"], extra=["margin"])
    return rank_deciles(scores, partition=["margin"]).select(
        "margin", "name", "hotness", "percentile_id"
    )


def longest_hot_streak(hot_city_days: DataFrame) -> DataFrame:
    """Per town name, the longest run of calendar-consecutive hot days and where it starts.

    Gaps and islands: among hot days, ``obs_date - row_number`` is constant
    within a run.  Each window partition is one town's hot days in the window.
    """
    from pyspark.sql import Window

    hot = hot_city_days.where(F.col("hot") == 1).select("name", "obs_date")
    order = Window.partitionBy("name").orderBy("obs_date")
    runs = (
        hot.withColumn("_run", F.date_sub(F.col("obs_date"), F.row_number().over(order)))
        .groupBy("name", "_run")
        .agg(F.count(F.lit(1)).alias("length"), F.min("obs_date").alias("start"))
    )
    best = runs.groupBy("name").agg(
        F.max(F.struct(F.col("length"), F.date_diff(F.lit(dt.date(9999, 12, 31)), F.col("start")).alias("_neg"))).alias("_best")
    )
    best = best.select(
        "name",
        F.col("_best.length").cast("int").alias("longest"),
        F.date_sub(F.lit(dt.date(9999, 12, 31)), F.col("_best._neg")).alias("streak_start"),
    )
    names = hot_city_days.select("name").distinct()
    return names.join(best, names["name"].eqNullSafe(best["name"]), "left").select(
        names["name"],
        F.coalesce(best["longest"], F.lit(0)).alias("longest"),
        best["streak_start"],
    )


def national_baseline(
    observations: DataFrame,
    stations: DataFrame,
    element: str = "TMAX",
    country: str = "GM",
    box: tuple[float, float, float, float] = (47.3, 55.0, 5.9, 15.0),
) -> DataFrame:
    """Daily median of one element over every station of the region's country, mapped or not.

    A station qualifies when its id starts with ``country`` and any listing of
    it lies in ``box`` (lat_min, lat_max, lon_min, lon_max).
    """
    lat_min, lat_max, lon_min, lon_max = box
    inside = stations.where(
        F.col("latitude").between(lat_min, lat_max) & F.col("longitude").between(lon_min, lon_max)
    ).select("station_id")
    rows = observations.where(
        (F.col("element") == F.lit(element)) & F.col("station_id").startswith(country)
    ).join(inside, "station_id", "left_semi")
    return rows.groupBy("obs_date").agg(exact_median("value").alias("baseline_median"))
