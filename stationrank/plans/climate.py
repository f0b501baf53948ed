"""Weather of towns by month, comparison of stations with their neighbours, and completed town series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationrank.functions.dates import window_start
from stationrank.operators.medians import exact_median
from stationrank.operators.neighbours import neighbour_medians
from stationrank.operators.sizing import broadcast_if_small, materialize
from stationrank.plans.heat import DEFAULT_AS_OF, as_date, city_daily, trailing_window
from stationrank.settings import MISSING_MARKER, TMAX_ELEMENT, WINDOW_MONTHS
from stationrank.sources.observations import classify_observation_lines, loadable, one_per_landing

NEIGHBOUR_KM = 50.0


def measured(value: str) -> Column:
    """The value, or NULL where it is the source's marker for a missing one."""
    return F.when(F.col(value) != MISSING_MARKER, F.col(value))


def town_monthly_climate(observation_lines: DataFrame, city_stations: DataFrame) -> DataFrame:
    """``name, month`` with mean maximum and minimum temperature, precipitation and frost days.

    A town's value of a day is the median over its stations' rows; towns that share
    a name count as one.  A month without any value still has its row.
    """
    rows = loadable(classify_observation_lines(observation_lines)).where(F.col("element").isin("TMAX", "TMIN", "PRCP"))
    rows = rows.join(broadcast_if_small(city_stations.select("station_id", "name")), "station_id")
    rows = one_per_landing(rows.select("file_name", "line_no", "name", "obs_date", "element", measured("value").alias("value")))
    daily = rows.groupBy("name", "obs_date", "element").agg(exact_median("value").alias("value"))

    def of(element: str) -> Column:
        return F.when(F.col("element") == element, F.col("value"))

    return daily.groupBy("name", F.trunc("obs_date", "month").alias("month")).agg(
        F.avg(of("TMAX")).alias("tmax_mean"),
        F.avg(of("TMIN")).alias("tmin_mean"),
        F.sum(of("PRCP")).alias("prcp_sum"),
        F.count_if(of("TMIN") < 0).alias("frost_days"),
    )


def station_positions(station_list: DataFrame) -> DataFrame:
    """``station_id, latitude, longitude`` of each station's first line that has both coordinates."""
    placed = station_list.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("station_id").isNotNull())
    first = F.min_by(F.struct("latitude", "longitude"), F.struct("file_name", "line_no")).alias("_p")
    return placed.groupBy("station_id").agg(first).select("station_id", "_p.*")


def neighbour_check(observations: DataFrame, station_list: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Each station's daily maximum temperature beside the median of the stations within ``radius_km``.

    Every station counts once a day, with the median of its own rows.  Days on which no
    neighbour reported are left out.
    """
    rows = observations.where(F.col("element") == TMAX_ELEMENT).select("station_id", "obs_date", measured("value").alias("value"))
    values = rows.where(F.col("value").isNotNull()).groupBy("station_id", "obs_date").agg(exact_median("value").alias("station_value"))
    around = neighbour_medians(values, materialize(station_positions(station_list)), radius_km)
    return around.withColumn("departure", F.col("station_value") - F.col("neighbour_median"))


def complete_town_days(
    readings: DataFrame, city_stations: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, months: int = WINDOW_MONTHS
) -> DataFrame:
    """``obs_date, name, temperature, estimated`` for every town and day of the trailing window.

    A day without a reading in a town gets the median of all readings of that day plus
    the town's mean distance from that median on the days it did report.
    """
    rows = trailing_window(readings, as_of, months).withColumn("reading", measured("reading")).where(F.col("reading").isNotNull())
    days = materialize(rows.groupBy("obs_date").agg(exact_median("reading").alias("day_median")))
    known = materialize(city_daily(rows, city_stations).select("obs_date", "name", "city_median"))
    end = F.lit(as_date(as_of))
    usual = known.join(days, "obs_date").groupBy("name").agg(F.avg(F.col("city_median") - F.col("day_median")).alias("offset"))
    grid = usual.select("name", "offset", F.explode(F.sequence(window_start(end, months), end)).alias("obs_date")).join(days, "obs_date")
    own = known.select(F.col("obs_date").alias("_day"), F.col("name").alias("_name"), "city_median")
    same = (F.col("obs_date") == F.col("_day")) & F.col("name").eqNullSafe(F.col("_name"))
    return grid.join(own, same, "left").select(
        "obs_date",
        "name",
        F.coalesce("city_median", F.col("day_median") + F.col("offset")).alias("temperature"),
        F.col("city_median").isNull().alias("estimated"),
    )
