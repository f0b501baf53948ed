"""From landed lines to the tables the analysis uses.

towns (``cities``), stations, the station-to-town mapping, and the daily
maximum-temperature readings of mapped stations, plus the quarantine of lines
the loads drop or reject.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.operators.spatial import box_join, first_per_key
from stationrank.settings import BOX_HALF_LAT, BOX_HALF_LON, TMAX_ELEMENT, TOWN_KIND
from stationrank.sources.delimited import COUNT_COLUMN, split_lines
from stationrank.sources.gazetteer import HEADER_LINE_NO, parse_places, towns
from stationrank.sources.observations import (
    OBSERVATION_COLUMNS,
    TOO_MANY_FIELDS,
    classify_observation_lines,
    loadable,
    one_per_landing,
    year_files,
)
from stationrank.sources.schemas import PLACE_FIELDS
from stationrank.sources.stations import station_points

CITY_STATION_COLUMNS = ("station_id", "latitude", "longitude", "state", "name", "lat", "lon")


def cities_from_lines(place_lines: DataFrame, kind: str = TOWN_KIND) -> DataFrame:
    """Towns of one kind with ``name, lat, lon``; one row per kept line, NULL coordinates kept."""
    return towns(parse_places(place_lines), kind)


def stations_from_lines(station_lines: DataFrame) -> DataFrame:
    """``station_id, latitude, longitude, state`` of every non-blank station line."""
    return station_points(station_lines)


def station_town_pairs(
    stations: DataFrame,
    cities: DataFrame,
    half_lat: float = BOX_HALF_LAT,
    half_lon: float = BOX_HALF_LON,
) -> DataFrame:
    """Every station and town pair with the station inside the town's box."""
    return box_join(stations, cities, half_lat, half_lon).select(*CITY_STATION_COLUMNS)


def map_city_stations(
    stations: DataFrame,
    cities: DataFrame,
    half_lat: float = BOX_HALF_LAT,
    half_lon: float = BOX_HALF_LON,
) -> DataFrame:
    """One town per station: the first matching pair by name, lat, lon, then the station's own columns.

    A station in several boxes goes to the first town in that order, which is
    one fixed choice among the matching towns, not the nearest.
    """
    pairs = station_town_pairs(stations, cities, half_lat, half_lon)
    order = [F.col(c).asc_nulls_first() for c in ("name", "lat", "lon", "latitude", "longitude", "state")]
    return first_per_key(pairs, ["station_id"], order)


def observation_lines_of_years(observation_lines: DataFrame, years: Iterable[int]) -> DataFrame:
    """Landed lines of the yearly files of ``years`` (a filter the Parquet scan applies)."""
    return observation_lines.where(F.col("file_name").isin(year_files(years)))


def readings_from_lines(
    observation_lines: DataFrame,
    city_stations: DataFrame,
    years: Iterable[int],
    element: str = TMAX_ELEMENT,
) -> DataFrame:
    """``station_id, obs_date, reading, year`` of one element for mapped stations.

    Lines are filtered (file, field count, valid date, element, mapped station)
    before the shuffle that collapses lines recorded twice, so only kept rows
    move.  The station filter is a semi-join against the one-row-per-station
    mapping, which Spark broadcasts when it is small.
    """
    lines = observation_lines_of_years(observation_lines, years)
    kept = loadable(classify_observation_lines(lines)).where(
        F.col("element") == F.lit(element)
    )
    mapped = kept.join(city_stations.select("station_id"), "station_id", "left_semi")
    landed = one_per_landing(mapped.select("file_name", "line_no", "station_id", "obs_date", "value"))
    return landed.select(
        "station_id",
        "obs_date",
        F.col("value").alias("reading"),
        F.year("obs_date").alias("year"),
    )


def file_year(file_name: str = "file_name"):
    """Year of a landed yearly file, from its name ``by_year/YYYY.csv.gz``."""
    return F.regexp_extract(F.col(file_name), r"([0-9]{4})\.csv", 1).try_cast("int")


def readings_and_rejects(
    observation_lines: DataFrame, station_ids: DataFrame, years: Iterable[int], element: str = TMAX_ELEMENT
) -> DataFrame:
    """One parse of the years' lines, keeping mapped readings of ``element`` and rejected lines.

    ``station_ids`` holds the mapped station ids (one row each).  The result
    feeds both ``readings_of`` and ``rejects_of``; ``year`` is the file's year.
    """
    lines = observation_lines_of_years(observation_lines, years)
    mapped = station_ids.select("station_id", F.lit(True).alias("_mapped"))
    classified = classify_observation_lines(lines).join(mapped, "station_id", "left")
    wanted = F.col("reason").isNotNull() | (
        (F.col("element") == F.lit(element)) & F.col("_mapped").isNotNull()
    )
    return classified.where(wanted).select(
        "file_name", "line_no", "line", "station_id", "obs_date", "value", "reason",
        file_year().alias("year"),
    )


def readings_of(tagged: DataFrame) -> DataFrame:
    """``station_id, obs_date, reading`` of the loadable rows, one per landed line."""
    rows = tagged.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "station_id", "obs_date", "value", "year"
    )
    return one_per_landing(rows).select(
        "station_id", "obs_date", F.col("value").alias("reading"), "year"
    )


def rejects_of(tagged: DataFrame) -> DataFrame:
    """``file_name, line_no, reason, line`` of the rejected lines, one per landed line."""
    return one_per_landing(
        tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line", "year")
    )


def landed_observations(observation_lines: DataFrame) -> DataFrame:
    """All observation lines from one parse, one row per landed line, with a ``status``.

    ``loaded`` rows have the typed fields and the year of their day; ``rejected``
    ones have the ``reason``, the ``line`` as it came and the year of their file,
    or 0 if its name has none.
    """
    classified = classify_observation_lines(observation_lines)
    bad = F.col("reason").isNotNull()
    year = F.when(bad, F.coalesce(file_year(), F.lit(0))).otherwise(F.year("obs_date"))
    rows = classified.select(
        *[c for c in OBSERVATION_COLUMNS if c in classified.columns],
        "reason",
        F.when(bad, F.col("line")).alias("line"),
        F.when(bad, F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"),
        year.alias("year"),
    )
    return one_per_landing(rows)


def rejected_observation_lines(
    observation_lines: DataFrame, years: Iterable[int] | None = None
) -> DataFrame:
    """``file_name, line_no, reason, line`` of observation lines the loads drop or reject."""
    lines = observation_lines if years is None else observation_lines_of_years(observation_lines, years)
    bad = classify_observation_lines(lines).where(F.col("reason").isNotNull())
    return one_per_landing(bad.select("file_name", "line_no", "reason", "line"))


def quarantine_lines(
    place_lines: DataFrame, station_lines: DataFrame, observation_lines: DataFrame
) -> DataFrame:
    """Every bad raw line with its source and reason, once per landed line.

    Places with more than 12 TAB fields, observations with more than 8 comma
    fields or an invalid date, and blank station lines.  Short lines and
    headers are not bad.
    """
    place_bad = (
        split_lines(place_lines.where(F.col("line_no") != HEADER_LINE_NO), "\t", ["file_name", "line_no"])
        .where(F.col(COUNT_COLUMN) > len(PLACE_FIELDS))
        .select(F.lit("place").alias("source"), "file_name", "line_no",
                F.lit(TOO_MANY_FIELDS).alias("reason"), "line")
    )
    station_bad = station_lines.where(F.trim(F.col("line")) == F.lit("")).select(
        F.lit("station").alias("source"), "file_name", "line_no",
        F.lit("blank").alias("reason"), "line",
    )
    obs_bad = classify_observation_lines(observation_lines).where(
        F.col("reason").isNotNull()
    ).select(F.lit("observation").alias("source"), "file_name", "line_no", "reason", "line")
    return (
        place_bad.unionByName(station_bad)
        .unionByName(obs_bad)
        .dropDuplicates(["source", "file_name", "line_no"])
    )
