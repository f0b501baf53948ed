"""Weather station list: fixed-width records at published positions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationrank.sources.fixed_width import parse_fixed_width
from stationrank.sources.schemas import STATION_POSITIONS, STATION_TYPES


def parse_station_list(station_lines: DataFrame) -> DataFrame:
    """All nine fields of every non-blank line; a station listed twice gives two rows."""
    return parse_fixed_width(station_lines, STATION_POSITIONS, STATION_TYPES)


def station_points(station_lines: DataFrame) -> DataFrame:
    """The station columns the mapping needs: id, latitude, longitude, state."""
    return parse_station_list(station_lines).select(
        "station_id", "latitude", "longitude", "state"
    )
