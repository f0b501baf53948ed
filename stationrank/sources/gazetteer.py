"""Gazetteer of places: TAB-separated lines with a header per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.settings import TOWN_KIND
from stationrank.sources.delimited import parse_delimited
from stationrank.sources.schemas import PLACE_FIELDS, PLACE_TYPES

HEADER_LINE_NO = 0


def parse_places(place_lines: DataFrame) -> DataFrame:
    """Every gazetteer line except headers, typed; over-long lines are dropped.

    Text fields stay exactly as written (no trimming, case kept); a number that
    does not parse is NULL.  Repeated lines stay repeated.
    """
    body = place_lines.where(F.col("line_no") != HEADER_LINE_NO)
    return parse_delimited(body, "\t", PLACE_FIELDS, PLACE_TYPES)


def towns(places: DataFrame, kind: str = TOWN_KIND) -> DataFrame:
    """Places of one kind (exact match: case and blanks count), as ``name, lat, lon``."""
    return places.where(F.col("typ") == F.lit(kind)).select("name", "lat", "lon")
