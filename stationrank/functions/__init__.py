"""Column expressions built only from Spark's own functions, so they stay inside codegen."""

from stationrank.functions.dates import (
    parse_compact_date,
    parse_iso_date,
    window_start,
)
from stationrank.functions.geo import haversine_km, in_box
from stationrank.functions.scores import decile_bucket, hot_flag
from stationrank.functions.text import (
    blank_to_null,
    na_to_null,
    split_field,
    to_double,
    to_long,
)

__all__ = [
    "blank_to_null",
    "decile_bucket",
    "haversine_km",
    "hot_flag",
    "in_box",
    "na_to_null",
    "parse_compact_date",
    "parse_iso_date",
    "split_field",
    "to_double",
    "to_long",
    "window_start",
]
