"""Layouts of the three landed datasets and the declared types of stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Gazetteer fields in file order (the header names them, prefixed with '#').
PLACE_FIELDS = (
    "loc_id", "ags", "name", "ascii", "lat", "lon", "plz",
    "einwohner", "kz", "typ", "level", "of",
)
PLACE_TYPES = {
    "loc_id": "bigint", "lat": "double", "lon": "double",
    "einwohner": "bigint", "level": "int", "of": "bigint",
}

# Station list character positions (1-based, inclusive), as published with the data.
STATION_POSITIONS = (
    ("station_id", 1, 11),
    ("latitude", 13, 20),
    ("longitude", 22, 30),
    ("elevation", 32, 37),
    ("state", 39, 40),
    ("station_name", 42, 71),
    ("gsn_flag", 73, 75),
    ("hcn_crn_flag", 77, 79),
    ("wmo_id", 81, 85),
)
STATION_TYPES = {"latitude": "double", "longitude": "double", "elevation": "double"}

# Observation fields in file order: ID, DATE, ELEMENT, DATA, M-FLAG, Q-FLAG, S-FLAG, OBS-TIME.
OBSERVATION_FIELDS = (
    "station_id", "date_text", "element", "data_text",
    "m_flag", "q_flag", "s_flag", "obs_time",
)
# Field values read as missing in observation lines.
OBSERVATION_NULL_TOKENS = ("", "NA")

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("reading", T.DoubleType()),
    ]
)

# SQL type names accepted by the typed loads, mapped to Spark types.
SQL_TYPE_NAMES = {
    "VARCHAR": T.StringType(),
    "TEXT": T.StringType(),
    "CHAR": T.StringType(),
    "REAL": T.DoubleType(),
    "DOUBLE": T.DoubleType(),
    "FLOAT": T.DoubleType(),
    "INTEGER": T.IntegerType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
}


def declared_schema(names_types: list[tuple[str, str]]) -> T.StructType:
    """StructType from ``(name, SQL type)`` pairs; unknown type names raise."""
    fields = []
    for name, type_name in names_types:
        key = type_name.upper()
        if key not in SQL_TYPE_NAMES:
            raise ValueError(f"unsupported column type {type_name!r} for {name!r}")
        fields.append(T.StructField(name, SQL_TYPE_NAMES[key]))
    return T.StructType(fields)
