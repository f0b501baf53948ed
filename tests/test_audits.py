"""Reports on landed observations, worked out by hand from a few made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest

from stationrank.plans import audits, ingest
from stationrank.sources.observations import observation_rows

# Line number, landing day in 2020 and text; the second line was recorded twice.
LINES = [
    (1, 2, "A,20200101,TMAX,10,,,S,"),
    (2, 2, "A,20200101,TMAX,30,,X,S,"),
    (2, 2, "A,20200101,TMAX,30,,X,S,"),
    (3, 9, "A,20200101,TMAX,NA,,,S,"),
    (4, 4, "A,20200101,tmax,5,,,S,"),
    (5, 4, "B,20200102,TMAX,-9999,,,S,"),
    (6, 4, "B,20200102,PRCP,7,,I,S,"),
    (7, 4, "B,20200230,TMAX,7,,,S,"),
    (8, 4, ",20200103,TMAX,,,,S,"),
    (9, 4, "C,20200104,TMAX,1,,,S,,too,many"),
]
JAN = lambda day: dt.date(2020, 1, day)


@pytest.fixture
def lines(spark):
    rows = [("by_year/2020.csv.gz", dt.datetime(2020, 1, landed, 5), n, text) for n, landed, text in LINES]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no long, line string")


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_reports(spark, lines):
    rows = observation_rows(lines)
    assert found(audits.duplicate_readings(rows), "station_id", "obs_date", "n_rows", "n_values", "min_value", "max_value") == [("A", JAN(1), 3, 2, 10.0, 30.0)]
    late = found(audits.late_arrival_stats(rows), "landed_date", "n_lines", "n_late", "max_lag", "median_lag")
    assert late == [(JAN(2), 2, 0, 1, 1.0), (JAN(4), 4, 1, 3, 2.0), (JAN(9), 1, 1, 8, 8.0)]
    counts = found(audits.element_daily_counts(rows), "obs_date", "element", "n_rows", "n_null", "n_stations")
    assert counts == [(JAN(1), "TMAX", 3, 1, 1), (JAN(1), "tmax", 1, 0, 1), (JAN(2), "PRCP", 1, 0, 1), (JAN(2), "TMAX", 1, 0, 1), (JAN(3), "TMAX", 1, 1, 0)]
    cover = found(audits.station_year_coverage(rows), "station_id", "year", "days", "rows", "share")
    assert cover == [("A", 2020, 1, 3, 1 / 366), ("B", 2020, 1, 1, 1 / 366), (None, 2020, 0, 1, 0.0)]
    assert found(audits.suspect_values(rows), "line_no", "value", "q_flag", "reason") == [(2, 30.0, "X", "quality_flag"), (5, -9999.0, None, "missing_marker")]
    stations = spark.createDataFrame([("A",), ("b",)], "station_id string")
    unknown = found(audits.unknown_station_lines(rows, stations), "station_id", "n_rows", "first_date", "last_date")
    assert unknown[0] == ("B", 2, JAN(2), JAN(2))


def test_one_parse_lands_loaded_and_rejected_lines(lines):
    landed = ingest.landed_observations(lines).persist()
    loaded = landed.where("status = 'loaded'")
    assert found(loaded, "line_no", "value", "year", "line") == [(n, v, 2020, None) for n, v in [(1, 10.0), (2, 30.0), (3, None), (4, 5.0), (5, -9999.0), (6, 7.0), (8, None)]]
    rejected = landed.where("status = 'rejected'")
    assert found(rejected, "line_no", "year", "line") == [(7, 2020, LINES[7][2]), (9, 2020, LINES[9][2])]
    assert rejected.where("reason is null").isEmpty()
