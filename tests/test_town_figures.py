"""Daily means, coverage and counts behind the medians, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from stationrank.plans import heat

FIRST, BEFORE, LAST = dt.date(2020, 3, 31), dt.date(2020, 3, 30), dt.date(2021, 3, 31)


@pytest.fixture(scope="module")
def tables(spark):
    """Two stations in town A, one in a town without a name; a reading occurs twice and two are missing."""
    rows = [
        ("S1", FIRST, 10.0), ("S1", FIRST, 10.0), ("S2", FIRST, 40.0), ("S2", FIRST, None), ("S3", FIRST, None),
        ("S1", BEFORE, 7.0), ("S3", LAST, -5.0), ("S9", LAST, 99.0),
    ]
    towns = [("S1", "A"), ("S2", "A"), ("S3", None)]
    return (
        spark.createDataFrame(rows, "station_id string, obs_date date, reading double"),
        spark.createDataFrame(towns, "station_id string, name string"),
    )


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_mean_counts_every_reading(tables):
    expected = [(FIRST, "A", 20.0), (FIRST, None, None), (BEFORE, "A", 7.0), (LAST, None, -5.0)]
    assert _rows(heat.city_daily_mean(*tables)) == sorted(expected, key=repr)


def test_coverage_includes_both_ends_of_the_window(tables):
    assert _rows(heat.town_coverage(*tables, LAST)) == sorted([("A", 1, 2, 4), (None, 1, 1, 2)], key=repr)


def test_baseline_counts_readings_stations_and_gaps(tables):
    expected = [(FIRST, 10.0, 3, 2, 2), (BEFORE, 7.0, 1, 1, 0), (LAST, 47.0, 2, 2, 0)]
    assert _rows(heat.baseline_with_counts(tables[0])) == sorted(expected, key=repr)
