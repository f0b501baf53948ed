"""Hand-computed ranking: box edges, shared boxes, NULL-only towns and window bounds."""

from __future__ import annotations

import datetime as dt

import pytest

from stationrank.plans import heat, ingest

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    cities = spark.createDataFrame(
        [
            ("Alpha", 50.0, 8.0),
            ("Beta", 51.0, 9.0),
            ("Gamma", 52.0, 10.0),
            ("Zeta", 52.02, 10.02),
            ("Delta", 53.0, 11.0),
            ("Nowhere", None, 8.0),
        ],
        "name string, lat double, lon double",
    )
    stations = spark.createDataFrame(
        [
            ("st1", 50.01, 8.01, None),
            ("st2", 50.04, 8.09, None),
            ("st3", 51.0, 9.0, None),
            ("st4", 52.01, 10.01, None),
            ("st5", 53.0, 11.0, None),
            ("st6", 54.0, 12.0, None),
            ("st7", 50.06, 8.0, None),
        ],
        "station_id string, latitude double, longitude double, state string",
    )
    rows = []
    table = {
        D(2020, 3, 30): {"st1": 300, "st3": 100, "st4": 100},
        D(2020, 3, 31): {"st1": 130, "st3": 100, "st4": 100},
        D(2020, 7, 1): {"st1": 250, "st2": 271, "st3": 200, "st4": 210},
        D(2021, 1, 15): {"st1": 0, "st3": 29, "st4": -10},
        D(2021, 3, 31): {"st1": 100, "st3": 140, "st4": 100, "st5": None, "st6": 400},
        D(2021, 4, 1): {"st1": 100, "st3": 100, "st4": 300},
    }
    for day, values in table.items():
        for st, v in values.items():
            rows.append((st, day, None if v is None else float(v)))
    all_readings = spark.createDataFrame(rows, "station_id string, obs_date date, reading double")
    mapping = ingest.map_city_stations(stations, cities)
    readings = all_readings.join(mapping.select("station_id"), "station_id", "left_semi")
    return mapping, readings


def test_mapping_picks_first_town_and_respects_edges(golden):
    mapping, _ = golden
    got = {r.station_id: r.name for r in mapping.collect()}
    assert got == {"st1": "Alpha", "st2": "Alpha", "st3": "Beta", "st4": "Gamma", "st5": "Delta"}


def test_baseline_interpolates_and_ignores_unmapped(golden):
    _, readings = golden
    got = {r.obs_date: r.baseline_median for r in heat.daily_baseline(readings).collect()}
    assert got[D(2020, 7, 1)] == 230.0
    assert got[D(2021, 3, 31)] == 100.0
    assert got[D(2021, 1, 15)] == 0.0


def test_city_rank_golden(golden):
    mapping, readings = golden
    baseline = heat.daily_baseline(readings)
    got = {
        r.name: (r.hotness, r.percentile, r.percentile_id)
        for r in heat.city_rank(readings, mapping, baseline, "2021-03-31").collect()
    }
    assert got == {
        "Gamma": (0, 0.0, 0),
        "Beta": (1, 1 / 3, 3),
        "Alpha": (2, 2 / 3, 6),
        "Delta": (None, 1.0, 9),
    }
