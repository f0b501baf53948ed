"""The grid joins return exactly the pairs a brute-force comparison finds."""

from __future__ import annotations

import math
import random

from stationrank.functions.geo import haversine_km
from stationrank.operators.spatial import box_join, radius_pairs
from stationrank.plans.mapping_reports import radius_city_stations


def _points(seed: int, n: int, prefix: str):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        lat = round(rnd.uniform(47.0, 48.0), rnd.choice([1, 2, 3, 4]))
        lon = round(rnd.uniform(6.0, 7.0), rnd.choice([1, 2, 3, 4]))
        out.append((f"{prefix}{i}", lat, lon))
    # Points exactly on box edges, and missing coordinates.
    out += [(f"{prefix}e1", 47.35, 6.1), (f"{prefix}e2", 47.3, 6.2), (f"{prefix}n", None, 6.5)]
    return out


def test_box_join_equals_brute_force(spark):
    stations = _points(1, 300, "s")
    cities = _points(2, 200, "c") + [("c_dup", 47.3, 6.1), ("c_dup", 47.3, 6.1)]
    sdf = spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
    cdf = spark.createDataFrame(cities, "name string, lat double, lon double")
    got = sorted(
        (r.station_id, r.name)
        for r in box_join(sdf, cdf).select("station_id", "name").collect()
    )
    want = sorted(
        (s, c)
        for s, y, x in stations
        for c, cy, cx in cities
        if None not in (y, x, cy, cx) and cy - 0.05 <= y <= cy + 0.05 and cx - 0.1 <= x <= cx + 0.1
    )
    assert got == want
    # 47.3 + 0.05 rounds below 47.35 in doubles, so this edge point stays outside.
    assert ("se1", "c_dup") not in got


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))


def test_radius_join_equals_brute_force(spark):
    stations = [p for p in _points(3, 300, "s") if p[1] is not None]
    cities = [p for p in _points(4, 150, "c") if p[1] is not None]
    sdf = spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
    cdf = spark.createDataFrame(cities, "name string, lat double, lon double")
    spos = {s: (y, x) for s, y, x in stations}
    cpos = {c: (y, x) for c, y, x in cities}

    def clear_of_edge(pair):
        return abs(_haversine(*spos[pair[0]], *cpos[pair[1]]) - 5.0) >= 1e-9

    got = {(r.station_id, r.name) for r in radius_pairs(sdf, cdf, 5.0).collect()}
    want = {
        (s, c)
        for s in spos
        for c in cpos
        if _haversine(*spos[s], *cpos[c]) <= 5.0
    }
    assert {p for p in got if clear_of_edge(p)} == {p for p in want if clear_of_edge(p)}
    nearest = {r.station_id: r.name for r in radius_city_stations(sdf, cdf).collect()}
    for s, y, x in stations:
        cands = sorted((_haversine(y, x, cy, cx), c) for c, cy, cx in cities)
        if cands and cands[0][0] <= 5.0 - 1e-9:
            assert nearest[s] == cands[0][1]


def test_haversine_matches_python(spark):
    df = spark.createDataFrame([(52.52, 13.405, 48.137, 11.575)], "a double, b double, c double, d double")
    from pyspark.sql import functions as F

    got = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(got - _haversine(52.52, 13.405, 48.137, 11.575)) < 1e-9
