"""Neighbouring stations, monthly climate and completed town series."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from stationrank.plans import climate

DAY = dt.date(2021, 1, 5)
STATION = "station_id string, latitude double, longitude double, file_name string, line_no bigint"
ROW = "station_id string, obs_date date, element string, value double"


def test_neighbours_across_the_date_line_and_the_pole(spark):
    stations = [
        ("east", 0.0, 179.9, "f", 1), ("west", 0.0, -179.9, "f", 2), ("edge", 0.0, 180.0, "f", 3),
        ("pole1", 89.9, 0.0, "f", 4), ("pole2", 89.9, 180.0, "f", 5), ("alone", 45.0, 0.0, "f", 6),
        ("none", None, 0.0, "f", 7), ("alone", 0.0, 179.9, "f", 8),
    ]
    values = [(s, DAY, "TMAX", float(i)) for i, s in enumerate(("east", "west", "edge", "pole1", "pole2", "alone", "none"))]
    odd = [("east", DAY, "TMAX", -9999.0), ("west", DAY, "TMAX", None), ("west", DAY, "tmax", 70.0), ("east", DAY, "TMAX", 2.0)]
    got = climate.neighbour_check(spark.createDataFrame(values + odd, ROW), spark.createDataFrame(stations, STATION)).collect()
    assert {tuple(r) for r in got} == {
        ("east", DAY, 1.0, 1.5, 2, -0.5), ("west", DAY, 1.0, 1.5, 2, -0.5), ("edge", DAY, 2.0, 1.0, 2, 1.0),
        ("pole1", DAY, 3.0, 4.0, 1, -1.0), ("pole2", DAY, 4.0, 3.0, 1, 1.0),
    }


def rows_made(df):
    """Most rows that one step of an executed plan has passed on."""
    left, most = [df._jdf.queryExecution().executedPlan()], 0
    while left:
        node = left.pop()
        rows = node.metrics().get("numOutputRows")
        most = max(most, rows.get().value() if rows.isDefined() else 0)
        kind = node.getClass().getSimpleName()
        inner = [node.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [node.plan()] if kind.endswith("QueryStageExec") else []
        left += inner + [node.children().apply(i) for i in range(node.children().size())]
    return most


def test_neighbours_in_a_dense_region_equal_brute_force_without_a_row_per_pair(spark):
    draw = random.Random(5)
    placed = {f"s{i}": (50 + draw.random() * 0.6, 8 + draw.random() * 0.6) for i in range(60)}
    values = {(s, DAY + dt.timedelta(d)): float(draw.randrange(300)) for s in placed for d in range(4) if draw.random() < 0.8}
    got = climate.neighbour_check(
        spark.createDataFrame([(s, d, "TMAX", v) for (s, d), v in values.items()], ROW),
        spark.createDataFrame([(s, *at, "f", i) for i, (s, at) in enumerate(placed.items())], STATION),
    )

    def km(a, b):
        (p, x), (q, y) = (map(math.radians, placed[s]) for s in (a, b))
        return 12742 * math.asin(math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2))

    around = {k: [v for (s, d), v in values.items() if d == k[1] and s != k[0] and km(s, k[0]) <= 50] for k in values}
    expected = {(*k, values[k], statistics.median(a), len(a), values[k] - statistics.median(a)) for k, a in around.items() if a}
    assert {tuple(r) for r in got.collect()} == expected
    assert rows_made(got) < 10 * len(values) < sum(map(len, around.values()))


def test_monthly_climate_by_hand(spark):
    texts = [
        "S1,20210105,TMAX,50", "S2,20210105,TMAX,70", "S1,20210106,TMAX,-9999", "S1,20210107,TMAX,20",
        "S1,20210105,TMIN,-1", "S1,20210106,TMIN,0", "S1,20210105,PRCP,3", "S1,20210108,PRCP,4",
        "S1,20210201,TMAX,", "S3,20210105,TMAX,10", "S1,20210105,SNOW,9", "S1,20210230,TMAX,9",
    ]
    lines = [("f", i, t) for i, t in enumerate(texts)] + [("f", 1, texts[1])]
    towns = spark.createDataFrame([("S1", "A"), ("S2", "A"), ("S3", None)], "station_id string, name string")
    got = climate.town_monthly_climate(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"), towns)
    assert {tuple(r) for r in got.collect()} == {
        ("A", dt.date(2021, 1, 1), 40.0, -1 / 2, 7.0, 1),
        ("A", dt.date(2021, 2, 1), None, None, None, 0),
        (None, dt.date(2021, 1, 1), 10.0, None, None, 0),
    }


def test_missing_town_days_are_estimated_better_than_by_the_day_alone(spark):
    """Towns differ by a steady amount; a tenth of their days is left out and compared."""
    rng = random.Random(3)
    towns = {f"T{i}": rng.gauss(0, 25) for i in range(20)}
    days = [dt.date(2020, 6, 1) + dt.timedelta(days=i) for i in range(60)]
    truth = {(d, t): 150 + 40 * rng.random() + shift for d in days for t, shift in towns.items()}
    hidden = set(rng.sample(sorted(truth), len(truth) // 10))
    rows = [(t, d, v) for (d, t), v in truth.items() if (d, t) not in hidden] + [("T0", days[0], -9999.0), ("T1", days[0], None)]
    readings = spark.createDataFrame(rows, "station_id string, obs_date date, reading double")
    mapping = spark.createDataFrame([(t, t) for t in towns], "station_id string, name string")
    got = {(r.obs_date, r.name): r for r in climate.complete_town_days(readings, mapping).collect()}
    assert set(got) == set(truth)
    assert {k for k, r in got.items() if r.estimated} == hidden
    middle = {d: statistics.median(v for (day, t), v in truth.items() if day == d and (day, t) not in hidden) for d in days}
    error = sum(abs(got[k].temperature - truth[k]) for k in hidden)
    assert error <= 0.85 * sum(abs(middle[k[0]] - truth[k]) for k in hidden)
