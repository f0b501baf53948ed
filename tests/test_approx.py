"""Approximate medians keep their stated rank error; distinct counts stay within 5 percent."""

from __future__ import annotations

import datetime as dt
import random

from stationrank.plans.approx import approx_daily_baseline, approx_reporting_stations


def test_approx_median_rank_error(spark):
    rnd = random.Random(11)
    rows = []
    for d in range(20):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=d)
        n = rnd.choice([1, 2, 3, 50, 999, 4000])
        rows += [(f"s{rnd.randint(0, 50)}", day, float(rnd.randint(-200, 350))) for _ in range(n)]
        rows.append(("s0", day, None))
    rows.append(("s0", dt.date(2019, 1, 1), None))
    df = spark.createDataFrame(rows, "station_id string, obs_date date, reading double")
    got = {r.obs_date: r.approx_median for r in approx_daily_baseline(df).collect()}
    assert dt.date(2019, 1, 1) not in got
    by_day = {}
    for _, day, v in rows:
        if v is not None:
            by_day.setdefault(day, []).append(v)
    for day, values in by_day.items():
        n = len(values)
        v = got[day]
        below = sum(1 for x in values if x < v)
        above = sum(1 for x in values if x > v)
        assert below <= n / 2 + 0.01 * n and above <= n / 2 + 0.01 * n


def test_distinct_stations_within_bound(spark):
    rnd = random.Random(5)
    rows = []
    for d in range(6):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=d)
        k = [1, 3, 9, 10, 500, 3000][d]
        rows += [(f"st{i}", day, "TMAX") for i in range(k) for _ in range(rnd.choice([1, 2]))]
    df = spark.createDataFrame(rows, "station_id string, obs_date date, element string")
    got = {r.obs_date: r.approx_stations for r in approx_reporting_stations(df).collect()}
    for d in range(6):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=d)
        exact = [1, 3, 9, 10, 500, 3000][d]
        if exact < 10:
            assert got[day] == exact
        assert abs(got[day] - exact) <= 0.05 * exact


def test_approx_city_rank_covers_the_exact_ranking(spark):
    from stationrank.plans import approx, heat

    rnd = random.Random(9)
    mapping = spark.createDataFrame(
        [(f"s{i}", 50.0, 8.0, None, f"T{i % 4}", 50.0, 8.0) for i in range(12)],
        "station_id string, latitude double, longitude double, state string, name string, lat double, lon double",
    )
    rows = [
        (f"s{rnd.randint(0, 11)}", dt.date(2020, 3, 1) + dt.timedelta(days=rnd.randint(0, 420)),
         rnd.choice([None, float(rnd.randint(-50, 350))]))
        for _ in range(3000)
    ]
    readings = spark.createDataFrame(rows, "station_id string, obs_date date, reading double")
    exact = heat.city_rank(readings, mapping, heat.daily_baseline(readings), "2021-03-31")
    got = approx.approx_city_rank(readings, mapping, "2021-03-31").collect()
    assert sorted(r.name for r in got) == sorted(r.name for r in exact.collect())
    assert all(0 <= r.percentile_id <= 9 and 0.0 <= r.percentile <= 1.0 for r in got)
    assert all(r.hotness is None or 0 <= r.hotness <= 366 for r in got)
