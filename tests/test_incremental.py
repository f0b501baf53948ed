"""Batch merges equal one pass; incremental baseline updates equal a full rebuild."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from stationrank.operators.latest import latest_per_key
from stationrank.plans import heat, incremental
from stationrank.sinks.tables import TableStore


@pytest.fixture()
def store(spark, scratch):
    name = f"i_{uuid.uuid4().hex[:8]}"
    return TableStore(spark, f"{scratch}/{name}", database=name)


def _observations(spark, n=400, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        landed = dt.datetime(2020, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 500))
        rows.append((
            f"by_year/{2019 + rnd.randint(0, 2)}.csv.gz", i, landed, f"st{rnd.randint(0, 4)}",
            dt.date(2019 + rnd.randint(0, 2), 1, 1) + dt.timedelta(days=rnd.randint(0, 30)),
            rnd.choice(["TMAX", "TMIN"]), rnd.choice([None, float(rnd.randint(-50, 300))]),
            rnd.choice([None, "X"]),
        ))
    return spark.createDataFrame(
        rows,
        "file_name string, line_no long, landed_at timestamp, station_id string, obs_date date, "
        "element string, value double, q_flag string",
    )


def test_merges_in_landing_batches_equal_one_pass(spark, store):
    obs = _observations(spark)
    cut1, cut2 = dt.datetime(2020, 6, 1), dt.datetime(2020, 12, 1)
    for batch in [
        obs.where(F.col("landed_at") < cut1),
        obs.where((F.col("landed_at") >= cut1) & (F.col("landed_at") < cut2)),
        obs.where(F.col("landed_at") >= cut2),
        obs.where(F.col("landed_at") >= cut2),
    ]:
        merged = incremental.merge_latest(store, "latest", batch)
    want = latest_per_key(
        obs.select(*incremental.LATEST_KEY, "value", "q_flag", *incremental.LATEST_ORDER),
        list(incremental.LATEST_KEY), list(incremental.LATEST_ORDER),
    ).select(*incremental.LATEST_COLUMNS)
    assert sorted(merged.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_baseline_update_equals_rebuild(spark, store):
    rnd = random.Random(2)
    def readings(n, seed_days):
        return [
            (f"s{rnd.randint(0, 9)}", dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, seed_days)),
             rnd.choice([None, float(rnd.randint(-100, 300))]))
            for _ in range(n)
        ]
    first = readings(300, 40)
    later = first + readings(100, 80)
    schema = "station_id string, obs_date date, reading double"
    incremental.build_baseline_table(store, "b", spark.createDataFrame(first, schema))
    got = incremental.update_baseline_table(store, "b", spark.createDataFrame(later, schema))
    want = heat.daily_baseline(spark.createDataFrame(later, schema))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    files_before = sorted(store.read("b").inputFiles())
    again = incremental.update_baseline_table(store, "b", spark.createDataFrame(later, schema))
    assert sorted(again.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert sorted(store.read("b").inputFiles()) == files_before
