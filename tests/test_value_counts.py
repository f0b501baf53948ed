"""Medians from stored value counts equal those of all readings."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from stationrank.plans import value_counts
from stationrank.sinks.tables import TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path), f"c{abs(hash(str(tmp_path)))}")


def batches():
    """Three made-up batches; the later ones hold late readings of days that earlier ones had."""
    rng = random.Random(4)
    value = lambda: rng.choice([None, -9999.0, *map(float, range(-5, 6)), 0.5])
    rows = lambda n, days: [(rng.choice(["A", "B", None]), dt.date(2020, 1, 1) + dt.timedelta(rng.choice(days)), value()) for _ in range(n)]
    yield [*rows(200, range(70)), ("A", dt.date(2020, 5, 1), None), ("A", None, 3.0)]
    yield rows(30, [3, 4, 65])
    yield rows(50, range(60, 100))


def expected(rows, keys):
    groups = defaultdict(list)
    for town, day, value in rows:
        if day is not None:
            groups[(day, town)[: len(keys)]].append(value)
    known = lambda values: [v for v in values if v is not None]
    return {(*group, statistics.median(known(v)) if known(v) else None) for group, v in groups.items()}


@pytest.mark.parametrize("keys", [["obs_date"], ["obs_date", "name"]])
def test_batches_equal_all_readings(spark, store, keys):
    so_far = []
    for n, rows in enumerate(batches()):
        so_far += rows
        batch = spark.createDataFrame(rows, "name string, obs_date date, reading double")
        for _ in range(2):  # a batch that runs again changes nothing
            found = value_counts.add_readings(store, "medians", batch, f"b{n}", keys)
            assert {tuple(r) for r in found.collect()} == expected(so_far, keys) and found.count() == len(expected(so_far, keys))


def test_only_months_of_the_batch_are_written(spark, store):
    day = lambda month: [("A", dt.date(2020, month, 2), 1.0)]
    schema = "name string, obs_date date, reading double"
    value_counts.add_readings(store, "medians", spark.createDataFrame(day(1) + day(2), schema), "first")
    files = lambda month: {f for f in store.read("medians").inputFiles() if f"month=2020-{month:02}" in f}
    january, february = files(1), files(2)
    value_counts.add_readings(store, "medians", spark.createDataFrame(day(2), schema), "second")
    assert files(1) == january and files(2) != february
    value_counts.add_readings(store, "medians", spark.createDataFrame([], schema), "third")
    assert store.read("medians").count() == 2


def test_batches_of_another_session_keep_the_stored_partitions(spark, store):
    schema = "name string, obs_date date, reading double"
    other = spark.newSession()
    for month in (1, 2):
        found = value_counts.add_readings(store, "medians", other.createDataFrame([("A", dt.date(2020, month, 2), 1.0)], schema), f"b{month}")
    assert found.count() == store.read("medians_counts").count() == 2
