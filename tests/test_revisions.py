"""Histories of observations, and stations taken out of the stored tables."""

from __future__ import annotations

import datetime as dt

from stationrank.plans import revisions
from stationrank.plans.landed import job_store
from stationrank.plans.withdrawal import withdraw_station

DAY = dt.date(2021, 1, 5)
ROW = "station_id string, obs_date date, element string, landed_at timestamp_ntz, file_name string, line_no bigint, value double, q_flag string"


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2021, 1, 6, hour)


def test_versions_whatever_the_batches(spark):
    def row(hour, line_no, value, flag=None, station="S"):
        return (station, DAY, "TMAX", _at(hour), "f", line_no, value, flag)

    rows = [
        row(1, 1, 5.0), row(1, 2, 6.0), row(2, 3, 6.0), row(3, 4, None), row(4, 5, None), row(5, 6, None, "G"),
        row(6, 7, 6.0), row(2, 8, 1.0, station=None), row(3, 9, 1.0, station=None),
    ]
    expected = {
        ("S", DAY, "TMAX", 1, 6.0, None, _at(1), _at(3)), ("S", DAY, "TMAX", 2, None, None, _at(3), _at(5)),
        ("S", DAY, "TMAX", 3, None, "G", _at(5), _at(6)), ("S", DAY, "TMAX", 4, 6.0, None, _at(6), None),
        (None, DAY, "TMAX", 1, 1.0, None, _at(2), None),
    }
    store = job_store(spark, "revisions_by_hand")
    for cut in (1, 4, len(rows)):
        table = f"log_{cut}"
        parts = [p for p in (rows[:cut], rows[cut:]) if p]
        for i in (*range(len(parts)), 0):  # the first batch comes again at the end
            revisions.add_batch(store, table, spark.createDataFrame(parts[i], ROW), f"b{i}")
        got = revisions.versions(store.read(table)).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_versions_deal_out_the_log_once(spark):
    log = spark.createDataFrame([("A", DAY, "TMAX", _at(n), "f", n, float(n), None) for n in range(3)], ROW)
    found = revisions.versions(log)
    assert found.count() == 3
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
