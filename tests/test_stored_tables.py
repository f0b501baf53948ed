"""Stored tables across sessions, emptied partitions, interrupted loads and batches."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from stationrank.plans import incremental
from stationrank.plans.landed import TableStore
from stationrank.plans.transform import run_sql, split_statements
from stationrank.sources.schemas import declared_schema
from stationrank.streaming.jobs import _advance_watermark

OTHER_SESSION = """
import sys
from pyspark.sql import SparkSession
from stationrank.plans import pipeline
from stationrank.sinks.tables import TableStore
root = sys.argv[1]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", root + "/other").getOrCreate()
store = TableStore(spark, root, "again")
assert pipeline.committed_years(store) == {2020}
store.append(spark.createDataFrame([(3, 2021)], "v int, year int"), "kept")
assert sorted(map(tuple, store.read("kept").collect())) == [(1, 2020), (2, 2021), (3, 2021)]
store.materialize(spark.range(1), "once", "ignore")
assert store.read("once").count() == 4
assert [r.v for r in store.read("whole").collect()] == [2]
store.replace(spark.createDataFrame([(3,)], "v int"), "whole")
"""


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path), f"t{abs(hash(str(tmp_path)))}")


def observation_lines(spark, rows):
    """Made-up landed lines of one file per year."""
    return spark.createDataFrame(
        [(f"by_year/{y}.csv.gz", dt.datetime(2022, 1, 1), i, text) for i, (y, text) in enumerate(rows)],
        "file_name string, landed_at timestamp_ntz, line_no long, line string",
    )


def failing(column):
    """``column``, with an error at its largest value."""
    return F.when(F.col(column) == 9, F.raise_error(F.lit("stopped"))).otherwise(F.col(column)).cast("int")


def test_failed_writes_keep_the_old_rows(spark, store):
    old = spark.createDataFrame([(1, 2020), (2, 2021)], "v int, year int")
    bad = spark.createDataFrame([(3, 2020), (9, 2020)], "v int, year int").repartition(2, "v").withColumn("v", failing("v"))
    for columns in ([], ["year"]):
        store.replace(old, "t", columns)
        with pytest.raises(Exception, match="stopped"):
            store.replace(bad, "t", columns)
        assert sorted(map(tuple, store.read("t").collect())) == [(1, 2020), (2, 2021)]
        store.replace(old.where("v = 1"), "t", columns)
        assert store.read("t").count() == 1
    store.replace(old, "t", ["year"])
    with pytest.raises(Exception, match="stopped"):
        store.replace_partition(bad.drop("year"), "t", "year", 2020)
    assert sorted(map(tuple, store.read("t").collect())) == [(1, 2020), (2, 2021)]


def test_failed_merge_keeps_the_current_values(spark, store):
    schema = "station_id string, obs_date date, element string, value int, q_flag string, landed_at timestamp, file_name string, line_no long"
    row = lambda value, n: ("s", dt.date(2020, 1, n), "TMAX", value, None, dt.datetime(2020, 2, 1), "f", n)
    incremental.merge_latest(store, "latest", spark.createDataFrame([row(1, 1), row(2, 2)], schema))
    bad = spark.createDataFrame([row(5, 1), row(9, 3)], schema).withColumn("value", failing("value"))
    with pytest.raises(Exception, match="stopped"):
        incremental.merge_latest(store, "latest", bad)
    assert sorted(r.value for r in incremental.current_values(store, "latest").collect()) == [1, 2]


def test_requested_dates_without_rows_are_emptied(spark, store):
    day = lambda n: dt.date(2020, 1, n)
    rows = lambda *days: spark.createDataFrame([(n, day(n)) for n in days], "v int, as_of date")
    store.replace_values(rows(1, 2, 3), "ranks", "as_of", [day(1), day(2), day(3)])
    left = store.replace_values(rows(2), "ranks", "as_of", [day(1), day(2)])
    assert sorted(r.v for r in left.collect()) == [2, 3]
    assert store.replace_values(rows(2).limit(0), "ranks", "as_of", [day(n) for n in range(1, 9)]).isEmpty()


def test_month_without_readings_leaves_the_baseline(spark, store):
    schema = "station_id string, obs_date date, reading double"
    days = [("a", dt.date(2020, 1, 5), 1.0), ("a", dt.date(2020, 2, 5), 3.0)]
    incremental.build_baseline_table(store, "days", spark.createDataFrame(days, schema))
    found = incremental.update_baseline_table(store, "days", spark.createDataFrame(days[1:], schema)).collect()
    assert [tuple(r) for r in found] == [(dt.date(2020, 2, 5), 3.0)]


def test_replayed_batch_sees_the_mark_of_earlier_batches_only(spark, store):
    batch = lambda day: spark.createDataFrame([(dt.datetime(2020, 1, day),)], "landed_at timestamp")
    assert _advance_watermark(store, batch(1), 0)[0] is None
    first = _advance_watermark(store, batch(9), 1)
    assert _advance_watermark(store, batch(9), 1) == first and first[0].day == 1


def test_script_may_drop_what_its_result_was_read_from(spark, tmp_path):
    script = f"""-- it's a comment; with an apostrophe
    CREATE TABLE dropped_later (v INT) USING parquet LOCATION '{tmp_path}/d';
    INSERT INTO dropped_later VALUES (1), (2); /* don't; stop */
    SELECT v, 'a;--b' AS t FROM dropped_later;
    DROP TABLE dropped_later"""
    assert len(split_statements(script)) == 4
    assert sorted(map(tuple, run_sql(spark, script).collect())) == [(1, "a;--b"), (2, "a;--b")]


def test_declared_timestamp_keeps_its_time(spark):
    rows = spark.createDataFrame([("2020-01-01 13:45:00",)], "t string").select("t")
    kind = declared_schema([("t", "TIMESTAMP")])["t"].dataType
    assert rows.select(rows.t.cast(kind)).first()[0] == dt.datetime(2020, 1, 1, 13, 45)
