"""Rankings for many dates from running totals equal one ranking per date."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stationrank.functions.dates import window_start
from stationrank.plans.history import as_of_table, every_day, month_ends, rank_history


def _brute(flags, dates):
    rows = []
    for d in dates:
        part = flags.where(F.col("obs_date").between(window_start(F.lit(d)), F.lit(d)))
        scores = part.groupBy("name").agg(F.sum("hot").cast("bigint").alias("hotness"))
        w = Window.orderBy(F.col("hotness").asc_nulls_last())
        rows += [
            (d, r.name, r.hotness, r.percentile)
            for r in scores.select("name", "hotness", F.percent_rank().over(w).alias("percentile")).collect()
        ]
    return sorted(rows, key=repr)


def test_rank_history_equals_per_date_ranking(spark):
    rnd = random.Random(3)
    start = dt.date(2019, 1, 1)
    rows = []
    for name in ["A", "B", "C", None, "E"]:
        for i in range(0, 1096, rnd.choice([1, 2, 5])):
            rows.append((start + dt.timedelta(days=i), name, rnd.choice([0, 1, 1, None])))
    rows.append((dt.date(2020, 2, 29), "F", 1))
    flags = spark.createDataFrame(rows, "obs_date date, name string, hot int")
    dates = [dt.date(2020, 2, 29), dt.date(2021, 2, 28), dt.date(2021, 3, 1), dt.date(2019, 1, 1),
             dt.date(2021, 12, 31), dt.date(2022, 3, 1), dt.date(2022, 12, 31), dt.date(2099, 12, 31)]
    got = sorted(
        ((r.as_of, r.name, r.hotness, r.percentile)
         for r in rank_history(flags, as_of_table(spark, dates), max(dates)).collect()),
        key=repr,
    )
    assert got == _brute(flags, dates)


def test_calendars():
    assert len(month_ends("2019-12-31", "2021-12-31")) == 25
    assert month_ends("2020-02-01", "2020-02-01") == [dt.date(2020, 2, 29)]
    assert len(every_day("2020-01-01", "2021-12-31")) == 731
