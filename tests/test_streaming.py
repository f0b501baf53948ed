"""A stream of landed files, stopped and restarted, loads every line exactly once."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from stationrank.plans.landed import job_store
from stationrank.streaming import jobs


def test_stop_and_restart_loads_each_line_once(spark, scratch):
    folder = f"{scratch}/landing-{uuid.uuid4().hex[:8]}"
    checkpoint = f"{folder}-checkpoint"
    store = job_store(spark, f"stream_test_{uuid.uuid4().hex[:8]}")
    # Made-up landed lines, including a line recorded twice and one with an impossible date.
    def batch(day, lines):
        return spark.createDataFrame(
            [("by_year/2020.csv.gz", dt.datetime(2020, 1, day), n, text) for n, text in lines],
            jobs.LINE_SCHEMA,
        )
    first = batch(2, [(1, "A,20200101,TMAX,10,,,E,"), (2, "B,20200101,TMAX,20,,,E,")])
    second = batch(3, [(3, "A,20200102,TMAX,30,,,E,"), (3, "A,20200102,TMAX,30,,,E,"), (4, "A,20200230,TMAX,1,,,E,")])
    handler = jobs.land_observations_handler(store)
    first.coalesce(1).write.mode("append").parquet(folder)
    jobs.run_stream(jobs.landed_stream(spark, folder), handler, checkpoint).awaitTermination()
    second.coalesce(1).write.mode("append").parquet(folder)
    jobs.run_stream(jobs.landed_stream(spark, folder), handler, checkpoint).awaitTermination()
    jobs.run_stream(jobs.landed_stream(spark, folder), handler, checkpoint).awaitTermination()
    got = sorted((r.line_no, r.value) for r in store.read("observations").collect())
    assert got == [(1, 10.0), (2, 20.0), (3, 30.0)]
    assert [r.line_no for r in store.read("quarantine").collect()] == [4]


def test_batches_look_up_only_lines_of_their_landing_months(spark):
    store = job_store(spark, f"stream_test_{uuid.uuid4().hex[:8]}")
    handler = jobs.land_observations_handler(store)
    # Made-up lines that land in two months; the second batch runs twice and repeats a line of the first.
    line = lambda month, day, n: ("by_year/2020.csv.gz", dt.datetime(2020, month, day), n, f"A,202001{n:02d},TMAX,{n},,,E,")
    batches = [[line(1, 30, 1), line(2, 1, 2)], [line(2, 1, 2), line(2, 2, 3)]]
    for rows in (batches[0], batches[1], batches[1]):
        handler(spark.createDataFrame(rows, jobs.LINE_SCHEMA), 0)
    stored = store.read("observations")
    assert sorted((r.line_no, r.landed_month) for r in stored.collect()) == [(1, 202001), (2, 202002), (3, 202002)]


def test_a_repeated_batch_of_lookups_answers_once(spark):
    store = job_store(spark, f"stream_test_{uuid.uuid4().hex[:8]}")
    flags = spark.createDataFrame([(dt.date(2020, 5, 1), "Ulm", 1)], "obs_date date, name string, hot int")
    handler = jobs.rank_lookup_handler(store, flags)
    ask = lambda n, city, as_of: (n, dt.datetime(2021, 1, n), city, as_of)
    first, second = [ask(1, " Ulm ", "2020-12-31"), ask(2, "Nowhere", "2020-12-31")], [ask(3, "Ulm", "no date")]
    for number, rows in ((0, first), (1, second), (1, second), (0, first)):
        handler(spark.createDataFrame(rows, jobs.REQUEST_SCHEMA), number)
    assert sorted((r.request_id, r.found) for r in store.read("answers").collect()) == [(1, True), (2, False), (3, False)]


def test_a_batch_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(text):
        reads.add(1)
        return text

    counted_line = F.udf(counted, "string")
    # Made-up lines of two batches, one line with an impossible date.
    line = lambda n, day: ("by_year/2020.csv.gz", dt.datetime(2020, 1, n), n, f"A,202001{day:02d},TMAX,{n},,,E,")
    batches = [spark.createDataFrame(rows, jobs.LINE_SCHEMA).withColumn("line", counted_line("line"))
               for rows in ([line(1, 1), line(2, 40)], [line(3, 1), line(4, 2)])]
    for make in (jobs.land_observations_handler, jobs.latest_upsert_handler):
        handler = make(job_store(spark, f"stream_test_{uuid.uuid4().hex[:8]}"))
        before = reads.value
        for number, batch in enumerate(batches):
            handler(batch, number)
        assert reads.value - before == 4, make.__name__
