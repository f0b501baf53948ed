"""Streaming jobs: land observations, keep current values, maintain medians, answer lookups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationrank.operators.medians import exact_median
from stationrank.operators.sizing import broadcast_if_small
from stationrank.plans import incremental, value_counts
from stationrank.plans.history import rank_history
from stationrank.plans.ingest import landed_observations
from stationrank.plans.requests import answer_lookups, requested_dates
from stationrank.settings import TMAX_ELEMENT, storage_root
from stationrank.sinks.tables import TableStore
from stationrank.sources.observations import (
    OBSERVATION_COLUMNS,
    classify_observation_lines,
    loadable,
    observation_rows,
    one_per_landing,
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
# What identifies a landed line.
LINE_KEY = ("file_name", "line_no")
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("as_of", T.StringType()),
    ]
)


def landed_stream(
    spark: SparkSession, folder: str, schema: T.StructType = LINE_SCHEMA, files_per_batch: int = 1
) -> DataFrame:
    """Parquet files landing in ``folder``, oldest first, ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def checkpoint_location(spark: SparkSession, job: str) -> str:
    return f"{storage_root(spark)}/stationrank/_streams/{job}"


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ``handler`` on each micro-batch; with ``available_now`` process what has landed and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _append_new(store: TableStore, table: str, rows: DataFrame, partition: str) -> None:
    """Append landed lines that are not stored yet, so that repeating a batch adds nothing.

    ``rows`` is read more than once and so should be stored.  A line that was
    recorded twice has one landing time.  So only stored lines of the batch's
    landing days are looked up, however large the table has grown.
    """
    landed = F.date_format("landed_at", "yyyyMM").cast("int")
    others = [c for c in rows.columns if c != partition]
    rows = rows.select(*others, partition, landed.alias("landed_month"))
    day = F.to_date("landed_at")
    first, last = rows.agg(F.min(day), F.max(day)).first()
    store.create(table, rows.schema, [partition, "landed_month"])
    if first is not None:
        months = F.col("landed_month").between(first.year * 100 + first.month, last.year * 100 + last.month)
        days = (F.col("landed_at") >= F.lit(first)) & (F.col("landed_at") < F.lit(last + dt.timedelta(days=1)))
        seen = store.read(table).where(months & days).select(*LINE_KEY)
        rows = rows.join(broadcast_if_small(seen), list(LINE_KEY), "left_anti").select(*rows.columns)
    rows.write.insertInto(store.qualified(table))


def land_observations_handler(store: TableStore) -> Callable[[DataFrame, int], None]:
    """Append a batch's typed observation rows and quarantine its rejected lines, both from one parse."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = incremental.cut_lineage(landed_observations(batch))
        loaded = F.col("status") == "loaded"
        _append_new(store, "observations", rows.where(loaded).select(*OBSERVATION_COLUMNS), "year")
        bad = rows.where(~loaded).select(*LINE_KEY, "landed_at", "reason", "line").withColumn(
            "year", F.coalesce(F.regexp_extract("file_name", r"(\d{4})", 1).try_cast("int"), F.lit(0))
        )
        _append_new(store, "quarantine", bad, "year")

    return handle


def latest_upsert_handler(store: TableStore) -> Callable[[DataFrame, int], None]:
    """Merge a batch into the current-value table (idempotent)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_latest(store, "latest", observation_rows(batch))

    return handle


def _batch_readings(batch: DataFrame, city_stations: DataFrame, element: str = TMAX_ELEMENT) -> DataFrame:
    kept = loadable(classify_observation_lines(batch)).where(F.col("element") == F.lit(element))
    mapped = kept.join(city_stations.select("station_id"), "station_id", "left_semi")
    cols = ["file_name", "line_no", "landed_at", "station_id", "obs_date", "value"]
    return one_per_landing(mapped.select(*cols)).select(
        "file_name", "line_no", "landed_at", "station_id", "obs_date",
        F.col("value").alias("reading"), F.year("obs_date").alias("year"),
    )


def daily_baseline_handler(store: TableStore, city_stations: DataFrame) -> Callable[[DataFrame, int], None]:
    """Add a batch's readings to the value counts and to the medians of the days it touched."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        readings = _batch_readings(batch, city_stations)
        value_counts.add_readings(store, "baseline_days", readings, f"batch{batch_id}", median="baseline_median")

    return handle


def _advance_watermark(store: TableStore, batch: DataFrame, batch_id: int) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Previous and new largest landing time seen, kept with the batch's id.

    Only earlier batches count for the previous time, so that a batch which stopped
    after this step closes the same days when it runs again.
    """
    previous = None
    if store.exists("stream_watermark"):
        previous = store.read("stream_watermark").where(F.col("batch_id") < batch_id).agg(F.max("landed_at")).first()[0]
    seen = batch.agg(F.max("landed_at")).first()[0]
    current = max(x for x in (previous, seen) if x is not None) if (previous or seen) else None
    if seen is not None:
        mark = store.spark.createDataFrame([(batch_id, seen)], "batch_id long, landed_at timestamp")
        store.append(mark, "stream_watermark")
    return previous, current


def on_time_handler(
    store: TableStore, city_stations: DataFrame, close_after_days: int = 7
) -> Callable[[DataFrame, int], None]:
    """Split readings into on time (landed before the day closes) and late; emit days as they close.

    Day D closes at the midnight that starts day ``D + close_after_days + 1``.
    Lines arrive in landing order, so once the largest landing time passes a
    day's close, every on-time reading of it is stored and its median is
    final.  Late readings are stored and counted, never applied to a median.
    """
    gap = close_after_days + 1

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _batch_readings(batch, city_stations).join(
            city_stations.select("station_id", "name"), "station_id"
        )
        closes = F.date_add(F.col("obs_date"), gap).cast("timestamp_ntz")
        rows = incremental.cut_lineage(rows.withColumn("on_time", F.col("landed_at") < closes))
        _append_new(store, "stream_town_readings", rows, "year")
        previous, current = _advance_watermark(store, batch, batch_id)
        if current is None:
            return
        last_closed = current.date() - dt.timedelta(days=gap)
        closed_before = previous.date() - dt.timedelta(days=gap) if previous is not None else dt.date.min
        window = (F.col("obs_date") <= F.lit(last_closed)) & F.col("year").between(closed_before.year, last_closed.year)
        if previous is not None:
            window = window & (F.col("obs_date") > F.lit(closed_before))
        closing = store.read("stream_town_readings").where(window & F.col("on_time"))
        medians = closing.groupBy("obs_date", "name").agg(exact_median("reading").alias("city_median"))
        medians = medians.withColumn("year", F.year("obs_date"))
        if store.exists("town_medians"):
            emitted = store.read("town_medians").where(window).select(F.col("obs_date").alias("_d"), F.col("name").alias("_n"))
            medians = medians.join(
                emitted, (medians["obs_date"] == emitted["_d"]) & medians["name"].eqNullSafe(emitted["_n"]),
                "left_anti",
            )
        medians = incremental.cut_lineage(medians)
        store.create("town_medians", medians.schema, ["year"])
        medians.write.insertInto(store.qualified("town_medians"))

    return handle


def on_time_city_medians(store: TableStore) -> DataFrame:
    """Emitted town-day medians with the count of readings that came too late for them."""
    late = (
        store.read("stream_town_readings")
        .where(~F.col("on_time"))
        .groupBy("obs_date", "name")
        .agg(F.count(F.lit(1)).alias("n_late"))
        .select(F.col("obs_date").alias("_d"), F.col("name").alias("_n"), "n_late")
    )
    med = store.read("town_medians")
    joined = med.join(late, (med["obs_date"] == late["_d"]) & med["name"].eqNullSafe(late["_n"]), "left")
    return joined.select(
        "obs_date", "name", "city_median", F.coalesce(F.col("n_late"), F.lit(0)).cast("bigint").alias("n_late")
    )


def rank_lookup_handler(store: TableStore, flags: DataFrame) -> Callable[[DataFrame, int], None]:
    """Answer a batch of requests against rankings of the dates it asks for.

    A request lands once, and a batch that runs again replaces its own answers, so
    each request is answered once.  The table belongs to the stream's checkpoint:
    a new checkpoint needs a new table, since it numbers its batches anew.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = incremental.cut_lineage(batch)
        dates = incremental.cut_lineage(requested_dates(batch))
        last = dates.agg(F.max("as_of")).first()[0]
        if last is None:
            ranks = flags.sparkSession.createDataFrame(
                [], "as_of date, name string, hotness bigint, percentile double, percentile_id int"
            )
        else:
            ranks = rank_history(flags, dates, last)
        answers = answer_lookups(batch, ranks).withColumn("batch", F.lit(batch_id).cast("int"))
        store.replace_partitions(answers, "answers", ["batch"])

    return handle
