"""Incremental maintenance of stored tables as new lines land.

* The current-value table keeps, per station, day and element, the latest
  landed value.  A batch is merged by recomputing the latest row of only the
  months the batch touches, from the stored rows of those months and the batch,
  and replacing those partitions.  Merging is idempotent, so replaying a
  batch changes nothing, and batches applied in landing order give the same
  table as one pass over all lines.
* The daily baseline of readings that were changed in place, not only added to,
  keeps a fingerprint per day of what it was computed from (row count and an
  order-independent hash sum).  An update fingerprints the current readings and
  recomputes the medians of only the days whose fingerprint changed or that are
  new.  Where readings are only added, ``value_counts`` reads less.

Both read and then rewrite the same table, so the new rows are checkpointed
to the session's checkpoint folder first, which cuts them loose from the
files they replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.operators.latest import latest_per_key
from stationrank.operators.medians import exact_median
from stationrank.settings import storage_root
from stationrank.sinks.tables import TableStore

LATEST_KEY = ("station_id", "obs_date", "element")
LATEST_ORDER = ("landed_at", "file_name", "line_no")
LATEST_COLUMNS = ("station_id", "obs_date", "element", "value", "q_flag", "landed_at")


def cut_lineage(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{storage_root(spark)}/_checkpoints")
    return df.checkpoint(eager=True)


def merge_latest(store: TableStore, table: str, batch: DataFrame) -> DataFrame:
    """Merge observation rows into the current-value table (partitioned by the month of observation)."""
    rows = batch.select(*LATEST_KEY, "value", "q_flag", *LATEST_ORDER).withColumn(
        "month", F.date_format("obs_date", "yyyyMM").cast("int")
    )
    if store.exists(table):
        rows = cut_lineage(latest_per_key(rows, [*LATEST_KEY, "month"], LATEST_ORDER))
        current = store.read(table)
        touched = rows.select("month").distinct()
        kept = current.join(F.broadcast(touched), "month", "left_semi").select(
            *LATEST_KEY, "value", "q_flag", *LATEST_ORDER, "month"
        )
        rows = kept.unionByName(rows)
    merged = latest_per_key(rows, list(LATEST_KEY) + ["month"], list(LATEST_ORDER))
    merged = cut_lineage(merged)
    store.replace_partitions(merged.hint("rebalance", F.col("month")), table, ["month"])
    return current_values(store, table)


def current_values(store: TableStore, table: str) -> DataFrame:
    return store.read(table).select(*LATEST_COLUMNS)


def day_fingerprints(readings: DataFrame) -> DataFrame:
    """Per day: row count and an order-independent hash sum of its readings."""
    h = F.xxhash64(F.col("station_id"), F.col("reading"))
    return readings.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(h.cast("decimal(38,0)")).alias("fingerprint")
    )


def build_baseline_table(store: TableStore, table: str, readings: DataFrame) -> DataFrame:
    """Full build: medians and fingerprints of every day, partitioned by month."""
    medians = readings.groupBy("obs_date").agg(exact_median("reading").alias("baseline_median"))
    full = medians.join(day_fingerprints(readings), "obs_date").withColumn(
        "month", F.date_format("obs_date", "yyyy-MM")
    )
    store.replace(full, table, ["month"])
    return baseline_rows(store, table)


def update_baseline_table(store: TableStore, table: str, readings: DataFrame) -> DataFrame:
    """Recompute only days that are new or whose readings changed; other days keep their rows."""
    if not store.exists(table):
        return build_baseline_table(store, table, readings)
    stored = store.read(table)
    now = day_fingerprints(readings)
    old = stored.select(
        "obs_date", F.col("n_rows").alias("_n"), F.col("fingerprint").alias("_f")
    )
    changed = now.join(old, "obs_date", "left").where(
        F.col("_n").isNull()
        | (F.col("_n") != F.col("n_rows"))
        | (F.col("_f") != F.col("fingerprint"))
    ).select("obs_date", "n_rows", "fingerprint")
    gone = old.join(now, "obs_date", "left_anti").select("obs_date")
    changed = cut_lineage(changed)
    affected = cut_lineage(changed.select("obs_date").unionByName(gone))
    if affected.isEmpty():
        return baseline_rows(store, table)
    fresh = (
        readings.join(F.broadcast(changed.select("obs_date")), "obs_date", "left_semi")
        .groupBy("obs_date")
        .agg(exact_median("reading").alias("baseline_median"))
        .join(changed, "obs_date")
        .withColumn("month", F.date_format("obs_date", "yyyy-MM"))
    )
    months = affected.select(F.date_format("obs_date", "yyyy-MM").alias("month")).distinct()
    untouched = (
        stored.join(F.broadcast(months), "month", "left_semi")
        .join(F.broadcast(affected), "obs_date", "left_anti")
        .select("obs_date", "baseline_median", "n_rows", "fingerprint", "month")
    )
    rows = cut_lineage(untouched.unionByName(fresh.select(*untouched.columns)))
    _replace_months(store, table, rows, months)
    return baseline_rows(store, table)


def _replace_months(store: TableStore, table: str, rows: DataFrame, months: DataFrame) -> None:
    """Replace the partitions of ``months``; a month without rows any more is emptied."""
    store.replace_partitions(rows, table, ["month"])
    for row in months.join(rows.select("month").distinct(), "month", "left_anti").collect():
        store.replace_partition(rows.limit(0), table, "month", row["month"])


def baseline_rows(store: TableStore, table: str) -> DataFrame:
    return store.read(table).select("obs_date", "baseline_median")
