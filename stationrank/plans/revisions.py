"""Every value an observation has had, and when each was valid.

Landed rows are kept in a log with one partition per batch.  Storing a batch
writes only its own partition and storing it again replaces that partition, so a
repeated batch changes nothing and the cost of a batch does not grow with the
log.  The versions follow from the log, whatever the batches it came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationrank.operators.latest import latest_per_key
from stationrank.sinks.tables import TableStore

KEY = ("station_id", "obs_date", "element")


def landed_values(observations: DataFrame) -> DataFrame:
    """One row per key and landing time: that of the last line in file order."""
    rows = observations.select(*KEY, "landed_at", "file_name", "line_no", "value", "q_flag")
    return latest_per_key(rows, [*KEY, "landed_at"], ["file_name", "line_no"])


def add_batch(store: TableStore, table: str, observations: DataFrame, batch: str) -> None:
    """Store a batch of observation rows under its name, replacing what that batch held before."""
    rows = landed_values(observations).persist()  # whether there are any is asked before they are written
    try:
        store.replace_partition(rows, table, "batch", batch)
    finally:
        rows.unpersist()


def versions(log: DataFrame) -> DataFrame:
    """The periods in which a key's value and quality flag stayed the same.

    ``valid_to`` is the start of the next version and NULL for the current one.
    NULL is a value like any other, in keys too.  A key is one station, day and
    element, so a window partition holds the few times that one was sent.  All
    steps use the rows as they are dealt out by key once.
    """
    by_time = Window.partitionBy(*KEY).orderBy("landed_at")
    same = F.col("value").eqNullSafe(F.lag("value").over(by_time)) & F.col("q_flag").eqNullSafe(F.lag("q_flag").over(by_time))
    starts = landed_values(log.repartition(*KEY)).withColumn("_same", same & (F.row_number().over(by_time) > 1)).where(~F.col("_same"))
    return starts.select(
        *KEY,
        F.row_number().over(by_time).alias("version"),
        "value",
        "q_flag",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_time).alias("valid_to"),
    )
