"""Broadcast only what is proven small.

A side is broadcast when its exact row count, measured on a materialized
copy, is under a bound; otherwise it stays a shuffle join, where adaptive
execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark import StorageLevel
from pyspark.sql import functions as F

from stationrank.settings import storage_root

# Rows a broadcast side may hold (a station mapping row is about 100 bytes).
MAX_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """A checkpointed copy in the session's checkpoint folder (lineage cut, survives executor loss)."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{storage_root(df.sparkSession)}/_checkpoints")
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` persisted, with a broadcast hint when its row count is at most ``max_rows``.

    Persisting computes it once for every later use; a lost copy is rebuilt
    from its lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept
