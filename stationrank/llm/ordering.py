"""Places of rows in a global or grouped order, found without one task that sees all rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationrank.llm.storage import stored

# Rows of one group that a single task numbers.
ROWS_PER_BUCKET = 50_000


def in_ranges(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` stored with a column ``range_id``: ascending ranges of ``key``, each as small as one task's share."""
    return stored(df.repartitionByRange(key).withColumn("range_id", F.spark_partition_id()), name)


def with_following(df: DataFrame, key: str, following: str) -> DataFrame:
    """Adds the next larger row's ``key`` to rows from ``in_ranges``; the last row gets the first one's.

    Only the first key of each range crosses ranges, so the one unpartitioned
    window holds a row per range.
    """
    firsts = df.groupBy("range_id").agg(F.min(key).alias("_first"))
    order = Window.orderBy("range_id")
    around = F.first("_first").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("range_id", F.coalesce(F.lead("_first").over(order), around).alias("_next_range"))
    within = Window.partitionBy("range_id").orderBy(key)
    return (
        df.withColumn(following, F.lead(key).over(within))
        .join(F.broadcast(firsts), "range_id")
        .withColumn(following, F.coalesce(following, "_next_range"))
        .drop("_next_range", "range_id")
    )


def numbered(df: DataFrame, group: str, order: list[str], alias: str, rows: int | None = None) -> DataFrame:
    """Gapless numbers from 0 within each ``group``, whatever its size.

    ``df`` is read twice and so should be stored.  A group is numbered in
    buckets of about ``ROWS_PER_BUCKET`` rows, spread by a hash of ``order``,
    and each bucket starts where the ones before it end.
    """
    buckets = max(1, math.ceil((df.count() if rows is None else rows) / ROWS_PER_BUCKET))
    bucket: Column = F.pmod(F.xxhash64(*order), F.lit(buckets))
    df = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(group, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        df.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, [group, "_bucket"])
        .withColumn(alias, F.col("_start") + F.col("_place"))
        .drop("_start", "_place", "_bucket")
    )
