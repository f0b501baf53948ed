"""Exact medians that are kept up to date without reading old readings again.

A table of value counts holds, for each group (such as a day) and value, how many
readings had it.  Each batch of newly landed readings adds counts of its own, in
partitions of its own, so a batch that is stored again replaces itself.  The
groups of a batch are those whose median can have changed; they are computed
anew from their counts, and all others keep their row.

Temperatures are whole tenths of a degree, so a day has a few hundred counts
however many readings it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationrank.operators.sizing import materialize
from stationrank.sinks.tables import TableStore


def _month(day: str = "obs_date") -> Column:
    return F.date_format(day, "yyyy-MM")


def count_values(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``reading`` and ``n``, the number of rows that have this reading; null is a reading, too."""
    return readings.groupBy(*keys, "reading").agg(F.count(F.lit(1)).alias("n"))


def medians_of_counts(counts: DataFrame, keys: Sequence[str], median: str = "median") -> DataFrame:
    """Interpolated ``median`` of each group's non-null readings, null where there are none."""
    return counts.groupBy(*keys).agg(F.expr("percentile(reading, 0.5, n)").cast("double").alias(median))


def add_readings(
    store: TableStore,
    table: str,
    readings: DataFrame,
    batch: str,
    keys: Sequence[str] = ("obs_date",),
    median: str = "median",
) -> DataFrame:
    """Store the counts of a batch and bring the medians of its groups up to date; returns all medians.

    ``readings`` has ``keys``, of which ``obs_date`` is one, and ``reading``.
    ``<table>_counts`` keeps the counts and ``<table>`` the medians, both by month.
    ``batch`` is a name with a letter in it.  A landed line belongs to one batch,
    and a batch that is stored again must have the same months.  Readings without
    a day are left out.
    """
    counts = count_values(readings.where("obs_date is not null"), keys)
    counts = materialize(counts.select("*", _month().alias("month"), F.lit(batch).alias("batch")))
    store.replace_partitions(counts, f"{table}_counts", ["month", "batch"])
    refresh_medians(store, table, counts.select(*keys).distinct(), keys, median)
    return store.read(table).select(*keys, median)


def refresh_medians(store: TableStore, table: str, groups: DataFrame, keys: Sequence[str], median: str = "median") -> None:
    """Compute the medians of ``groups`` from the stored counts and replace them; other groups keep their row."""
    groups = groups.select(*[F.col(c).alias(f"_{c}") for c in keys])
    months = [row[0] for row in groups.select(_month("_obs_date")).distinct().collect()]
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    counts = store.read(f"{table}_counts").where(F.col("month").isin(months)).join(groups, same, "left_semi")
    fresh = medians_of_counts(counts, keys, median).withColumn("month", _month())
    if store.exists(table):
        kept = store.read(table).where(F.col("month").isin(months)).join(groups, same, "left_anti")
        fresh = fresh.unionByName(kept)
    store.replace_partitions(materialize(fresh), table, ["month"], cluster=True)
