"""Rows that models learn from: a share of all documents, bounded per class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One of so many hash parts of the documents is held out from learning.
PARTS = 4
HELD_OUT_PART = 2


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for documents that no model may learn from, by a checksum of their id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(PARTS)) == HELD_OUT_PART, F.lit(False))


def bounded_sample(texts: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` documents of each ``label``, those with the smallest hash of their ``doc_id``.

    A label's number of rows tells below which hash its sample lies, with room to
    spare.  Only ids from there are ranked, so a frequent label does not weigh on one task.
    """
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    sizes = texts.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    near = texts.select("doc_id", label).join(F.broadcast(sizes), label).where(place * F.col("_size") <= 2 * most + 100)
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = near.select("doc_id", label).distinct().withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most)
    return texts.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
