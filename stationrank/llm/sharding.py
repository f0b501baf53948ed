"""Spreads documents over shards of nearly equal size; equal texts stay together.

Groups of equal texts are handed out by longest processing time first: the
largest group left goes to the shard that holds the least, which a heap finds.
Only groups of at least a thousandth part of a shard's fair share are handed out
one by one, and there can be only so many of them.  The others are gathered in a
fixed number of bundles by a hash of their text, and a bundle counts as one group.
The plan's size therefore depends on the number of shards and not on the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.llm.ordering import numbered
from stationrank.llm.storage import stored

SHARDS = 24
# Bundles of small groups per shard, and the share of a shard from which a group is large.
PARTS_OF_SHARD = 1000


def least_loaded(sizes: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of each (size, key), the largest first; ties go by key and by shard number."""
    loads, placed = [(0, shard) for shard in range(shards)], {}
    for size, key in sorted(sizes, key=lambda x: (-x[0], str(x[1]))):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[key] = shard
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS, overhead: int = 8) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    A document's size is its text's UTF-8 bytes plus ``overhead``; a null text
    has none and counts as equal to the empty one.  Slots are gapless from 0 in each shard.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "sizes",
    )
    bundle = F.pmod(F.xxhash64("digest"), F.lit(shards * PARTS_OF_SHARD))
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    groups = stored(groups.withColumn("bundle", bundle), "groups")
    limit = (groups.agg(F.sum("size")).first()[0] or 0) / (shards * PARTS_OF_SHARD)
    large = groups.where(F.col("size") > limit).select("size", "digest").collect()
    small = groups.where(F.col("size") <= limit).groupBy("bundle").agg(F.sum("size").alias("size")).collect()
    placed = least_loaded([(r["size"], bytes(r["digest"])) for r in large] + [(r["size"], r["bundle"]) for r in small], shards)
    alone = spark.createDataFrame([(bytearray(k), s) for k, s in placed.items() if isinstance(k, bytes)], "digest binary, _own int")
    bundled = spark.createDataFrame([(k, s) for k, s in placed.items() if isinstance(k, int)], "_bundle long, _shared int")
    sharded = (
        rows.join(F.broadcast(alone), "digest", "left")
        .join(F.broadcast(bundled), bundle == F.col("_bundle"), "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"))
    )
    return numbered(stored(sharded, "shards"), "shard", ["doc_id", "text_crc32"], "slot")
