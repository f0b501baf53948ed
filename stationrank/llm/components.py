"""Connected components of a graph too large for one machine, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of the links (``a``, ``b``).

    Each round hangs every node's larger neighbours, and then its smaller ones, on
    the smallest neighbour.  The number of links never grows, and after about as
    many rounds as the logarithm of the longest path only stars are left.
    """
    edges = stored(_edges(links.select("a", "b")), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("small").alias("large"), F.col("large").alias("small"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        hung = _edges(larger)
        root = hung.groupBy("large").agg(F.min("small").alias("root"))
        smaller = hung.join(root, "large")
        edges = stored(
            _edges(smaller.select(F.col("small").alias("a"), F.col("root").alias("b")).unionByName(root.select(F.col("large").alias("a"), F.col("root").alias("b")))),
            "links",
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("large", "small").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("large").alias("node"), F.col("small").alias("component")).unionByName(
        edges.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    )


def _edges(pairs: DataFrame) -> DataFrame:
    """Distinct links between different nodes, as ``large`` and ``small``."""
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("large"), F.least("a", "b").alias("small")).distinct()
