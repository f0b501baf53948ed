"""The federal state of each place, found along the links to parent places.

Each round lets a place take over the link of the place it points to, which
doubles the distance covered, so a chain of ``n`` links takes about ``log2(n)``
joins.  Only places without an answer take part in the next round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.operators.sizing import materialize

STATE_KIND = "Bundesland"


def first_listing(places: DataFrame) -> DataFrame:
    """``loc_id, name, typ, of`` of each place's first line by file and position."""
    first = F.min_by(F.struct("name", "typ", "of"), F.struct("file_name", "line_no")).alias("_p")
    return places.where(F.col("loc_id").isNotNull()).groupBy("loc_id").agg(first).select("loc_id", "_p.*")


def place_states(places: DataFrame, kind: str = STATE_KIND) -> DataFrame:
    """``loc_id, state_id, state_name, steps`` for every place.

    A place of ``kind`` is its own state, 0 steps away.  A place whose chain ends
    before it meets one, or runs in a circle, has NULL in all three.
    """
    listed = materialize(first_listing(places))
    is_state = F.col("typ").eqNullSafe(F.lit(kind))
    links = listed.select(
        "loc_id",
        F.when(is_state, F.col("loc_id")).otherwise(F.col("of")).alias("target"),
        F.when(is_state, 0).otherwise(1).alias("steps"),
        (is_state | F.col("of").isNull()).alias("done"),
    )
    links, waiting = materialize(links), None
    while True:
        left = links.where(~F.col("done")).count()
        # Every chain that ends has a place that this round must settle, so if none was, only circles are left.
        if left in (0, waiting):
            break
        waiting = left
        ahead = links.select(
            F.col("loc_id").alias("target"), F.col("target").alias("_target"), F.col("steps").alias("_steps"), F.col("done").alias("_done")
        )
        moved = links.where(~F.col("done")).join(ahead, "target", "left").select(
            "loc_id",
            F.col("_target").alias("target"),
            (F.col("steps") + F.col("_steps")).alias("steps"),
            F.coalesce("_done", F.lit(True)).alias("done"),
        )
        links = materialize(links.where("done").unionByName(moved))
    states = listed.where(is_state).select(F.col("loc_id").alias("state_id"), F.col("name").alias("state_name"))
    found = links.select("loc_id", F.when(F.col("done"), F.col("target")).alias("state_id"), "steps")
    return found.join(states, "state_id", "left").select(
        "loc_id", "state_id", "state_name", F.when(F.col("state_id").isNotNull(), F.col("steps")).alias("steps")
    )
