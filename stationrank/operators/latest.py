"""Latest row per key, and merging a batch into a current-value table.

``max_by`` over a struct keeps, per key, the row with the greatest ordering
columns.  It aggregates partially on the map side, so a key holding a large
share of the rows is reduced in every task before the shuffle instead of
being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` columns (compared left to right)."""
    values = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")
    )
    return picked.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in values])
