"""Filters rows by their text where they are, without joining verdicts back to the texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts that are Python strings at a time.
AT_ONCE = 100


def keep_rows(docs: DataFrame, keep: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The rows of ``docs`` for which ``keep`` of their ``text`` is true, with all columns as they are.

    Only the texts go to Python, and only verdicts come back.
    """

    @F.arrow_udf("boolean")
    def kept(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: list[bool] = []
            for start in range(0, len(texts), AT_ONCE):
                found += keep(texts.slice(start, AT_ONCE).to_pylist())
            yield pa.array(found, pa.bool_())

    return docs.where(kept(F.col("text").cast("string")))
