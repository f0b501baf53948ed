"""Fixed-width lines cut at explicit character positions.

Positions are never guessed from the data: a value wider than its field, or a
column blank in the first lines, would shift or lose fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.functions.text import blank_to_null, to_double


def cut_field(start: int, end: int):
    """Characters ``start``..``end`` (1-based, inclusive), trimmed; NULL if blank or absent."""
    return blank_to_null(F.trim(F.substring(F.col("line"), start, end - start + 1)))


def parse_fixed_width(
    lines: DataFrame,
    positions: Sequence[tuple[str, int, int]],
    types: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """Parse non-blank lines into the named fields; numbers that do not parse are NULL."""
    types = dict(types or {})
    cols = []
    for name, start, end in positions:
        raw = cut_field(start, end)
        if types.get(name) == "double":
            raw = to_double(raw)
        cols.append(raw.alias(name))
    return lines.where(F.trim(F.col("line")) != F.lit("")).select(*keep, *cols)
