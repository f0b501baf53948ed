"""Delimited lines: split, drop over-long lines, pad short ones.

Neither Spark CSV mode fits the landed files: ``PERMISSIVE`` keeps lines with
too many fields and ``DROPMALFORMED`` also drops short lines (and stops
dropping once columns are pruned).  So the line is split with ``split`` and
fields are taken by position with ``get``, which yields NULL past the end.
Quotes are ordinary characters unless a quote character is given.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationrank.functions.text import na_to_null, to_double, to_long

FIELDS_COLUMN = "_fields"
COUNT_COLUMN = "_n_fields"


def line_fields(line: Column, sep: str, quote: str | None = None) -> Column:
    """The fields of a line; one in ``quote`` characters may hold the separator, and a doubled quote is one."""
    if not quote:
        return F.split(line, re.escape(sep), -1)
    s, q = re.escape(sep), re.escape(quote)
    pattern = f"{s}({q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}(?={s}|$)|[^{s}]*+)"
    found = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(pattern), F.lit(1))
    quoted = lambda x: (F.length(x) > 1) & x.startswith(quote) & x.endswith(quote)
    inner = lambda x: F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit(quote * 2), F.lit(quote))
    return F.transform(found, lambda x: F.when(quoted(x), inner(x)).otherwise(x))


def split_lines(lines: DataFrame, sep: str, keep: Sequence[str] = ()) -> DataFrame:
    """Add the split fields and their count to a line table."""
    parts = F.split(F.col("line"), re.escape(sep), -1)
    return lines.select(*keep, "line", parts.alias(FIELDS_COLUMN)).withColumn(
        COUNT_COLUMN, F.size(F.col(FIELDS_COLUMN))
    )


def split_once(
    lines: DataFrame, sep: str, names: Sequence[str], keep: Sequence[str] = (), quote: str | None = None
) -> DataFrame:
    """The raw text fields of each line as columns, split exactly once per line.

    Filters on parsed values would otherwise be pushed below the parsing
    projection and re-split the line for every predicate.  A generator is a
    boundary that predicates on its output cannot cross, so the fields are
    emitted by ``inline`` over a one-element array of the split result.
    """
    split = lines.select(*keep, "line", line_fields(F.col("line"), sep, quote).alias(FIELDS_COLUMN))
    row = F.struct(
        F.size(F.col(FIELDS_COLUMN)).alias(COUNT_COLUMN),
        *[F.get(F.col(FIELDS_COLUMN), i).alias(n) for i, n in enumerate(names)],
    )
    return split.select(*keep, "line", F.inline(F.array(row)))


def typed_text(text: Column, spark_type: str, null_tokens: tuple[str, ...] = ("",)) -> Column:
    """A text field converted to ``spark_type``; bad numbers become NULL."""
    raw = na_to_null(text, null_tokens)
    if spark_type in ("double", "float"):
        return to_double(raw).cast(spark_type)
    if spark_type in ("bigint", "long"):
        return to_long(raw)
    if spark_type in ("int", "integer"):
        return F.when(to_long(raw).between(-(2**31), 2**31 - 1), to_long(raw).cast("int"))
    return raw


def parse_delimited(
    lines: DataFrame,
    sep: str,
    columns: Sequence[str],
    types: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("file_name", "line_no"),
    null_tokens: tuple[str, ...] = ("",),
    quote: str | None = None,
) -> DataFrame:
    """Parse a line table into typed columns.

    Lines with more fields than ``columns`` are dropped; shorter ones are padded
    with NULL.  ``types`` maps a column to ``double``, ``bigint`` or ``int``;
    the rest stay strings exactly as written, with ``null_tokens`` as NULL.
    """
    types = dict(types or {})
    raw = split_once(lines, sep, [f"_f{i}" for i in range(len(columns))], keep, quote)
    return raw.where(F.col(COUNT_COLUMN) <= len(columns)).select(
        *keep,
        *[
            typed_text(F.col(f"_f{i}"), types.get(c, "string"), null_tokens).alias(c)
            for i, c in enumerate(columns)
        ],
    )


def header_names(lines: DataFrame, sep: str, header_line_no: int = 0, quote: str | None = None) -> list[str]:
    """Column names from the header line (a leading ``#`` is dropped).

    Reads one row to the driver; the header of the first file sets the names.
    """
    row = (
        lines.where(F.col("line_no") == header_line_no)
        .orderBy("file_name")
        .select(line_fields(F.col("line"), sep, quote).alias("names"))
        .first()
    )
    if row is None:
        raise ValueError("no header line found")
    return [n.lstrip("#") for n in row["names"]]
