"""Readers of landed text files: delimited (with or without a header), fixed width, yearly gzip.

All of them go through the line table of ``read_landed_lines``, so bad-line
handling is the same as for stored line tables: lines with too many fields
are dropped, short ones padded with NULL, and blank or ``NA``-style tokens
become NULL.  Compression follows the file suffix; gzip files do not split.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationrank.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from stationrank.sources.delimited import header_names, parse_delimited
from stationrank.sources.fixed_width import parse_fixed_width
from stationrank.sources.lines import read_landed_lines
from stationrank.sources.observations import year_files


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, str]:
    """``bigint`` or ``double`` for string columns whose non-null values all parse as such.

    One aggregation over the data decides every column at once; only one row
    of flags reaches the driver.
    """
    columns = list(columns or df.columns)
    checks = []
    for c in columns:
        value = F.col(c)
        checks.append(F.min(F.when(value.isNotNull(), value.rlike(INTEGER_PATTERN))).alias(f"{c}__int"))
        checks.append(F.min(F.when(value.isNotNull(), value.rlike(DECIMAL_PATTERN))).alias(f"{c}__dec"))
    row = df.agg(*checks).first()
    types = {}
    for c in columns:
        if row[f"{c}__int"]:
            types[c] = "bigint"
        elif row[f"{c}__dec"]:
            types[c] = "double"
    return types


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ",",
    header: bool = True,
    names: Sequence[str] | None = None,
    types: Mapping[str, str] | None = None,
    infer: bool = False,
    null_tokens: tuple[str, ...] = ("",),
    name_from: str | None = None,
    quote: str | None = '"',
    encoding: str = "UTF-8",
) -> DataFrame:
    """Delimited text with ``file_name`` and ``line_no`` plus one column per field.

    With ``header`` the first line of each file names the columns (unless
    ``names`` is given) and is skipped.  ``types`` maps columns to ``bigint``,
    ``int`` or ``double``; with ``infer`` the remaining columns are inferred.
    A field between ``quote`` characters may hold the separator, but no line break.
    """
    lines = read_landed_lines(spark, paths, first_line_no=0 if header else 1, name_from=name_from)
    if encoding.upper() != "UTF-8":
        lines = lines.withColumn("line", F.decode(F.col("line").cast("binary"), encoding))
    if header:
        names = list(names or header_names(lines, sep, 0, quote))
        lines = lines.where(F.col("line_no") != 0)
    if not names:
        raise ValueError("column names are needed when the files have no header")
    types = dict(types or {})
    if infer:
        text = parse_delimited(lines, sep, names, {}, null_tokens=null_tokens, quote=quote)
        found = infer_types(text, [c for c in names if c not in types])
        types = {**found, **types}
    return parse_delimited(lines, sep, names, types, null_tokens=null_tokens, quote=quote)


def read_quoted(
    spark: SparkSession, paths: str | Sequence[str], schema: str, sep: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Delimited text with a header whose quoted fields may hold separators, quotes and line breaks.

    ``schema`` declares the columns, in file order.  An empty field is NULL.  A file is read by
    one task, since a line break inside quotes rules out splitting it.
    """
    return spark.read.csv(
        paths, schema=schema, sep=sep, encoding=encoding, header=True, multiLine=True, quote='"', escape='"',
        enforceSchema=True, mode="FAILFAST",
    )


def read_fixed_width(
    spark: SparkSession,
    paths: str | Sequence[str],
    positions: Sequence[tuple[str, int, int]],
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fixed-width records cut at explicit 1-based inclusive positions; blank lines skipped."""
    return parse_fixed_width(read_landed_lines(spark, paths), positions, types)


def yearly_observation_lines(
    spark: SparkSession, folder: str, years: Iterable[int]
) -> DataFrame:
    """The landed lines of ``<folder>/by_year/YYYY.csv.gz`` for ``years``; a year without a file has none."""
    names = ",".join(name.split("/")[-1] for name in year_files(years))
    return read_landed_lines(spark, f"{folder.rstrip('/')}/by_year", name_from="by_year/", only=f"{{{names}}}")
