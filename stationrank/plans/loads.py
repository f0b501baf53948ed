"""Generic loads: filter by equality, keep listed columns, and write a table.

One path serves every load: read, apply every ``(column, value)`` filter
(NULL never equals), then project, so a filter may use a column the load does
not keep.  The write mode is the only difference between the loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationrank.sinks.tables import TableStore
from stationrank.sources.schemas import declared_schema

Filters = Sequence[tuple[str, object]]


def filter_equals(df: DataFrame, filters: Filters = ()) -> DataFrame:
    """Rows where every column equals its value exactly; NULL never matches."""
    for column, value in filters:
        if column not in df.columns:
            raise ValueError(f"filter column {column!r} is not in {df.columns}")
        df = df.where(F.col(column) == F.lit(value))
    return df


def select_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The listed columns in that order, or every column when none are listed."""
    if not columns:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in {df.columns}")
    return df.select(*columns)


def load_rows(source: DataFrame, filters: Filters = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Filter, then project."""
    return select_columns(filter_equals(source, filters), columns)


def load_replace(
    store: TableStore, source: DataFrame, table: str, filters: Filters = (), columns=None
) -> DataFrame:
    """Load and replace the whole table, whatever it held."""
    return store.replace(load_rows(source, filters, columns), table)


def load_append(
    store: TableStore, source: DataFrame, table: str, filters: Filters = (), columns=None
) -> DataFrame:
    """Load and append, creating the table when it is missing."""
    return store.append(load_rows(source, filters, columns), table)


def load_matching(
    store: TableStore,
    source: DataFrame,
    table: str,
    match_with: DataFrame,
    key: str,
    filters: Filters = (),
    columns=None,
) -> DataFrame:
    """Append only rows whose ``key`` occurs in ``match_with``; a repeated key never multiplies rows."""
    keys = match_with.select(F.col(key).alias("_match_key")).where(F.col("_match_key").isNotNull())
    rows = filter_equals(source, filters)
    rows = rows.join(keys, rows[key] == keys["_match_key"], "left_semi")
    return store.append(select_columns(rows, columns), table)


def load_typed(
    store: TableStore,
    source: DataFrame,
    table: str,
    names_types: list[tuple[str, str]],
    filters: Filters = (),
    columns=None,
) -> DataFrame:
    """Create the table from declared SQL types (kept columns, declared order) and append cast rows.

    The table exists with its declared types even when no row arrives.
    """
    schema = declared_schema(names_types)
    keep = [f for f in schema.fields if not columns or f.name in columns]
    rows = filter_equals(source, filters).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in keep]
    )
    store.create(table, StructType(keep))
    rows.write.insertInto(store.qualified(table))
    return store.read(table)
