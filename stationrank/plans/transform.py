"""Caller-supplied Spark SQL over named tables.

Statements run in order against temporary views of the given tables.  They may
create temporary views (derived or intermediate tables), create stored tables,
and drop views or tables.  Parameters bind by name (``:as_of``), never by
pasting text into SQL.  The last statement that returns rows gives the result,
which is stored before later statements run, so they may drop what it was read from.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stationrank.operators.sizing import materialize


_PARTS = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|;|[^'"`;/-]+|.""", re.DOTALL)


def split_statements(sql: str) -> list[str]:
    """Split a script on semicolons that end a statement, not those in quotes or comments; comments are left out."""
    statements = [""]
    for part in _PARTS.findall(sql):
        if part == ";":
            statements.append("")
        else:
            statements[-1] += " " if part.startswith(("--", "/*")) else part
    return [s.strip() for s in statements if s.strip()]


def run_sql(
    spark: SparkSession,
    script: str | Sequence[str],
    tables: Mapping[str, DataFrame] | None = None,
    args: Mapping[str, object] | None = None,
    double_quoted_identifiers: bool = False,
) -> DataFrame | None:
    """Run the statements and return the last result with columns, or None.

    With ``double_quoted_identifiers`` a name in double quotes (``"ID"``) is a
    column, as in standard SQL, instead of a string literal.
    """
    if not isinstance(script, str):
        statements = list(script)
    else:
        statements = split_statements(script)
    if not statements:
        raise ValueError("no SQL statement given")
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    key = "spark.sql.ansi.doubleQuotedIdentifiers"
    previous = spark.conf.get(key, None)
    if double_quoted_identifiers:
        spark.conf.set(key, "true")
    result, stored = None, False
    try:
        for stmt in statements:
            if result is not None and not stored:
                result, stored = materialize(result), True
            df = spark.sql(stmt, args=dict(args or {})) if args and ":" in stmt else spark.sql(stmt)
            if df.columns:
                result, stored = df, False
    finally:
        if double_quoted_identifiers:
            if previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)
    return result
