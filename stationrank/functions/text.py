"""Text-to-value helpers for landed lines.

Spark runs with ANSI casts, where ``CAST('' AS DOUBLE)`` raises and ``try_cast``
keeps ``NaN`` as a value.  These helpers validate the text with a pattern first,
so only well-formed numbers are cast and everything else becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in plain or exponent notation, optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number, optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def blank_to_null(c: Column) -> Column:
    """NULL for an empty string, the value otherwise (no trimming)."""
    return F.when(c != F.lit(""), c)


def na_to_null(c: Column, tokens: tuple[str, ...] = ("", "NA")) -> Column:
    """NULL for an empty field or a missing-value token such as ``NA``."""
    return F.when(~c.isin(*tokens), c)


def split_field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line; NULL when the line is shorter."""
    return F.get(parts, index)


def to_double(c: Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.cast("double"))


def to_long(c: Column) -> Column:
    """The text as a bigint when it is a whole number that fits, else NULL."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))
