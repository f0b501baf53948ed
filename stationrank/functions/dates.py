"""Date parsing and the trailing-window arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationrank.settings import WINDOW_MONTHS


def parse_compact_date(c: Column, lenient: bool = True) -> Column:
    """Parse ``yyyyMMdd`` text into a date.

    Only eight digits forming a real calendar date parse.  With ``lenient`` the
    rest becomes NULL, which the loads use to quarantine a line; otherwise an
    invalid value raises, as ANSI ``to_date`` does.
    """
    well_formed = c.rlike(r"^[0-9]{8}$")
    if lenient:
        return F.when(well_formed, F.try_to_date(c, "yyyyMMdd"))
    return F.when(well_formed, F.to_date(c, "yyyyMMdd")).otherwise(
        F.to_date(c, "yyyyMMdd")
    )


def parse_iso_date(c: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with two-digit month and day; NULL when invalid."""
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def window_start(as_of: Column, months: int = WINDOW_MONTHS) -> Column:
    """First day of the trailing window ending at ``as_of``, both ends included.

    One calendar year back, where 29 February maps to 28 February.
    """
    return F.add_months(as_of, -months)
