"""Takes a station that its provider has withdrawn out of all stored tables.

Readings go first and the station list last.  The station counts as withdrawn
once the list no longer has it, so after a stop the same call finishes the work.  A
year of readings whose rewriting was cut off has to be loaded again before that.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.operators.sizing import materialize
from stationrank.plans import pipeline
from stationrank.sinks.tables import TableStore


def _without(rows: DataFrame, station_id: str) -> DataFrame:
    return rows.where(~F.col("station_id").eqNullSafe(F.lit(station_id)))


def withdraw_station(store: TableStore, station_id: str, years: Iterable[int] = pipeline.DEFAULT_YEARS) -> None:
    """Leave every table as if the station had never been listed; an unknown one changes nothing.

    Only the years with readings of the station are rewritten.  Medians and every
    stored ranking are then computed anew.
    """
    years = sorted({int(y) for y in years})
    here = F.col("station_id") == F.lit(station_id)
    if store.read("stations").where(here).isEmpty():
        return
    touched = [r.year for r in store.read("readings").where(here).select("year").distinct().collect()]
    for year in sorted(touched):
        pipeline.replace_readings(store, year, lambda rows: _without(rows, station_id))
    store.replace(materialize(_without(store.read("city_stations"), station_id)), "city_stations")
    pipeline.store_baseline(store, years)
    for day in sorted(r.as_of for r in store.read("city_rank").select("as_of").distinct().collect()):
        pipeline.store_city_rank(store, day, years)
    store.replace(materialize(_without(store.read("stations"), station_id)), "stations")
