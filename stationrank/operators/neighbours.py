"""Medians over the stations around each station, day by day.

Pairs of neighbours grow with the square of the stations in a region, so they
never become rows.  Each station's values of a quarter go, as one row, to the
grid cells within reach; the stations of a cell then find their neighbours' middle
values in arrays.  What is shuffled grows with the values alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.operators.spatial import cells_within, own_cell, reach_degrees
from stationrank.settings import EARTH_RADIUS_KM

# Pairs of stations whose distances are in memory at a time.
PAIRS_AT_ONCE = 1 << 21
CELL = ["_cell_y", "_cell_x"]
RESULT = "station_id string, obs_date date, station_value double, neighbour_median double, n_neighbours long"


def _unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Points on a sphere of radius 1, one row per axis."""
    lat, lon = np.radians(latitude), np.radians(longitude)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _middle(near: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and median of the ascending ``values`` that each row of ``near`` marks; rows without any have 0."""
    counts = np.count_nonzero(near, axis=1)
    marked = np.append(values[np.nonzero(near)[1]], 0.0)
    start = np.cumsum(counts) - counts
    return counts, 0.5 * marked[start + np.maximum(counts - 1, 0) // 2] + 0.5 * marked[start + counts // 2 * (counts > 0)]


def neighbour_medians(values: DataFrame, positions: DataFrame, radius_km: float) -> DataFrame:
    """``station_id, obs_date, station_value`` with the median and number of other stations' values within ``radius_km``.

    ``values`` has one ``station_value`` per station and day, ``positions`` one
    ``latitude`` and ``longitude`` per station.  Days without a neighbour's value are left out.
    """
    size = max(2 * reach_degrees(radius_km), 1e-6)
    furthest = 4 * np.sin(min(radius_km / EARTH_RADIUS_KM, np.pi) / 2) ** 2  # squared, straight through the sphere

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        own = np.flatnonzero(rows["own"].to_numpy())
        if len(rows) < 2:
            return
        at = _unit_vectors(rows["latitude"].to_numpy(), rows["longitude"].to_numpy())
        station = np.repeat(np.arange(len(rows)), rows["days"].combine_chunks().value_lengths().to_numpy())
        day = rows["days"].combine_chunks().flatten().cast(pa.int32()).to_numpy()
        value = rows["readings"].combine_chunks().flatten().to_numpy()
        order = np.lexsort((value, day))
        station, day, value = station[order], day[order], value[order]
        bounds = np.flatnonzero(np.diff(day, prepend=day[0] - 1, append=day[-1] + 1))
        step = max(1, PAIRS_AT_ONCE // len(rows))
        for some in (own[k : k + step] for k in range(0, len(own), step)):
            apart = sum((axis[some, None] - axis) ** 2 for axis in at)
            near = apart <= furthest
            near[np.arange(len(some)), some] = False
            place = np.full(len(rows), -1)
            place[some[near.any(1)]] = np.flatnonzero(near.any(1))
            found = []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                asked = lo + np.flatnonzero(place[station[lo:hi]] >= 0)
                if len(asked) and hi - lo > 1:
                    counts, medians = _middle(near[place[station[asked]]][:, station[lo:hi]], value[lo:hi])
                    found.append((asked[counts > 0], medians[counts > 0], counts[counts > 0]))
            if found:
                asked, medians, counts = (np.concatenate(x) for x in zip(*found))
                ids = rows["station_id"].combine_chunks().take(pa.array(station[asked]))
                days = pa.array(day[asked], pa.int32()).cast(pa.date32())
                yield pa.record_batch([ids, days, pa.array(value[asked]), pa.array(medians), pa.array(counts, pa.int64())], names=["station_id", "obs_date", "station_value", "neighbour_median", "n_neighbours"])

    home = own_cell(positions, size).select("station_id", *CELL)
    reached = cells_within(positions, radius_km, size).join(home.select(*CELL).distinct(), CELL, "left_semi")
    reached = reached.join(home.withColumn("own", F.lit(True)), ["station_id", *CELL], "left").withColumn("own", F.coalesce("own", F.lit(False)))
    series = values.groupBy("station_id", F.trunc("obs_date", "quarter").alias("quarter")).agg(F.collect_list(F.struct("obs_date", "station_value")).alias("_v"))
    series = series.select("station_id", "quarter", F.col("_v.obs_date").alias("days"), F.col("_v.station_value").alias("readings"))
    return series.join(reached, "station_id").groupBy(*CELL, "quarter").applyInArrow(compare, RESULT)
