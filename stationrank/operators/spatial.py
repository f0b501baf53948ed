"""Range joins between points and centres on a grid of equi-join cells.

A plain ``BETWEEN`` join plans as a nested loop.  Here each point gets the one
grid cell it falls in and each centre is expanded to the few cells its reach
overlaps; the join is then an equi-join on the cell (hash or sort-merge,
chosen by Spark) followed by the exact test.  Every qualifying pair meets in
exactly one cell, so no deduplication is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationrank.functions.geo import haversine_km, in_box
from stationrank.settings import BOX_HALF_LAT, BOX_HALF_LON, EARTH_RADIUS_KM

_CY, _CX = "_cell_y", "_cell_x"


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size))


def _cells(lo: Column, hi: Column, size: float) -> Column:
    return F.explode(F.sequence(_cell(lo, size), _cell(hi, size)))


def _lon_cells(centre: Column, reach: Column, size: float) -> Column:
    """Cells between 180 degrees west and east that ``reach`` touches on either side of ``centre``."""

    def turned(turn: Column) -> Column:
        lo = F.greatest(centre - reach + turn, F.lit(-180.0))
        hi = F.least(centre + reach + turn, F.lit(180.0))
        return F.when(lo <= hi, F.sequence(_cell(lo, size), _cell(hi, size))).otherwise(F.array().cast("array<bigint>"))

    turns = F.array(F.lit(-360.0), F.lit(0.0), F.lit(360.0))
    return F.explode(F.array_distinct(F.flatten(F.transform(turns, turned))))


def _on_globe(lon: Column) -> Column:
    """The same longitude between -180 and 180 degrees."""
    return F.when(F.abs(lon) <= 180, lon).otherwise(F.pmod(lon + 180, F.lit(360.0)) - 180)


def box_join(
    points: DataFrame,
    centres: DataFrame,
    half_lat: float = BOX_HALF_LAT,
    half_lon: float = BOX_HALF_LON,
    point_cols: tuple[str, str] = ("latitude", "longitude"),
    centre_cols: tuple[str, str] = ("lat", "lon"),
) -> DataFrame:
    """Every (point, centre) pair with the point inside the centre's box, edges included.

    Box edges are ``c - d`` and ``c + d`` in doubles; NULL coordinates never
    pair; longitudes do not wrap at 180 degrees.  Cells are as large as the box,
    so a centre spans at most 2 x 2 cells.  Repeated rows on either side give
    repeated pairs.
    """
    py, px = (F.col(c) for c in point_cols)
    cy, cx = (F.col(c) for c in centre_cols)
    size_y, size_x = 2 * half_lat, 2 * half_lon
    p = points.where(py.isNotNull() & px.isNotNull()).select(
        "*", _cell(py, size_y).alias(_CY), _cell(px, size_x).alias(_CX)
    )
    c = (
        centres.where(cy.isNotNull() & cx.isNotNull())
        .select("*", _cells(cy - F.lit(half_lat), cy + F.lit(half_lat), size_y).alias(_CY))
        .select("*", _cells(cx - F.lit(half_lon), cx + F.lit(half_lon), size_x).alias(_CX))
    )
    return (
        p.join(c, [_CY, _CX])
        .where(in_box(py, px, cy, cx, half_lat, half_lon))
        .drop(_CY, _CX)
    )


def first_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The first row per key in the given order (ascending columns put NULLs first)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def own_cell(points: DataFrame, size: float, cols: tuple[str, str] = ("latitude", "longitude")) -> DataFrame:
    """The placed rows with the grid cell of ``size`` degrees they lie in, as ``_cell_y`` and ``_cell_x``."""
    y, x = (F.col(c) for c in cols)
    return points.where(y.isNotNull() & x.isNotNull()).select("*", _cell(y, size).alias(_CY), _cell(_on_globe(x), size).alias(_CX))


def cells_within(
    centres: DataFrame,
    radius_km: float,
    size: float,
    cols: tuple[str, str] = ("latitude", "longitude"),
    earth_radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """The placed rows once for each grid cell of ``size`` degrees that may hold a point within ``radius_km``.

    Latitude reach is the arc ``radius / R`` and longitude reach widens by the
    cosine of the centre's latitude (bounded from the haversine inequality),
    each padded slightly.  Cells beyond longitude 180 are those on its other side.
    """
    cy, cx = (F.col(c) for c in cols)
    arc = radius_km / earth_radius_km
    reach_lat = reach_degrees(radius_km, earth_radius_km)
    # sin(dlon / 2) <= sin(arc / 2) / sqrt(cos(phi1) * cos(|phi1| + arc))
    far_cos = F.cos(F.least(F.radians(F.abs(cy)) + F.lit(arc), F.lit(math.pi / 2)))
    near_cos = F.cos(F.radians(cy))
    ratio = F.lit(math.sin(arc / 2)) / F.sqrt(F.greatest(near_cos * far_cos, F.lit(1e-300)))
    reach_lon = F.when(
        ratio >= F.lit(1.0), F.lit(180.0)
    ).otherwise(F.degrees(F.lit(2.0) * F.asin(ratio)) * F.lit(1.001) + F.lit(1e-9))
    return (
        centres.where(cy.isNotNull() & cx.isNotNull())
        .select("*", _cells(cy - F.lit(reach_lat), cy + F.lit(reach_lat), size).alias(_CY))
        .select("*", _lon_cells(_on_globe(cx), reach_lon, size).alias(_CX))
    )


def reach_degrees(radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM) -> float:
    """Degrees of latitude that cover ``radius_km``, padded slightly."""
    return math.degrees(radius_km / earth_radius_km) * 1.001 + 1e-9


def radius_pairs(
    points: DataFrame,
    centres: DataFrame,
    radius_km: float,
    point_cols: tuple[str, str] = ("latitude", "longitude"),
    centre_cols: tuple[str, str] = ("lat", "lon"),
    earth_radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Every (point, centre) pair within ``radius_km`` great-circle distance, with ``distance_km``.

    The grid is a superset filter; the exact haversine test decides.  Pairs on
    both sides of longitude 180 are found too.
    """
    size = max(reach_degrees(radius_km, earth_radius_km), 1e-6)
    dist = haversine_km(*(F.col(c) for c in (*point_cols, *centre_cols)), earth_radius_km)
    return (
        own_cell(points, size, point_cols)
        .join(cells_within(centres, radius_km, size, centre_cols, earth_radius_km), [_CY, _CX])
        .withColumn("distance_km", dist)
        .where(F.col("distance_km") <= F.lit(radius_km))
        .drop(_CY, _CX)
    )
