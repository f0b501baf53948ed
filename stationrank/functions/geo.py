"""Geometry on plain latitude and longitude columns in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationrank.settings import EARTH_RADIUS_KM


def in_box(
    lat: Column, lon: Column, c_lat: Column, c_lon: Column, half_lat: float, half_lon: float
) -> Column:
    """True when (lat, lon) lies in the box around (c_lat, c_lon), edges included.

    The edges are computed as ``c - d`` and ``c + d`` in doubles, exactly as the
    grid join computes its cell ranges, so both agree on every edge case.
    """
    return lat.between(c_lat - F.lit(half_lat), c_lat + F.lit(half_lat)) & lon.between(
        c_lon - F.lit(half_lon), c_lon + F.lit(half_lon)
    )


def haversine_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Great-circle distance in kilometres on a sphere (haversine formula)."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = F.radians(lat2 - lat1)
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
