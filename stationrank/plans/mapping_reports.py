"""Reports on the station-to-town mapping: pairs, ambiguity, gaps, distances, radius mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.functions.geo import haversine_km
from stationrank.operators.spatial import first_per_key, radius_pairs
from stationrank.settings import REGION_BOX

RADIUS_KM = 5.0


def ambiguous_stations(pairs: DataFrame, city_stations: DataFrame) -> DataFrame:
    """Stations inside the boxes of two or more distinct towns, with the town chosen for them."""
    counts = pairs.groupBy("station_id").agg(
        F.count_distinct(F.struct("name", "lat", "lon")).alias("n_towns"),
        F.count_distinct("name").alias("n_names"),
    )
    chosen = city_stations.select("station_id", F.col("name").alias("chosen_name"))
    return counts.where(F.col("n_towns") >= 2).join(chosen, "station_id", "left")


def in_region(lat_col: str = "latitude", lon_col: str = "longitude", box=REGION_BOX):
    lat_min, lat_max, lon_min, lon_max = box
    return F.col(lat_col).between(lat_min, lat_max) & F.col(lon_col).between(lon_min, lon_max)


def unmatched_region_stations(stations: DataFrame, pairs: DataFrame) -> DataFrame:
    """Station ids with a listing inside the region whose id appears in no pair."""
    return (
        stations.where(in_region())
        .select("station_id")
        .join(pairs.select("station_id"), "station_id", "left_anti")
        .distinct()
    )


def towns_without_stations(cities: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct towns with coordinates whose box holds no station."""
    towns = cities.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "name", "lat", "lon"
    ).distinct()
    matched = pairs.select(
        F.col("name").alias("_name"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon")
    ).distinct()
    cond = (
        towns["name"].eqNullSafe(matched["_name"])
        & (towns["lat"] == matched["_lat"])
        & (towns["lon"] == matched["_lon"])
    )
    return towns.join(matched, cond, "left_anti")


def radius_city_stations(
    stations: DataFrame, cities: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Each station's nearest town within ``radius_km`` (ties by name, lat, lon)."""
    pairs = radius_pairs(stations, cities, radius_km)
    order = [F.col(c).asc_nulls_first() for c in ("distance_km", "name", "lat", "lon")]
    return first_per_key(pairs, ["station_id"], order).select(
        "station_id", "name", "lat", "lon", "distance_km"
    )


def box_vs_radius_diff(box_mapping: DataFrame, radius_mapping: DataFrame) -> DataFrame:
    """Stations whose town differs between the box and the radius mappings, or that only one maps."""
    box = box_mapping.select("station_id", F.col("name").alias("box_name"), F.lit(True).alias("_in_box"))
    rad = radius_mapping.select(
        "station_id", F.col("name").alias("radius_name"), F.lit(True).alias("_in_radius")
    )
    both = box.join(rad, "station_id", "full_outer")
    differs = (
        F.col("_in_box").isNull()
        | F.col("_in_radius").isNull()
        | ~F.col("box_name").eqNullSafe(F.col("radius_name"))
    )
    return both.where(differs).select("station_id", "box_name", "radius_name")


def shared_town_names(cities: DataFrame) -> DataFrame:
    """Names carried by two or more distinct towns (a NULL coordinate counts as a value)."""
    return (
        cities.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count_distinct(F.struct("lat", "lon")).alias("n_towns"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_towns") >= 2)
    )


def nearest_station_distance(city_stations: DataFrame) -> DataFrame:
    """Great-circle distance from each mapped station to its town's centre."""
    return city_stations.select(
        "station_id",
        "name",
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")).alias(
            "distance_km"
        ),
    )
