"""Defaults of the analysis and helpers that read the session configuration.

The numeric defaults are the parameters of the heat ranking: a town kind, the
half-widths of the station box in degrees, the element that carries daily
maximum temperatures, the hot-day margin in tenths of a degree, the length of
the trailing window in months and the number of rank buckets.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Kind of place that counts as a town for the ranking.
TOWN_KIND = "Stadt"
# Half-widths of a town's box in degrees: latitude, then longitude.
BOX_HALF_LAT = 0.05
BOX_HALF_LON = 0.1
# Observation element holding the daily maximum temperature.
TMAX_ELEMENT = "TMAX"
# Hot-day margin over the national median, in tenths of a degree Celsius.
HOT_MARGIN = 30
# Length of the trailing window, in calendar months.
WINDOW_MONTHS = 12
# Number of rank buckets (deciles).
RANK_BUCKETS = 10
# The source's own marker for a missing value.
MISSING_MARKER = -9999.0
# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0
# Bounding box of the gazetteer's region: lat_min, lat_max, lon_min, lon_max.
REGION_BOX = (47.3, 55.0, 5.9, 15.0)
# Country prefix of station ids inside the region.
REGION_COUNTRY = "GM"


def checkpoint_root(spark: SparkSession) -> str | None:
    """Shared folder the cluster names for checkpoints, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and stream checkpoints.

    The cluster's ``spark.checkpoint.dir`` when set, else the session's
    warehouse folder (``spark.sql.warehouse.dir``), where Spark keeps tables.
    """
    root = checkpoint_root(spark)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
