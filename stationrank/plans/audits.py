"""Data-quality reports over landed observations: duplicates, lateness, coverage, flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.operators.medians import exact_median
from stationrank.settings import MISSING_MARKER, TMAX_ELEMENT
from stationrank.sources.observations import (
    BAD_DATE,
    TOO_MANY_FIELDS,
    classify_observation_lines,
)


def of_element(observations: DataFrame, element: str = TMAX_ELEMENT) -> DataFrame:
    return observations.where(F.col("element") == F.lit(element))


def duplicate_readings(observations: DataFrame, element: str = TMAX_ELEMENT) -> DataFrame:
    """Station-days with two or more rows of the element, which every median counts."""
    return (
        of_element(observations, element)
        .groupBy("station_id", "obs_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n_rows") >= 2)
    )


def late_arrival_stats(observations: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per landing day: lines, lines later than ``late_after_days``, largest and median lag."""
    lag = F.datediff(F.to_date("landed_at"), F.col("obs_date"))
    return (
        observations.select(F.to_date("landed_at").alias("landed_date"), lag.alias("lag_days"))
        .groupBy("landed_date")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("lag_days") > late_after_days, True)).alias("n_late"),
            F.max("lag_days").alias("max_lag"),
            exact_median("lag_days").alias("median_lag"),
        )
    )


def file_load_audit(observation_lines: DataFrame) -> DataFrame:
    """Per landed file: lines, loaded, quarantined by reason, lines recorded twice, date range.

    Lines are classified where they are read; only their position, reason and
    date travel through the shuffle that finds copies, never the line text.
    """
    classified = classify_observation_lines(observation_lines).select(
        "file_name", "line_no", "reason", "obs_date"
    )
    landed = classified.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("reason").alias("reason"),
        F.first("obs_date").alias("obs_date"),
    )
    reason = F.col("reason")
    loaded_date = F.when(reason.isNull(), F.col("obs_date"))
    return landed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(reason.isNull(), True)).alias("n_loaded"),
        F.count(F.when(reason == TOO_MANY_FIELDS, True)).alias("n_too_many"),
        F.count(F.when(reason == BAD_DATE, True)).alias("n_bad_date"),
        F.count(F.when(F.col("_copies") > 1, True)).alias("n_recorded_twice"),
        F.min(loaded_date).alias("min_date"),
        F.max(loaded_date).alias("max_date"),
    )


def element_daily_counts(observations: DataFrame) -> DataFrame:
    """Rows, rows without a value and distinct stations per day and element (as written)."""
    return observations.groupBy("obs_date", "element").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("value").isNull(), True)).alias("n_null"),
        F.count_distinct("station_id").alias("n_stations"),
    )


def station_year_coverage(observations: DataFrame, element: str = TMAX_ELEMENT) -> DataFrame:
    """Days with a value, rows, and the share of the year's days, per station and year."""
    days_in_year = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return (
        of_element(observations, element)
        .groupBy("station_id", "year")
        .agg(
            F.count_distinct(F.when(F.col("value").isNotNull(), F.col("obs_date"))).alias("days"),
            F.count(F.lit(1)).alias("rows"),
        )
        .withColumn("share", F.col("days") / days_in_year)
    )


def unknown_station_lines(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Observation station ids missing from the station list, with their rows and date range."""
    return (
        observations.join(stations.select("station_id").distinct(), "station_id", "left_anti")
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )


def suspect_values(observations: DataFrame, element: str = TMAX_ELEMENT) -> DataFrame:
    """Rows of the element with a quality flag or the missing-value marker, which still count."""
    marker = F.col("value") == F.lit(MISSING_MARKER)
    return (
        of_element(observations, element)
        .where(F.col("q_flag").isNotNull() | marker)
        .select(
            "file_name", "line_no", "station_id", "obs_date", "value", "q_flag",
            F.when(marker, F.lit("missing_marker")).otherwise(F.lit("quality_flag")).alias("reason"),
        )
    )
