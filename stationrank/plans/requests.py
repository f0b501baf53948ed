"""User lookups of a town's hotness decile: validation, demand and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.functions.dates import parse_iso_date
from stationrank.operators.sizing import broadcast_if_small
from stationrank.plans.history import rank_history


def validate_requests(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """``request_id, as_of_date, city_key, status`` plus ``requested_at``.

    status is the first that applies: ``no_city``, ``bad_date``,
    ``unknown_town`` (no town carries exactly that trimmed name), else ``ok``.
    """
    trimmed = F.trim(F.col("city"))
    parsed = requests.select(
        "request_id",
        "requested_at",
        parse_iso_date(F.col("as_of")).alias("as_of_date"),
        F.when(trimmed != F.lit(""), trimmed).alias("city_key"),
    )
    # Only the distinct names are matched with the towns, so no task has to hold all requests for one name.
    asked = parsed.select(F.col("city_key").alias("_known")).distinct()
    names = broadcast_if_small(asked.join(cities.select(F.col("name").alias("_known")), "_known", "left_semi"))
    joined = parsed.join(names, parsed["city_key"] == names["_known"], "left")
    status = (
        F.when(F.col("city_key").isNull(), F.lit("no_city"))
        .when(F.col("as_of_date").isNull(), F.lit("bad_date"))
        .when(F.col("_known").isNull(), F.lit("unknown_town"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("request_id", "requested_at", "as_of_date", "city_key", status.alias("status"))


def request_demand(validated: DataFrame) -> DataFrame:
    """Valid lookups per town and date, with the first and last time each was asked."""
    return (
        validated.where(F.col("status") == "ok")
        .groupBy("city_key", "as_of_date")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
    )


def requested_dates(requests: DataFrame) -> DataFrame:
    """Distinct valid as-of dates asked for (at most one row per calendar day)."""
    return (
        requests.select(parse_iso_date(F.col("as_of")).alias("as_of"))
        .where(F.col("as_of").isNotNull())
        .distinct()
    )


def answer_lookups(requests: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each request with the rank row of its trimmed town name and date, if ranked."""
    trimmed = F.trim(F.col("city"))
    asked = requests.select(
        "request_id",
        parse_iso_date(F.col("as_of")).alias("as_of_date"),
        F.when(trimmed != F.lit(""), trimmed).alias("_city"),
    )
    r = ranks.select(
        F.col("as_of").alias("_as_of"), F.col("name").alias("_name"),
        "hotness", "percentile", "percentile_id", F.lit(True).alias("_found"),
    )
    r = broadcast_if_small(r)
    cond = (asked["as_of_date"] == r["_as_of"]) & (asked["_city"] == r["_name"])
    return asked.join(r, cond, "left").select(
        "request_id",
        "as_of_date",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "hotness",
        "percentile",
        "percentile_id",
    )


def lookup_ranks(requests: DataFrame, flags: DataFrame) -> DataFrame:
    """Rankings for every distinct valid date the requests ask for."""
    dates = requested_dates(requests)
    last = dates.agg(F.max("as_of").alias("m")).first()["m"]
    if last is None:
        return flags.sparkSession.createDataFrame(
            [], "as_of date, name string, hotness bigint, percentile double, percentile_id int"
        )
    return rank_history(flags, dates, last)
