"""Rankings for many as-of dates at once.

Ranking every date separately would rescan the readings once per date.  Here
each town's daily hot flags are turned into running totals (days, days with a
flag, hot days) once; the totals of a trailing window are the running total at
``as_of`` minus the one on the day before the window starts.  Running totals
are expanded to one row per town and calendar day (bounded by the number of
towns times the span of days), and looked up by an equi-join on the day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationrank.functions.dates import window_start
from stationrank.functions.scores import hot_flag
from stationrank.operators.ranking import rank_deciles, top_k_per_group
from stationrank.operators.sizing import materialize
from stationrank.plans.heat import as_date, city_daily
from stationrank.settings import HOT_MARGIN, WINDOW_MONTHS


def daily_flags(
    readings: DataFrame, city_stations: DataFrame, baseline: DataFrame, margin: float = HOT_MARGIN
) -> DataFrame:
    """``obs_date, name, hot`` for every town-day with readings and a baseline."""
    return city_daily(readings, city_stations).join(baseline, "obs_date").select(
        "obs_date", "name", hot_flag(F.col("city_median"), F.col("baseline_median"), margin).alias("hot")
    )


def month_ends(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """Last days of the months from ``first``'s month to ``last``'s month."""
    a, b = as_date(first), as_date(last)
    out = []
    y, m = a.year, a.month
    while (y, m) <= (b.year, b.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def every_day(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def as_of_table(spark: SparkSession, dates: Iterable[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted(set(dates))], "as_of date")


def rank_history(
    flags: DataFrame,
    as_of_dates: DataFrame,
    last_as_of: dt.date,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """``as_of, name, hotness, percentile, percentile_id`` for each date in ``as_of_dates``.

    ``as_of_dates`` has one ``as_of`` column and at most one row per calendar
    day, so broadcasting it is bounded.  Totals do not change after the last
    day with data, so lookups past it are clamped to it and the expansion never
    runs beyond ``min(last_as_of, last day with data)``.
    """
    # One row per town and day: small, and read twice below (its last day, its totals).
    flags = materialize(flags)
    per_day = flags.select(
        "name",
        "obs_date",
        F.col("hot").isNotNull().cast("long").alias("_flagged"),
        F.coalesce(F.col("hot"), F.lit(0)).cast("long").alias("_hot"),
    )
    order = Window.partitionBy("name").orderBy("obs_date")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select(
        "name",
        "obs_date",
        F.count(F.lit(1)).over(running).alias("c_days"),
        F.sum("_flagged").over(running).alias("c_flagged"),
        F.sum("_hot").over(running).alias("c_hot"),
        F.lead("obs_date").over(order).alias("_next"),
    )
    data_last = flags.agg(F.max("obs_date")).first()[0]
    if data_last is None:
        return flags.sparkSession.createDataFrame(
            [], "as_of date, name string, hotness bigint, percentile double, percentile_id int"
        )
    limit = min(last_as_of, data_last)
    end = F.lit(limit + dt.timedelta(days=1))
    dense = totals.where(F.col("obs_date") <= F.lit(limit)).select(
        "name",
        F.explode(
            F.sequence(F.col("obs_date"), F.date_sub(F.least(F.coalesce("_next", end), end), 1))
        ).alias("day"),
        "c_days",
        "c_flagged",
        "c_hot",
    )
    # Two signed lookups per date: the running totals at as_of, minus those on
    # the day before the window starts (zero when the town has no earlier day).
    lookups = F.broadcast(
        as_of_dates.select(
            "as_of",
            F.explode(
                F.array(
                    F.struct(F.least(F.col("as_of"), F.lit(limit)).alias("day"), F.lit(1).alias("sign")),
                    F.struct(
                        F.least(F.date_sub(window_start(F.col("as_of"), months), 1), F.lit(limit)).alias("day"),
                        F.lit(-1).alias("sign"),
                    ),
                )
            ).alias("_l"),
        ).select("as_of", "_l.day", "_l.sign")
    )
    signed = dense.join(lookups, "day").groupBy("name", "as_of").agg(
        F.sum(F.col("sign") * F.col("c_days")).alias("days"),
        F.sum(F.col("sign") * F.col("c_flagged")).alias("flagged"),
        F.sum(F.col("sign") * F.col("c_hot")).alias("hot"),
    )
    scores = signed.where(F.col("days") > 0).select(
        "as_of", "name", F.when(F.col("flagged") > 0, F.col("hot")).cast("bigint").alias("hotness")
    )
    return rank_deciles(scores, partition=["as_of"]).select(
        "as_of", "name", "hotness", "percentile", "percentile_id"
    )


def ranks_for_dates(
    spark: SparkSession,
    readings: DataFrame,
    city_stations: DataFrame,
    baseline: DataFrame,
    dates: Sequence[dt.date],
    margin: float = HOT_MARGIN,
) -> DataFrame:
    flags = daily_flags(readings, city_stations, baseline, margin)
    return rank_history(flags, as_of_table(spark, dates), max(dates))


def decile_movers(history: DataFrame, from_date: str | dt.date, to_date: str | dt.date) -> DataFrame:
    """Towns ranked at both dates whose decile changed, with the change."""
    a = history.where(F.col("as_of") == F.lit(as_date(from_date))).select(
        F.col("name").alias("_a"), F.col("percentile_id").alias("from_id")
    )
    b = history.where(F.col("as_of") == F.lit(as_date(to_date))).select(
        "name", F.col("percentile_id").alias("to_id")
    )
    both = b.join(a, b["name"].eqNullSafe(a["_a"]))
    return both.where(F.col("from_id") != F.col("to_id")).select(
        "name", "from_id", "to_id", (F.col("to_id") - F.col("from_id")).alias("change")
    )


def top_hot_towns(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest names per as-of date, NULL hotness excluded, ties by name."""
    ranked = top_k_per_group(
        history.where(F.col("hotness").isNotNull()),
        ["as_of"],
        [F.col("hotness").desc(), F.col("name").asc_nulls_first()],
        k,
    )
    return ranked.select("as_of", F.col("position").cast("int").alias("position"), "name", "hotness")
