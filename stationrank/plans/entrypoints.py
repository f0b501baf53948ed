"""One function per job, taking a session and the folder of landed tables.

Each returns the job's result as a DataFrame.  Jobs that store tables write
them to a store in the session's shared checkpoint folder and return the rows
read back.  Parameters default to the values the project's reports use.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationrank.plans import (
    approx,
    audits,
    climate,
    heat,
    history,
    incremental,
    ingest,
    loads,
    mapping_reports,
    name_suggestions,
    pipeline,
    requests,
    revisions,
    transform,
    value_counts,
    withdrawal,
)
from stationrank.plans import place_states as states
from stationrank.operators.sizing import broadcast_if_small, materialize
from stationrank.sinks import jdbc
from stationrank.sinks.tables import dated_name
from stationrank.plans.landed import Landed, job_store
from stationrank.sources.gazetteer import parse_places
from stationrank.sources.observations import OBSERVATION_COLUMNS, observation_rows
from stationrank.sources.stations import parse_station_list as parse_stations_fields

YEARS_2 = (2020, 2021)
YEARS_3 = (2019, 2020, 2021)


def _prepared_store(spark: SparkSession, folder: str, job: str, years=YEARS_2, upto: str = "baseline"):
    """Store with cities, stations and mapping (and readings and baseline when asked)."""
    land = Landed(spark, folder)
    store = job_store(spark, job)
    pipeline.store_cities(store, land.place_lines)
    pipeline.store_stations(store, land.station_lines)
    pipeline.store_city_stations(store)
    if upto in ("readings", "baseline"):
        pipeline.store_readings(store, land.observation_lines, years)
    if upto == "baseline":
        pipeline.store_baseline(store, years)
    return land, store


# --- parsing and loading -------------------------------------------------------------

def parse_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Every gazetteer line typed, stored as ``places``."""
    store = job_store(spark, "parse_gazetteer")
    return store.replace(parse_places(Landed(spark, folder).place_lines), "places")


def parse_station_list(spark: SparkSession, folder: str) -> DataFrame:
    """All nine fields of every non-blank station line."""
    return parse_stations_fields(Landed(spark, folder).station_lines)


def land_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every loadable observation line; one write stores them and the rejected lines by status and year."""
    store = job_store(spark, "land_observations")
    lines = Landed(spark, folder).observation_lines
    stored = store.replace(ingest.landed_observations(lines), "observations", ["status", "year"])
    return stored.where(F.col("status") == "loaded").select(*OBSERVATION_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line the loads drop or reject, stored as ``quarantine``."""
    land = Landed(spark, folder)
    store = job_store(spark, "quarantine_bad_lines")
    bad = ingest.quarantine_lines(land.place_lines, land.station_lines, land.observation_lines)
    return store.replace(bad, "quarantine")


def ingest_cities(spark: SparkSession, folder: str) -> DataFrame:
    store = job_store(spark, "ingest_cities")
    return pipeline.store_cities(store, Landed(spark, folder).place_lines)


def ingest_stations(spark: SparkSession, folder: str) -> DataFrame:
    store = job_store(spark, "ingest_stations")
    return pipeline.store_stations(store, Landed(spark, folder).station_lines)


def map_city_stations(spark: SparkSession, folder: str) -> DataFrame:
    _, store = _prepared_store(spark, folder, "map_city_stations", upto="mapping")
    return store.read("city_stations")


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    _, store = _prepared_store(spark, folder, "ingest_readings", upto="readings")
    return store.read("readings").select("station_id", "obs_date", "reading")


def build_baseline(spark: SparkSession, folder: str) -> DataFrame:
    _, store = _prepared_store(spark, folder, "build_baseline")
    return store.read("baseline")


def city_rank(spark: SparkSession, folder: str) -> DataFrame:
    _, store = _prepared_store(spark, folder, "city_rank")
    return pipeline.store_city_rank(store, heat.DEFAULT_AS_OF)


def heat_rank_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    land = Landed(spark, folder)
    store = job_store(spark, "heat_rank_end_to_end")
    return pipeline.run_heat_rank(
        store, land.place_lines, land.station_lines, land.observation_lines, YEARS_2, heat.DEFAULT_AS_OF
    )


# --- lazily planned inputs for the analyses -------------------------------------------

@dataclass
class Inputs:
    cities: DataFrame
    stations: DataFrame
    city_stations: DataFrame
    readings: DataFrame
    baseline: DataFrame


def _inputs(spark: SparkSession, folder: str, years=YEARS_2, shared: bool = True) -> Inputs:
    """The analysis tables; ``shared`` readings are stored, as more than one step reads them."""
    land = Landed(spark, folder)
    cities = ingest.cities_from_lines(land.place_lines)
    stations = ingest.stations_from_lines(land.station_lines)
    mapping = broadcast_if_small(ingest.map_city_stations(stations, cities))
    # Baseline and town medians prune different columns, so their scans cannot be
    # shared; the readings are parsed once and checkpointed for both.
    readings = ingest.readings_from_lines(land.observation_lines, mapping, years)
    readings = materialize(readings) if shared else readings
    return Inputs(cities, stations, mapping, readings, heat.daily_baseline(readings))


def _observations(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Typed rows with the named columns, one per landed line."""
    return observation_rows(Landed(spark, folder).observation_lines, columns or OBSERVATION_COLUMNS)


# --- observation audits ---------------------------------------------------------------

def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_readings(_observations(spark, folder, "station_id", "obs_date", "element", "value"))


def late_arrival_stats(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrival_stats(_observations(spark, folder, "landed_at", "obs_date"))


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.file_load_audit(Landed(spark, folder).observation_lines)


def element_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.element_daily_counts(_observations(spark, folder, "station_id", "obs_date", "element", "value"))


def station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return audits.station_year_coverage(_observations(spark, folder, "station_id", "obs_date", "element", "value", "year"))


def unknown_station_lines(spark: SparkSession, folder: str) -> DataFrame:
    stations = ingest.stations_from_lines(Landed(spark, folder).station_lines)
    return audits.unknown_station_lines(_observations(spark, folder, "station_id", "obs_date"), stations)


def suspect_values(spark: SparkSession, folder: str) -> DataFrame:
    return audits.suspect_values(_observations(spark, folder))


# --- mapping reports ------------------------------------------------------------------

def _pairs_inputs(spark: SparkSession, folder: str):
    land = Landed(spark, folder)
    cities = ingest.cities_from_lines(land.place_lines)
    stations = ingest.stations_from_lines(land.station_lines)
    return cities, stations, ingest.station_town_pairs(stations, cities)


def box_join_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _pairs_inputs(spark, folder)[2]


def ambiguous_stations(spark: SparkSession, folder: str) -> DataFrame:
    cities, stations, pairs = _pairs_inputs(spark, folder)
    return mapping_reports.ambiguous_stations(pairs, ingest.map_city_stations(stations, cities))


def unmatched_region_stations(spark: SparkSession, folder: str) -> DataFrame:
    _, stations, pairs = _pairs_inputs(spark, folder)
    return mapping_reports.unmatched_region_stations(stations, pairs)


def towns_without_stations(spark: SparkSession, folder: str) -> DataFrame:
    cities, _, pairs = _pairs_inputs(spark, folder)
    return mapping_reports.towns_without_stations(cities, pairs)


def radius_city_stations(spark: SparkSession, folder: str) -> DataFrame:
    cities, stations, _ = _pairs_inputs(spark, folder)
    return mapping_reports.radius_city_stations(stations, cities)


def box_vs_radius_diff(spark: SparkSession, folder: str) -> DataFrame:
    cities, stations, _ = _pairs_inputs(spark, folder)
    return mapping_reports.box_vs_radius_diff(
        ingest.map_city_stations(stations, cities),
        mapping_reports.radius_city_stations(stations, cities),
    )


def shared_town_names(spark: SparkSession, folder: str) -> DataFrame:
    return mapping_reports.shared_town_names(ingest.cities_from_lines(Landed(spark, folder).place_lines))


def nearest_station_distance(spark: SparkSession, folder: str) -> DataFrame:
    cities, stations, _ = _pairs_inputs(spark, folder)
    return mapping_reports.nearest_station_distance(ingest.map_city_stations(stations, cities))


def place_states(spark: SparkSession, folder: str) -> DataFrame:
    return states.place_states(parse_places(Landed(spark, folder).place_lines))


# --- daily medians and hot days -------------------------------------------------------

def hot_city_days(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return heat.hot_days(i.readings, i.city_stations, i.baseline, heat.DEFAULT_AS_OF)


def city_daily_median(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, YEARS_3, shared=False)
    return heat.city_daily(i.readings, i.city_stations)


def city_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, YEARS_3, shared=False)
    return heat.city_daily_mean(i.readings, i.city_stations)


def baseline_with_counts(spark: SparkSession, folder: str) -> DataFrame:
    return heat.baseline_with_counts(_inputs(spark, folder, YEARS_3, shared=False).readings)


def town_coverage(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, shared=False)
    return heat.town_coverage(i.readings, i.city_stations, heat.DEFAULT_AS_OF)


def city_rank_by_place(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return heat.city_rank(
        i.readings, i.city_stations, i.baseline, heat.DEFAULT_AS_OF, key=("name", "lat", "lon")
    )


def hotness_margin_sweep(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return heat.hotness_margin_sweep(i.readings, i.city_stations, i.baseline)


def longest_hot_streak(spark: SparkSession, folder: str) -> DataFrame:
    return heat.longest_hot_streak(hot_city_days(spark, folder))


def national_baseline_all_stations(spark: SparkSession, folder: str) -> DataFrame:
    land = Landed(spark, folder)
    stations = ingest.stations_from_lines(land.station_lines)
    return heat.national_baseline(_observations(spark, folder, "station_id", "obs_date", "element", "value"), stations)


def town_monthly_climate(spark: SparkSession, folder: str) -> DataFrame:
    land = Landed(spark, folder)
    mapping = ingest.map_city_stations(ingest.stations_from_lines(land.station_lines), ingest.cities_from_lines(land.place_lines))
    return climate.town_monthly_climate(land.observation_lines, mapping)


def neighbour_check(spark: SparkSession, folder: str) -> DataFrame:
    rows = _observations(spark, folder, "station_id", "obs_date", "element", "value")
    return climate.neighbour_check(rows, parse_stations_fields(Landed(spark, folder).station_lines))


def complete_town_days(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return climate.complete_town_days(i.readings, i.city_stations)


# --- rankings over many dates ---------------------------------------------------------

def _history(spark: SparkSession, folder: str, dates) -> DataFrame:
    i = _inputs(spark, folder, YEARS_3)
    return history.ranks_for_dates(spark, i.readings, i.city_stations, i.baseline, dates)


def _stored_ranks(spark: SparkSession, folder: str, job: str, dates) -> DataFrame:
    """Ranks of ``dates`` in the job's stored table; a rerun also empties dates that have no ranks any more."""
    dates = list(dates)
    ranks = materialize(_history(spark, folder, dates))
    stored = job_store(spark, job).replace_values(ranks, "city_rank", "as_of", dates)
    return stored.select("as_of", "name", "hotness", "percentile", "percentile_id")


def city_rank_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Town ranking at each month end of 2019-12 to 2021-12, stored partitioned by as_of."""
    return _stored_ranks(spark, folder, "city_rank_monthly", history.month_ends("2019-12-31", "2021-12-31"))


def city_rank_daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Town ranking for every day of 2020 and 2021, stored partitioned by as_of."""
    return _stored_ranks(spark, folder, "city_rank_daily_backfill", history.every_day("2020-01-01", "2021-12-31"))


def decile_movers(spark: SparkSession, folder: str) -> DataFrame:
    dates = [heat.as_date("2020-12-31"), heat.as_date("2021-03-31")]
    return history.decile_movers(_history(spark, folder, dates), dates[0], dates[1])


def top_hot_towns(spark: SparkSession, folder: str) -> DataFrame:
    ranks = _history(spark, folder, history.month_ends("2019-12-31", "2021-12-31"))
    return history.top_hot_towns(ranks)


# --- user lookups ---------------------------------------------------------------------

def validate_rank_requests(spark: SparkSession, folder: str) -> DataFrame:
    land = Landed(spark, folder)
    cities = ingest.cities_from_lines(land.place_lines)
    return requests.validate_requests(land.rank_requests, cities).select(
        "request_id", "as_of_date", "city_key", "status"
    )


def request_demand(spark: SparkSession, folder: str) -> DataFrame:
    land = Landed(spark, folder)
    cities = ingest.cities_from_lines(land.place_lines)
    return requests.request_demand(requests.validate_requests(land.rank_requests, cities))


def suggest_town_names(spark: SparkSession, folder: str) -> DataFrame:
    """The town probably meant by each looked-up name that no town carries."""
    land = Landed(spark, folder)
    cities = ingest.cities_from_lines(land.place_lines)
    asked = requests.validate_requests(land.rank_requests, cities).where(F.col("status") == "unknown_town")
    return name_suggestions.suggest_names(asked, cities)


def city_lookup(spark: SparkSession, folder: str) -> DataFrame:
    land = Landed(spark, folder)
    i = _inputs(spark, folder, YEARS_3)
    flags = history.daily_flags(i.readings, i.city_stations, i.baseline)
    ranks = requests.lookup_ranks(land.rank_requests, flags)
    return requests.answer_lookups(land.rank_requests, ranks)


# --- generic loads and sinks ----------------------------------------------------------

def load_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities of level 6 from the gazetteer, replacing whatever the target held."""
    store = job_store(spark, "load_replace")
    places = parse_places(Landed(spark, folder).place_lines)
    store.replace(places.select("loc_id", "name").limit(0), "target")
    return loads.load_replace(
        store, places, "target", [("typ", "Gemeinde"), ("level", 6)], ["loc_id", "name", "plz"]
    )


def load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Texan stations appended twice into a table that starts missing."""
    store = job_store(spark, f"load_append_{uuid.uuid4().hex[:12]}")
    stations = parse_stations_fields(Landed(spark, folder).station_lines)
    for _ in range(2):
        loads.load_append(
            store, stations, "target", [("state", "TX")], ["station_id", "latitude", "longitude"]
        )
    return store.read("target")


def load_typed_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of a year without lines: an empty, typed readings table."""
    land, store = _prepared_store(spark, folder, "load_typed_empty", upto="mapping")
    pipeline.store_readings(store, land.observation_lines, [2018])
    return store.read("readings").where(F.col("year") == 2018).select("station_id", "obs_date", "reading")


def load_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation of listed stations, appended year by year; a station listed twice multiplies no row."""
    store = job_store(spark, f"load_matching_{uuid.uuid4().hex[:12]}")
    rows = materialize(_observations(spark, folder, "station_id", "obs_date", "element", "value", "year"))
    stations = ingest.stations_from_lines(Landed(spark, folder).station_lines)
    kept = ["station_id", "obs_date", "value"]
    store.create("target", rows.select(*kept).schema)
    for year in sorted(r.year for r in rows.select("year").distinct().collect()):
        loads.load_matching(store, rows.where(F.col("year") == year), "target", stations, "station_id", [("element", "PRCP")], kept)
    return store.read("target")


def export_rank_jdbc(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """The ranking written to ``RANKS.CITY_RANK`` over JDBC and read back.

    Without ``url`` the target is an in-memory embedded database that only this
    process sees.
    """
    ranked = city_rank(spark, folder)
    url = url or f"jdbc:derby:memory:stationrank_{uuid.uuid4().hex[:12]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc.write_jdbc(ranked, url, "CITY_RANK", schema="RANKS", mode="overwrite", properties=props)
    return jdbc.read_jdbc(spark, url, "CITY_RANK", schema="RANKS", properties=props)


def materialize_result_modes(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking stored once as a dated table: a second store keeps it, a strict one fails."""
    _, store = _prepared_store(spark, folder, f"materialize_result_modes_{uuid.uuid4().hex[:12]}")
    name = dated_name("city_rank", heat.DEFAULT_AS_OF)
    ranked = heat.city_rank(store.read("readings"), store.read("city_stations"), store.read("baseline"))
    store.materialize(ranked, name, "ignore")
    store.materialize(ranked.limit(0), name, "ignore")
    try:
        store.materialize(ranked, name, "errorifexists")
    except Exception as err:
        if "already exists" not in str(err).lower() and "TABLE_OR_VIEW_ALREADY_EXISTS" not in str(err):
            raise
    else:
        raise RuntimeError(f"storing over {name} in errorifexists mode did not fail")
    return store.read(name)


HOTNESS_SQL = """
CREATE OR REPLACE TEMP VIEW window_readings AS
  SELECT * FROM readings WHERE obs_date BETWEEN add_months(:as_of, -12) AND :as_of;
CREATE OR REPLACE TEMP VIEW town_days AS
  SELECT r.obs_date, cs.name, median(r.reading) AS city_median
  FROM window_readings r JOIN city_stations cs ON r.station_id = cs.station_id
  GROUP BY r.obs_date, cs.name;
SELECT t.name, CAST(SUM(CAST(t.city_median >= b.baseline_median + 30 AS INT)) AS BIGINT) AS hotness
  FROM town_days t JOIN baseline b ON t.obs_date = b.obs_date
  GROUP BY t.name;
DROP VIEW IF EXISTS town_days;
DROP VIEW IF EXISTS window_readings
"""


def sql_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Hotness per town computed by a SQL script over the stored tables."""
    _, store = _prepared_store(spark, folder, "sql_transform")
    tables = {n: store.read(n) for n in ("readings", "city_stations", "baseline")}
    return transform.run_sql(spark, HOTNESS_SQL, tables, {"as_of": heat.as_date(heat.DEFAULT_AS_OF)})


# --- incremental maintenance ----------------------------------------------------------

LANDING_BATCH_ENDS = ("2020-01-01", "2021-01-01")


def _landing_batches(spark: SparkSession, folder: str, columns: Sequence[str] = OBSERVATION_COLUMNS) -> list[DataFrame]:
    """Observation rows with the named columns, split by the time they landed."""
    lines = Landed(spark, folder).observation_lines
    bounds = [None, *[heat.as_date(d) for d in LANDING_BATCH_ENDS], None]
    batches = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("landed_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("landed_at") < F.lit(hi))
        batches.append(observation_rows(lines.where(cond), columns))
    return batches


def latest_observation_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current value per station, day and element, merged in landing batches (last one replayed)."""
    store = job_store(spark, f"latest_observation_upsert_{uuid.uuid4().hex[:12]}")
    batches = _landing_batches(spark, folder)
    for batch in [*batches, batches[-1]]:
        incremental.merge_latest(store, "latest", batch)
    return incremental.current_values(store, "latest")


def observation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value an observation has had, with its period, from a log stored in landing batches (last one twice)."""
    store = job_store(spark, f"observation_history_{uuid.uuid4().hex[:12]}")
    columns = [*revisions.KEY, "landed_at", "value", "q_flag"]
    batches = [(f"batch-{i}", rows) for i, rows in enumerate(_landing_batches(spark, folder, columns))]
    for name, rows in [*batches, batches[-1]]:
        revisions.add_batch(store, "observation_log", rows, name)
    return revisions.versions(store.read("observation_log"))


def withdraw_station(spark: SparkSession, folder: str, station_id: str = "GMZ00000000") -> DataFrame:
    """The ranking after one station was taken out of all stored tables."""
    land = Landed(spark, folder)
    store = job_store(spark, f"withdraw_station_{uuid.uuid4().hex[:12]}")
    pipeline.run_heat_rank(store, land.place_lines, land.station_lines, land.observation_lines, YEARS_2, heat.DEFAULT_AS_OF)
    withdrawal.withdraw_station(store, station_id, YEARS_2)
    return store.read("city_rank").drop("as_of")


def baseline_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline of the 2020 lines landed by the new year, brought up to date with 2021 and the late lines."""
    land, store = _prepared_store(spark, folder, f"baseline_incremental_{uuid.uuid4().hex[:12]}", upto="mapping")
    lines, mapping = land.observation_lines, store.read("city_stations")
    early = F.coalesce(F.col("landed_at") < F.lit(heat.as_date("2021-01-01")), F.lit(False)) & F.col("file_name").isin(ingest.year_files([2020]))
    for batch, part in (("landed_2020", lines.where(early)), ("landed_later", lines.where(~early))):
        readings = ingest.readings_from_lines(part, mapping, YEARS_2)
        found = value_counts.add_readings(store, "baseline_days", readings, batch, median="baseline_median")
    return found


# --- approximate variants -------------------------------------------------------------

def approx_daily_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_baseline(_inputs(spark, folder, shared=False).readings)


def approx_city_daily_median(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, YEARS_3, shared=False)
    return approx.approx_city_daily_median(i.readings, i.city_stations)


def approx_reporting_stations(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_reporting_stations(_observations(spark, folder, "station_id", "obs_date", "element"))


def approx_city_rank(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return approx.approx_city_rank(i.readings, i.city_stations)
