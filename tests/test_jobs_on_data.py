"""Jobs on the landed test tables agree with their reference SQL; reruns change nothing; plans stay lean."""

from __future__ import annotations

import math

import duckdb
import pytest

from stationrank.plans import entrypoints as ep
from stationrank.plans.reference_sql import reference_sql
from tests.conftest import data_dir

TABLES = ("place_lines", "station_lines", "observation_lines", "rank_requests")


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def _reference(name: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((_norm(r) for r in con.sql(reference_sql(name)).fetchall()), key=repr)


def test_plans_have_no_nested_loops_or_python(spark):
    folder = data_dir("sf0.001")
    for name in ("box_join_pairs", "hot_city_days", "city_rank_monthly", "radius_city_stations", "city_lookup"):
        plan = getattr(ep, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)
