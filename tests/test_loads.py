"""Generic loads, table modes and the SQL runner."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from stationrank.plans import loads
from stationrank.plans.transform import run_sql, split_statements
from stationrank.sinks.tables import TableStore, dated_name


@pytest.fixture()
def store(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    return TableStore(spark, f"{scratch}/{name}", database=name)


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame(
        [(1, "A", "Gemeinde", 6), (2, "B", "Gemeinde", None), (3, None, "Stadt", 6), (4, "A", "Gemeinde", 6)],
        "loc_id bigint, name string, typ string, level int",
    )


def test_filters_then_projection(places):
    got = loads.load_rows(places, [("typ", "Gemeinde"), ("level", 6)], ["loc_id", "name"]).collect()
    assert sorted(r.loc_id for r in got) == [1, 4]
    assert loads.load_rows(places, [("level", None)]).count() == 0
    assert loads.load_rows(places, [], ["name"]).columns == ["name"]
    assert loads.load_rows(places).count() == 4


def test_replace_and_append_modes(store, places):
    loads.load_replace(store, places, "t", [("typ", "Stadt")], ["loc_id"])
    assert loads.load_replace(store, places, "t", [("typ", "Gemeinde")], ["loc_id"]).count() == 3
    loads.load_append(store, places, "a", [("level", 6)], ["loc_id", "name"])
    assert loads.load_append(store, places, "a", [("level", 6)], ["loc_id", "name"]).count() == 6


def test_matching_load_never_multiplies(store, places, spark):
    keys = spark.createDataFrame([("A",), ("A",), (None,)], "name string")
    got = loads.load_matching(store, places, "m", keys, "name", columns=["loc_id"])
    assert sorted(r.loc_id for r in got.collect()) == [1, 4]
    none = spark.createDataFrame([("Z",)], "name string")
    empty = loads.load_matching(store, places, "m2", none, "name")
    assert empty.count() == 0 and empty.columns == places.columns


def test_typed_load_creates_declared_table(store, places):
    got = loads.load_typed(
        store, places.where("false"), "typed", [("loc_id", "BIGINT"), ("name", "VARCHAR"), ("level", "REAL")],
        columns=["loc_id", "level"],
    )
    assert got.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in got.schema.fields] == [("loc_id", "bigint"), ("level", "double")]
    with pytest.raises(ValueError):
        loads.load_typed(store, places, "bad", [("loc_id", "GEOMETRY")])


def test_materialize_modes(store, places):
    name = dated_name("rank", "2021-03-31")
    assert name == "rank_20210331"
    store.materialize(places, name, "ignore")
    assert store.materialize(places.limit(1), name, "ignore").count() == 4
    with pytest.raises(Exception):
        store.materialize(places, name, "errorifexists")
    with pytest.raises(ValueError):
        store.materialize(places, name, "overwrite")


def test_run_sql_views_params_and_drops(spark, places):
    script = """
    CREATE OR REPLACE TEMP VIEW gem AS SELECT * FROM places WHERE typ = 'Gemeinde';
    SELECT name, count(*) AS n FROM gem WHERE level = :level GROUP BY name;
    DROP VIEW IF EXISTS gem
    """
    got = run_sql(spark, script, {"places": places}, {"level": 6})
    assert [(r.name, r.n) for r in got.collect()] == [("A", 2)]
    assert not spark.catalog.tableExists("gem")
    assert split_statements("SELECT ';' AS x; SELECT 2") == ["SELECT ';' AS x", "SELECT 2"]


def test_partition_replace_keeps_other_partitions(store, spark):
    a = spark.createDataFrame([(1, dt.date(2020, 1, 1), 2020), (2, dt.date(2021, 1, 1), 2021)], "v int, d date, year int")
    store.replace_partitions(a, "p", ["year"])
    b = spark.createDataFrame([(3, dt.date(2021, 5, 1), 2021)], "v int, d date, year int")
    got = sorted(r.v for r in store.replace_partitions(b, "p", ["year"]).collect())
    assert got == [1, 3]


def test_run_sql_double_quoted_identifiers(spark, places):
    got = run_sql(spark, 'SELECT "loc_id" FROM places WHERE "typ" = \'Stadt\'', {"places": places},
                  double_quoted_identifiers=True)
    assert [r[0] for r in got.collect()] == [3]
