"""Reading landed files: line numbering, bad lines, fixed positions, dates and Unicode."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stationrank.functions.dates import parse_compact_date
from stationrank.sources.gazetteer import parse_places, towns
from stationrank.sources.lines import read_landed_lines
from stationrank.sources.observations import classify_observation_lines, observation_rows
from stationrank.sources.stations import parse_station_list

OBS_LINES = [
    "st1,20200101,TMAX,55,,,E,",
    "st1,20200102,TMAX",
    "st1,20200103,TMAX,55,,,E,,extra",
    "st1,20200104,TMAX,NA,,,E,",
    "st1,20210230,TMAX,55,,,E,",
]


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    root = tmp_path_factory.mktemp("landed")
    by_year = root / "by_year"
    by_year.mkdir()
    with gzip.open(by_year / "2020.csv.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join(OBS_LINES) + "\n")
    header = "#loc_id\tags\tname\tascii\tlat\tlon\tplz\teinwohner\tkz\ttyp\tlevel\tof"
    places = [
        header,
        "1\t01\tMünchen\tMUENCHEN\t48.1\t11.5\t80331,80333\t1500000\tM\tStadt\t6\t2",
        "2\t02\tDorf\tDORF\t50,1\t8.0\t\t100\tD\tGemeinde\t6\t3",
        "3\t03\tKurz\tKURZ\t51.0\t9.0",
        "4\t04\tLang\tLANG\t52.0\t10.0\t\t1\tL\tStadt\t6\t5\textra",
    ]
    (root / "places.tab").write_text("\n".join(places) + "\n", encoding="utf-8")
    blank_state = [
        f"GMZ{i:08d}  50.0000    8.0000  100.0    STATION {i}" for i in range(100)
    ]
    last = "USW00000001 -51.5000 -110.2500 1234.5 TX SOUTHERN STATION LONG NAME THAT OVERFLOWS GSN HCN 12345"
    (root / "stations.txt").write_text("\n".join(blank_state + ["", "   ", last]) + "\n")
    return root


def test_line_numbers_follow_file_order(spark, files):
    lines = read_landed_lines(spark, str(files / "by_year" / "2020.csv.gz"), name_from="by_year/")
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [("by_year/2020.csv.gz", i + 1, text) for i, text in enumerate(OBS_LINES)]


def test_observation_bad_lines(spark, files):
    lines = read_landed_lines(spark, str(files / "by_year" / "2020.csv.gz"), name_from="by_year/")
    lines = lines.withColumn("landed_at", F.lit(dt.datetime(2021, 1, 1)))
    rows = {r.line_no: r for r in observation_rows(lines).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1].value == 55.0 and rows[1].m_flag is None and rows[1].s_flag == "E"
    assert rows[2].value is None and rows[2].obs_time is None and rows[2].element == "TMAX"
    assert rows[4].value is None
    reasons = {r.line_no: r.reason for r in classify_observation_lines(lines).collect()}
    assert reasons[3] == "too_many_fields" and reasons[5] == "bad_date"


def test_strict_date_parsing_raises(spark):
    df = spark.createDataFrame([("20210230",)], "d string")
    assert df.select(parse_compact_date(F.col("d"))).first()[0] is None
    with pytest.raises(PySparkException):
        df.select(parse_compact_date(F.col("d"), lenient=False)).collect()


def test_gazetteer_unicode_and_bad_lines(spark, files):
    lines = read_landed_lines(spark, str(files / "places.tab"), first_line_no=0)
    places = {r.loc_id: r for r in parse_places(lines).collect()}
    assert sorted(places) == [1, 2, 3]
    assert places[1].name == "München" and places[1].plz == "80331,80333" and places[1].level == 6
    assert places[2].lat is None and places[2].lon == 8.0
    assert places[3].typ is None and places[3].of is None
    assert [r.name for r in towns(parse_places(lines)).collect()] == ["München"]


def test_fixed_width_positions_hold(spark, files):
    lines = read_landed_lines(spark, str(files / "stations.txt"))
    rows = parse_station_list(lines).collect()
    assert len(rows) == 101
    last = [r for r in rows if r.station_id == "USW00000001"][0]
    assert (last.latitude, last.longitude, last.state, last.elevation) == (-51.5, -110.25, "TX", 1234.5)
    assert all(r.state is None for r in rows if r.station_id != "USW00000001")


def test_read_of_several_files_numbers_each(spark, files):
    paths = [str(files / "places.tab"), str(files / "stations.txt")]
    lines = read_landed_lines(spark, paths)
    counts = {
        os.path.basename(r.file_name): (r.lo, r.hi, r.n)
        for r in lines.groupBy("file_name").agg(
            F.min("line_no").alias("lo"), F.max("line_no").alias("hi"), F.count("*").alias("n")
        ).collect()
    }
    assert counts["places.tab"] == (1, 5, 5)
    assert counts["stations.txt"] == (1, 103, 103)


def test_read_delimited_with_header_and_inference(spark, tmp_path):
    from stationrank.sources.files import read_delimited

    (tmp_path / "a.tsv").write_text("#id\tname\tlat\n1\tA\t50.5\n2\tB\t\n3\tC\t51,0\n")
    df = read_delimited(spark, str(tmp_path / "a.tsv"), sep="\t", infer=True)
    assert [f.name for f in df.schema.fields] == ["file_name", "line_no", "id", "name", "lat"]
    assert df.schema["id"].dataType.simpleString() == "bigint"
    assert df.schema["lat"].dataType.simpleString() == "string"
    typed = read_delimited(spark, str(tmp_path / "a.tsv"), sep="\t", types={"lat": "double"})
    assert sorted((r.id, r.lat) for r in typed.collect()) == [("1", 50.5), ("2", None), ("3", None)]


def test_yearly_files_and_headerless_names(spark, tmp_path):
    from stationrank.sources.files import read_delimited, yearly_observation_lines

    (tmp_path / "by_year").mkdir()
    for year in (2020, 2021):
        with gzip.open(tmp_path / "by_year" / f"{year}.csv.gz", "wt") as f:
            f.write(f"st1,{year}0101,TMAX,5,,,E,\nst2,{year}0102,TMIN,7,,,E,\n")
    lines = yearly_observation_lines(spark, str(tmp_path), [2020, 2021])
    assert sorted((r.file_name, r.line_no) for r in lines.collect()) == [
        ("by_year/2020.csv.gz", 1), ("by_year/2020.csv.gz", 2), ("by_year/2021.csv.gz", 1), ("by_year/2021.csv.gz", 2),
    ]
    names = ["id", "date", "element", "data", "m", "q", "s", "t"]
    df = read_delimited(
        spark, str(tmp_path / "by_year" / "2020.csv.gz"), header=False, names=names, types={"data": "double"}
    )
    assert sorted((r.id, r.data, r.q) for r in df.collect()) == [("st1", 5.0, None), ("st2", 7.0, None)]
