"""Delimited files with quoted fields and other encodings."""

from __future__ import annotations

from stationrank.sources.files import read_delimited


def test_quoted_separators_and_latin_text(spark, tmp_path):
    path = tmp_path / "towns.csv"
    path.write_bytes('#id,"name, kind",lat\n1,"Halle, Saale",51.5\n2,"Müß ""x""",\n,,\n3,a"b,7\n4,"open,8\n5,"a"b,9,10,11\n6\n'.encode("latin-1"))
    found = read_delimited(spark, str(path), types={"id": "int", "lat": "double"}, encoding="ISO-8859-1").orderBy("line_no")
    assert found.columns == ["file_name", "line_no", "id", "name, kind", "lat"]
    assert [tuple(r)[2:] for r in found.collect()] == [
        (1, "Halle, Saale", 51.5), (2, 'Müß "x"', None), (None, None, None), (3, 'a"b', 7.0), (4, '"open', 8.0), (6, None, None),
    ]


def test_quotes_are_ordinary_without_a_quote_character(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text('"a,b"\n')
    row = read_delimited(spark, str(path), header=False, names=["x", "y"], quote=None).first()
    assert (row.x, row.y) == ('"a', 'b"')
