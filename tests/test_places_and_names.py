"""Parent links to federal states, and suggestions for misspelt town names."""

from __future__ import annotations

import itertools

from stationrank.plans.name_suggestions import suggest_names
from stationrank.plans.place_states import place_states

PLACE = "file_name string, line_no bigint, loc_id bigint, name string, typ string, `of` bigint"


def _states(spark, rows):
    return {r.loc_id: (r.state_id, r.state_name, r.steps) for r in place_states(spark.createDataFrame(rows, PLACE)).collect()}


def test_states_of_chains_circles_and_loose_ends(spark):
    rows = [
        ("a", 1, 1, "Nordland", "Bundesland", 99),
        ("a", 2, 2, "Kreis", "Landkreis", 1),
        ("a", 3, 2, "Kreis", "Landkreis", None),  # a later listing does not count
        ("b", 1, 3, "Dorf", None, 2),
        ("b", 2, 4, "Kreisel", "Ortsteil", 5),
        ("b", 3, 5, "Kreisel", "Ortsteil", 4),
        ("b", 4, 6, "Zubringer", "Ortsteil", 4),
        ("b", 5, 7, "Lose", "Ortsteil", 1000),
        ("b", 6, 8, "Selbst", "Ortsteil", 8),
        ("b", 7, None, "ohne Nummer", "Ortsteil", 1),
    ]
    none = (None, None, None)
    assert _states(spark, rows) == {
        1: (1, "Nordland", 0), 2: (1, "Nordland", 1), 3: (1, "Nordland", 2), 4: none, 5: none, 6: none, 7: none, 8: none,
    }
    assert _states(spark, []) == {}


def test_state_at_the_end_of_a_long_chain_beside_a_circle(spark):
    chain = [("a", i, i, f"p{i}", "Bundesland" if i == 0 else "Ortsteil", i - 1) for i in range(23)]
    circle = [("b", i, 100 + i, "c", "Ortsteil", 100 + (i + 1) % 5) for i in range(5)]
    found = _states(spark, chain + circle)
    assert all(found[i] == (0, "p0", i) for i in range(23))
    assert all(found[100 + i] == (None, None, None) for i in range(5))


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_names(spark):
    words = ["".join(w) for n in range(1, 6) for w in itertools.product("ab", repeat=n)]
    towns, asked = words[::3], words[1::2] + ["", "abababab"]
    got = suggest_names(
        spark.createDataFrame([(w,) for w in asked], "city_key string"), spark.createDataFrame([(w,) for w in towns], "name string")
    ).collect()
    assert len(got) == len(asked)
    for row in got:
        distance, name = min((_edits(row.city_key, t), t) for t in towns)
        assert (row.suggestion, row.distance) == ((name, distance) if distance <= 2 else (None, None)), row.city_key


def test_suggestions_for_case_umlauts_and_shared_names(spark):
    cities = spark.createDataFrame([("Lindenhain",), ("Grünstädt",), ("Aue",), ("Auf",), ("Auf",), (None,)], "name string")
    asked = spark.createDataFrame([("lindenhain",), ("lindenhain",), ("GRUENSTAEDT",), ("Aux",), ("Xanadu",)], "city_key string")
    assert {tuple(r) for r in suggest_names(asked, cities).collect()} == {
        ("lindenhain", "Lindenhain", 0, 2), ("GRUENSTAEDT", "Grünstädt", 0, 1), ("Aux", "Auf", 1, 1), ("Xanadu", None, None, 1),
    }
