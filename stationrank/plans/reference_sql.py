"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

``parsed_inputs.sql`` defines the parsed tables as CTEs over the landed line
tables; each ``<job>.sql`` appends the job's own steps and its final SELECT.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("stationrank.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a reference query."""
    folder = resources.files("stationrank.plans").joinpath("sql")
    return sorted(
        p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("parsed_inputs")
    )


def reference_sql(name: str) -> str:
    """Full reference query of job ``name``: the shared inputs plus its own steps."""
    return _read("parsed_inputs") + "\n" + _read(name)
