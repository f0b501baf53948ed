"""Daily observation lines: ``ID,DATE,ELEMENT,DATA,M,Q,S,OBS-TIME``, no header.

A landed line is identified by ``(file_name, line_no)``; a line recorded twice
on landing is one line.  Equal content at another position is another line.
Lines with more than eight fields are dropped and lines whose date is not a
real ``yyyyMMdd`` day are quarantined; both carry a reason so that one parse
feeds the loaded rows and the quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.functions.dates import parse_compact_date
from stationrank.functions.text import na_to_null, to_double
from stationrank.sources.delimited import COUNT_COLUMN, split_once
from stationrank.sources.schemas import OBSERVATION_FIELDS, OBSERVATION_NULL_TOKENS

MAX_FIELDS = len(OBSERVATION_FIELDS)
TOO_MANY_FIELDS = "too_many_fields"
BAD_DATE = "bad_date"

OBSERVATION_COLUMNS = (
    "file_name", "line_no", "landed_at", "station_id", "obs_date", "element",
    "value", "m_flag", "q_flag", "s_flag", "obs_time", "year",
)


def classify_observation_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and tag it with ``reason`` (NULL for a loadable line).

    Duplicated landings are not removed here, so callers can filter first and
    deduplicate the smaller result.
    """
    keep = [c for c in ("file_name", "line_no", "landed_at") if c in lines.columns]
    raw = split_once(lines, ",", OBSERVATION_FIELDS, keep)

    def field(name: str):
        return na_to_null(F.col(name), OBSERVATION_NULL_TOKENS)

    obs_date = parse_compact_date(field("date_text"))
    reason = (
        F.when(F.col(COUNT_COLUMN) > MAX_FIELDS, F.lit(TOO_MANY_FIELDS))
        .when(obs_date.isNull(), F.lit(BAD_DATE))
    )
    return raw.select(
        *keep,
        "line",
        field("station_id").alias("station_id"),
        obs_date.alias("obs_date"),
        field("element").alias("element"),
        to_double(field("data_text")).alias("value"),
        field("m_flag").alias("m_flag"),
        field("q_flag").alias("q_flag"),
        field("s_flag").alias("s_flag"),
        field("obs_time").alias("obs_time"),
        reason.alias("reason"),
    )


def loadable(classified: DataFrame) -> DataFrame:
    """Lines that load: at most eight fields and a valid date."""
    return classified.where(F.col("reason").isNull())


def one_per_landing(df: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: a line recorded twice counts once.

    Rows equal in ``(file_name, line_no)`` are full copies of one landed line,
    so every column derived from it is equal too and a plain ``distinct``
    removes them.  It plans as a hash aggregate with map-side combining,
    where a keyed first-row pick would sort.
    """
    return df.distinct()


def observation_rows(lines: DataFrame, columns: Sequence[str] = OBSERVATION_COLUMNS) -> DataFrame:
    """Typed observation rows of all loadable lines, one per landed line.

    Only ``columns``, besides a line's position, go through the shuffle that
    removes repeated landings.
    """
    rows = loadable(classify_observation_lines(lines)).withColumn("year", F.year("obs_date"))
    wanted = {"file_name", "line_no", *columns}
    return one_per_landing(rows.select(*[c for c in OBSERVATION_COLUMNS if c in rows.columns and c in wanted]))


def year_files(years) -> list[str]:
    """Landed file names of the given years: ``by_year/YYYY.csv.gz``."""
    return [f"by_year/{int(y)}.csv.gz" for y in years]
