"""Landed text as a line table: one row per line with its file and position.

All parsers in this package take a DataFrame of ``(file_name, line_no, line)``.
Landed data may already be stored that way; ``read_landed_lines`` builds the
same shape straight from text files (plain or compressed) on any Hadoop
filesystem.  Line numbers come from a zipWithIndex-style pass: each input
split is counted once, the counts of earlier splits of the same file give the
split's offset, and that small table (one row per split) is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationrank.operators.sizing import broadcast_if_small

LINE_COLUMNS = ("file_name", "line_no", "line")


def read_landed_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    first_line_no: int = 1,
    name_from: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Read text files into ``(file_name, line_no, line)``.

    ``file_name`` is the full path, or the part after ``name_from`` when given
    (for example ``"by_year/"`` keeps ``by_year/2020.csv.gz``).  ``line_no``
    counts from ``first_line_no`` in file order.  gzip files do not split, so
    each is one task; plain text splits and is numbered across its splits.
    With ``only``, files of a folder whose name does not fit that glob are not read.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.option("pathGlobFilter", only) if only else spark.read
    raw = reader.text(list(paths)).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_mid").alias("_first_mid"), F.count(F.lit(1)).alias("_n")
    )
    by_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(by_file), F.lit(0)))
    # One row per input split: broadcast after checking its size, else a shuffle join.
    numbered = raw.join(broadcast_if_small(blocks.drop("_n")), ["_path", "_block"])
    if name_from:
        name = F.concat(
            F.lit(name_from), F.substring_index(F.col("_path"), name_from, -1)
        )
    else:
        name = F.col("_path")
    return numbered.select(
        name.alias("file_name"),
        (F.col("_offset") + F.col("_mid") - F.col("_first_mid") + F.lit(first_line_no))
        .cast("bigint")
        .alias("line_no"),
        "line",
    )
