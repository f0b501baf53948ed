"""The landed tables of one data folder and the table store a job writes to."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationrank.settings import storage_root
from stationrank.sinks.tables import TableStore


@dataclass(frozen=True)
class Landed:
    """Lazy readers of the landed tables stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def place_lines(self) -> DataFrame:
        return self.table("place_lines")

    @property
    def station_lines(self) -> DataFrame:
        return self.table("station_lines")

    @property
    def observation_lines(self) -> DataFrame:
        return self.table("observation_lines")

    @property
    def rank_requests(self) -> DataFrame:
        return self.table("rank_requests")


def job_store(spark: SparkSession, job: str) -> TableStore:
    """Table store of one job under the session's shared storage folder."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", job)
    root = f"{storage_root(spark)}/stationrank/{safe}"
    return TableStore(spark, root, database=f"sr_{safe}")
