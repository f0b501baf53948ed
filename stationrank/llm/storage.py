"""Tables and files that an operator keeps between its steps.

They lie in the shared folder that the cluster names in ``spark.checkpoint.dir``,
where every executor can read them again after another one is lost.  Each call
makes a folder of its own, so runs never meet; a clean-up by age may remove them.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from stationrank.settings import storage_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a folder that no other run uses; it is made by the first write."""
    return f"{storage_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read again, which cuts its lineage."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """A short list of files, dealt over as many tasks; given no number, Spark would join such small rows in one task."""
    return files.repartition(max(1, files.count()))


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder address such as ``file:/x``, ``hdfs://...`` or ``/x``."""
    local = re.match(r"(?:file:/{0,2})?(/[^/].*)", address)
    if local:
        return fs.LocalFileSystem(), local[1]
    return fs.FileSystem.from_uri(address)
