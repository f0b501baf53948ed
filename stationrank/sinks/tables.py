"""Stored tables: external Parquet tables registered in a catalog database.

Each table is registered as ``<database>.<name>``, so its declared schema exists
even when it holds no rows.  Writes replace a whole table, replace only the
partitions present in the new rows, replace one named partition even by nothing,
append, or store once (keep an existing table, or fail on one).

A whole table is replaced by a new version in ``<root>/<name>.versions``, to which
the table points once all its files are written.  A load that fails or is stopped
leaves the old rows in place, and a query that is reading them goes on.  Old
versions stay until an operator removes them.  Partitions are replaced within the
current version: Spark writes the new files aside and moves them in when the job
has ended.

The stored files decide whether a table exists and which version counts.  A
session whose catalog does not know them yet registers them when it asks for the
table.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Collection, Sequence
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
MATERIALIZE_MODES = ("ignore", "errorifexists")
# Column types of the values that name a partition.
_TYPES = {int: T.IntegerType(), dt.date: T.DateType(), str: T.StringType()}


def _check_name(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"invalid table name {name!r}")
    return name


class TableStore:
    """A folder of tables plus the catalog database that names them."""

    # The version that this process's catalog has of each table.
    _registered: ClassVar[dict[tuple[str, str], str]] = {}

    def __init__(self, spark: SparkSession, root: str, database: str = "stationrank"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _check_name(database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'"
        )

    def qualified(self, name: str) -> str:
        return f"{self.database}.{_check_name(name)}"

    def path(self, name: str) -> str:
        return f"{self.root}/{_check_name(name)}"

    def _version(self, name: str) -> str | None:
        """Folder of the last version that was written to its end, or None if the table was never replaced."""
        hadoop, context = self.spark.sparkContext._jvm.org.apache.hadoop.fs, self.spark.sparkContext
        ends = hadoop.Path(f"{self.path(name)}.versions/*/_SUCCESS")
        found = ends.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(ends) or []
        return max((end.getPath().getParent().getName() for end in found), default=None)

    def _register(self, name: str, location: str, schema: T.StructType | None = None, partition_by: Sequence[str] = ()) -> None:
        """Make the catalog's table point to ``location``; without ``schema`` the files there tell it."""
        columns = "" if schema is None else "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
        parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} {columns} USING parquet {parts} LOCATION '{location}'")

    def _find_partitions(self, name: str) -> None:
        if any(c.isPartition for c in self.spark.catalog.listColumns(self.qualified(name))):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    def exists(self, name: str) -> bool:
        """Whether the table is in the catalog or has stored files, which are then registered."""
        version, key = self._version(name), (self.root, self.qualified(name))
        known = self.spark.catalog.tableExists(self.qualified(name))
        if known and version == self._registered.get(key):
            return True
        location = f"{self.path(name)}.versions/{version}" if version else self.path(name)
        if known and version:
            self.drop(name)
        elif known:
            return True
        try:
            self._register(name, location)
            self._find_partitions(name)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        self._registered[key] = version
        return True

    def read(self, name: str) -> DataFrame:
        """The table as stored now; the file listing is refreshed, since other sessions
        (such as a stream's micro-batches) may have written to it."""
        self.exists(name)
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def create(
        self, name: str, schema: T.StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Register an empty typed table if it is missing (rows already stored stay)."""
        if self.exists(name):
            return
        self._register(name, self.path(name), schema, partition_by)

    def replace(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the whole table with ``df``; an empty ``df`` leaves an empty typed table.

        Until all rows are written, the table keeps its old ones.
        """
        last = self._version(name)
        version = f"v{int(last[1:9]) + 1 if last else 1:08d}-{uuid.uuid4().hex}"
        location = f"{self.path(name)}.versions/{version}"
        df.write.partitionBy(*partition_by).parquet(location)
        self.drop(name)
        self._register(name, location, df.schema, partition_by)
        self._find_partitions(name)
        self._registered[self.root, self.qualified(name)] = version
        return self.read(name)

    def replace_partitions(
        self, df: DataFrame, name: str, partition_by: Sequence[str], cluster: bool = False
    ) -> DataFrame:
        """Replace only the partitions that ``df`` has rows for; create the table if missing.

        A partition keeps its old rows until the job has written all new ones.

        Partition columns go last, in ``partition_by`` order, as the table stores them.
        ``cluster`` gathers each partition's rows into one task first, which writes
        one file per partition instead of one per task; use it only where a
        partition is small (for example one ranking date).
        """
        others = [c for c in df.columns if c not in partition_by]
        ordered = df.select(*others, *partition_by)
        if cluster:
            ordered = ordered.repartition(*partition_by)
        self.create(name, ordered.schema, partition_by)
        key = "spark.sql.sources.partitionOverwriteMode"
        conf = ordered.sparkSession.conf  # rows of a micro-batch have a session of their own
        previous = conf.get(key, None)
        conf.set(key, "dynamic")
        try:
            ordered.write.insertInto(self.qualified(name), overwrite=True)
        finally:
            if previous is None:
                conf.unset(key)
            else:
                conf.set(key, previous)
        return self.read(name)

    def replace_partition(self, df: DataFrame, name: str, column: str, value: object) -> DataFrame:
        """Replace the partition ``column = value`` by ``df``, which may hold no row; create the table if missing.

        ``df`` has the other columns; ``value`` is an integer, a date or a text.
        Its first row is computed beforehand: only for an empty ``df`` are the old
        rows removed at once, otherwise they stay until all new ones are written.
        """
        others = [c for c in df.columns if c != column]
        self.create(name, df.select(*others).schema.add(column, _TYPES[type(value)]), [column])
        if not df.isEmpty():
            kind = _TYPES[type(value)]
            return self.replace_partitions(df.select(*others, F.lit(value).cast(kind).alias(column)), name, [column])
        literal = str(value) if isinstance(value, int) else "'" + str(value).replace("'", "''") + "'"
        view = f"_{name}_{uuid.uuid4().hex}"
        df.createOrReplaceTempView(view)
        columns = ", ".join(f"`{c}`" for c in others)
        try:
            df.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION (`{column}` = {literal}) "
                f"SELECT {columns} FROM {view}"
            )
        finally:
            df.sparkSession.catalog.dropTempView(view)
        return self.read(name)

    def replace_values(self, df: DataFrame, name: str, column: str, values: Collection[object]) -> DataFrame:
        """Replace the partitions of all ``values`` of ``column``; those without rows in ``df`` are emptied.

        ``df`` is read twice and so should be stored.  Each partition is written as one file.
        """
        self.replace_partitions(df, name, [column], cluster=True)
        filled = {row[0] for row in df.select(column).distinct().collect()}
        stored = {row[0] for row in self.read(name).select(column).distinct().collect()}
        for value in sorted(stored.intersection(values) - filled):
            self.replace_partition(df.drop(column).limit(0), name, column, value)
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append ``df``; the table is created from ``df``'s schema when missing."""
        if self.exists(name):
            df.select(*self.read(name).columns).write.insertInto(self.qualified(name))
        else:
            (
                df.write.mode("append").format("parquet").option("path", self.path(name))
                .saveAsTable(self.qualified(name))
            )
        return self.read(name)

    def materialize(self, df: DataFrame, name: str, mode: str = "ignore") -> DataFrame:
        """Store ``df`` once: ``ignore`` keeps an existing table, ``errorifexists`` raises."""
        if mode not in MATERIALIZE_MODES:
            raise ValueError(f"mode must be one of {MATERIALIZE_MODES}, not {mode!r}")
        self.exists(name)
        (
            df.write.mode(mode).format("parquet").option("path", self.path(name))
            .saveAsTable(self.qualified(name))
        )
        return self.read(name)

    def drop(self, name: str) -> None:
        """Forget a table in the catalog; its files stay where they are."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")


def dated_name(base: str, as_of: str) -> str:
    """Table name carrying a date, e.g. ``city_rank_20210331`` for ``2021-03-31``."""
    digits = re.sub(r"[^0-9]", "", as_of)
    if len(digits) != 8:
        raise ValueError(f"as_of must be a yyyy-MM-dd date, not {as_of!r}")
    return f"{_check_name(base)}_{digits}"
