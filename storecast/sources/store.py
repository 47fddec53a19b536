"""Published tables: each new version is written in full, then switched in.

A :class:`TableStore` keeps each target table as immutable Parquet versions
under ``<root>/<table>/<version>``.  A load writes the complete new version
first and only then points the catalog table at it (``ALTER TABLE ... SET
LOCATION``), so a failed or interrupted write leaves readers on the old
version.  This assumes a single writer per table and rewrites the whole
table on every publish; it is not a transaction log.

Staging, quarantine and audit tables live beside the targets:
``<root>/_staging/<table>`` is overwritten by each batch write,
``<root>/_quarantine/<table>`` and ``<root>/_audit/<name>`` are appended to.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SAFE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned target tables under a shared folder, registered in a catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str = "storecast",
                 rows_per_file: int = 5_000_000):
        if not _SAFE.match(database):
            raise ValueError(f"unsafe database name: {database!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        # Caps file size in published versions: a task holding a large
        # slice of the sorted table writes it as several consecutive files.
        self.rows_per_file = rows_per_file
        # Rows written by the latest publish of each table, observed during
        # the write itself rather than counted by a second job.
        self.rows_written: dict[str, int] = {}

    # ---------------------------------------------------------------- paths

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def staging_dir(self, table: str) -> str:
        return f"{self.root}/_staging/{table}"

    def quarantine_dir(self, table: str) -> str:
        return f"{self.root}/_quarantine/{table}"

    def audit_dir(self, name: str) -> str:
        return f"{self.root}/_audit/{name}"

    def qualified(self, table: str) -> str:
        if not _SAFE.match(table):
            raise ValueError(f"unsafe table name: {table!r}")
        return f"{self.database}.{table}"

    # --------------------------------------------------------------- tables

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def current(self, table: str) -> DataFrame:
        """The published version of ``table``."""
        return self.spark.table(self.qualified(table))

    def current_location(self, table: str) -> str | None:
        if not self.exists(table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        return None

    def create_if_absent(self, table: str, schema: T.StructType) -> None:
        """Register an empty first version of ``table`` if the catalog lacks it."""
        self._create_database()
        if self.exists(table):
            return
        empty = self.spark.createDataFrame([], schema)
        self._register(table, self._write_version(table, empty, []))

    @property
    def staging_database(self) -> str:
        """The database of the staging tables, which show what :meth:`stage` wrote last."""
        return f"{self.database}_staging"

    def create_staging_tables(self, tables: dict[str, T.StructType], replace: bool = False) -> None:
        """Register an empty staging table for every table of ``tables`` that has none; with ``replace``, for all."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.staging_database} "
                       f"LOCATION '{self.root}/_catalog/{self.staging_database}.db'")
        for name, schema in tables.items():
            known = self.spark.catalog.tableExists(f"{self.staging_database}.{name}")
            if replace or not known:
                self.stage(name, self.spark.createDataFrame([], schema))
            if not known:
                self.spark.catalog.createTable(f"{self.staging_database}.{name}", self.staging_dir(name), "parquet", schema)

    def create_tables(self, tables: dict[str, T.StructType], replace: bool = False) -> None:
        """Register every table of ``tables`` (name to schema) with an empty first version.

        With ``replace`` an existing table is switched to a new, empty
        version; its earlier versions stay on storage untouched.
        """
        for name, schema in tables.items():
            if replace and self.exists(name):
                self.publish(name, self.spark.createDataFrame([], schema), [])
            else:
                self.create_if_absent(name, schema)

    def publish(self, table: str, df: DataFrame, sort_cols: list[str],
                version: str | None = None,
                before_switch: Callable[[], None] | None = None) -> DataFrame:
        """Write ``df`` as a new version sorted by ``sort_cols``, then switch to it.

        ``before_switch`` runs between the two; if it fails, the table stays
        as it was.

        ``version`` names the version folder; a stream passes one derived
        from its batch id, so a replayed batch rewrites the same folder
        instead of adding another.  Returns the new version read back from
        its own folder, so later readers see exactly what was written.
        """
        self._create_database()
        path = self._write_version(table, df, sort_cols, version)
        if before_switch is not None:
            before_switch()
        self._register(table, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _create_database(self) -> None:
        # The database folder lives with the store, not in the session's
        # default warehouse folder.
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} "
                       f"LOCATION '{self.root}/_catalog/{self.database}.db'")

    def version_path(self, table: str, version: str) -> str:
        return f"{self.table_dir(table)}/{version}"

    def _write_version(self, table: str, df: DataFrame, sort_cols: list[str],
                       version: str | None = None) -> str:
        path = self.version_path(table, version or _new_version())
        # A global sort range-partitions the rows, so each file covers a
        # narrow slice of sort_cols and Parquet statistics prune scans.
        out = df.orderBy(*sort_cols) if sort_cols else df
        # Observed above the sort, so the sampling job of the range
        # partitioning is not counted.
        written = Observation(f"publish_{table}")
        out = out.observe(written, F.count(F.lit(1)).alias("rows"))
        (out.write.mode("overwrite" if version else "errorifexists")
         .option("maxRecordsPerFile", self.rows_per_file).parquet(path))
        self.rows_written[table] = int(written.get["rows"])
        return path

    def _register(self, table: str, path: str) -> None:
        name = self.qualified(table)
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    # --------------------------------------------------- staging and logs

    def stage(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the staging copy of ``table`` with ``df`` and read it back.

        Reading the staged copy cuts the lineage: the merge that follows
        never re-runs parsing or validation, even when a task is retried.
        """
        path = self.staging_dir(table)
        df.write.mode("overwrite").parquet(path)
        if self.spark.catalog.tableExists(f"{self.staging_database}.{table}"):
            self.spark.catalog.refreshTable(f"{self.staging_database}.{table}")
        return self.spark.read.schema(df.schema).parquet(path)

    def quarantine(self, table: str, df: DataFrame, part: str | None = None) -> None:
        """Set rows aside; with ``part`` (``key=value``) that part is replaced, not appended."""
        self._log(self.quarantine_dir(table), df, part)

    def append_audit(self, name: str, df: DataFrame, part: str | None = None) -> None:
        """Append audit rows; with ``part`` (``key=value``) that part is replaced."""
        self._log(self.audit_dir(name), df, part)

    @staticmethod
    def _log(path: str, df: DataFrame, part: str | None) -> None:
        if part is None:
            df.write.mode("append").parquet(path)
        else:
            df.write.mode("overwrite").parquet(f"{path}/{part}")

    # ------------------------------------------------------ stream commits

    def commit_dir(self, table: str) -> str:
        return f"{self.root}/_commits/{table}"

    def record_commit(self, table: str, first: int, last: int, version: str) -> None:
        """Note that the stream batches ``first`` to ``last`` are in ``version`` of ``table``."""
        rows = self.spark.range(first, last + 1, numPartitions=1).select(F.col("id").alias("batch_id"), F.lit(version).alias("version"))
        rows.write.mode("overwrite").parquet(f"{self.commit_dir(table)}/batch={int(last)}")

    def last_commit(self, table: str, before: int = 1 << 62) -> Row | None:
        """The latest published stream batch before the batch ``before``, if any: its ``batch_id`` and ``version``."""
        try:
            commits = self.spark.read.schema("batch_id long, version string").parquet(
                self.commit_dir(table))
        except AnalysisException:
            return None
        return (commits.where(commits["batch_id"] < int(before))
                .orderBy(commits["batch_id"].desc()).select("batch_id", "version").first())

    def version_before(self, table: str, batch_id: int) -> DataFrame | None:
        """The version published by the latest stream batch before ``batch_id``, if any.

        A replayed batch therefore always starts from the same input version,
        even if its earlier attempt already published.
        """
        row = self.last_commit(table, batch_id)
        return None if row is None else self.spark.read.parquet(self.version_path(table, row["version"]))

    def read_audit(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.audit_dir(name))

    def read_quarantine(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_dir(table))
