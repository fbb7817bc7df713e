"""Named result tables on shared storage.

A :class:`Store` keeps tables as files under ``root/namespace/scope`` and registers each one in the
session catalog as ``namespace.name`` (an external table: the catalog entry points at the files,
nothing is copied). The scope separates results of different inputs, parameters or code.

Every build is written by Spark to a folder of its own, which counts once Spark's commit has left its ``_SUCCESS``
marker there, and which nothing overwrites. Readers take the newest complete one, so a stopped run
leaves nothing that counts. Merges read the newest build and write the next. Runs that merge into one table
have to take turns, as the scheduler or a table format with transactions arranges; builds of other tables may run side by side.
"""

from __future__ import annotations

import hashlib
import pathlib
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import prepare_session

LEDGER_SCHEMA = "kind string, entry string, version string, at timestamp"

_PACKAGE_DIR = pathlib.Path(__file__).resolve().parent.parent
_RESULT_CODE = ("functions", "operators", "plans", "sources")  # what stored tables are computed with


def code_fingerprint() -> str:
    """Hash of the source of jobs and operators, so stored results are rebuilt when the code changes."""
    digest = hashlib.sha1()
    for path in sorted(p for folder in _RESULT_CODE for p in (_PACKAGE_DIR / folder).glob("*.py")):
        digest.update(path.relative_to(_PACKAGE_DIR).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def scope_for(*parts: object) -> str:
    """A short token naming one set of inputs and parameters together with the code version."""
    digest = hashlib.sha1(code_fingerprint().encode())
    for part in parts:
        digest.update(b"\x00" + repr(part).encode())
    return digest.hexdigest()[:12]


def lasting_scope(*parts: object) -> str:
    """A token for tables that outlive changes of the code and of the input files."""
    return "kept-" + hashlib.sha1(repr(parts).encode()).hexdigest()[:12]


def default_root(spark: SparkSession) -> str:
    """Tables go under the session's warehouse folder unless a root is given."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/quarry"


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> str:
    """Use the cluster's checkpoint folder; only when none is configured, one under ``root``."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{root.rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


# Catalog names this process has pointed at a path, per session.
_REGISTERED: dict[tuple[int, str], str] = {}


def _missing_path(error: AnalysisException) -> bool:
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Make the folders of a partitioned external table visible to reads by name."""
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)


class Store:
    """Tables of one namespace and scope under a storage root."""

    def __init__(self, spark: SparkSession, root: str | None, namespace: str, scope: str = "main"):
        self.spark = prepare_session(spark)
        self.root = (root or default_root(spark)).rstrip("/")
        self.namespace = namespace
        self.scope = scope
        self.base = f"{self.root}/{namespace}/{scope}"
        self._ledger_cache: list | None = None

    # -- tables -------------------------------------------------------------------------------

    def path(self, name: str) -> str:
        """The folder that holds the builds of ``name``."""
        return f"{self.base}/{name}"

    def table_name(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def _file(self, path: str):
        """A Hadoop path and its file system."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def new_folder(self, name: str) -> str:
        """A folder for one build, which no other run uses; later ones sort last."""
        return f"{self.path(name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def location(self, name: str) -> str | None:
        """The newest complete build of ``name``; one without data files doesn't count."""
        marker, files = self._file(f"{self.path(name)}/*/_SUCCESS")
        for found in sorted((f.getPath().getParent() for f in files.globStatus(marker) or []), key=str, reverse=True):
            if any(not f.getPath().getName().startswith(("_", ".")) for f in files.listStatus(found)):
                return found.toString()
        return None

    def save(self, df: DataFrame, name: str, fmt: str = "parquet", partition_by: Iterable[str] | None = None,
             options: dict | None = None) -> DataFrame:
        """Write ``df`` as the new content of ``name`` and register it; returns the stored rows."""
        target = self.new_folder(name)
        writer = df.write.format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        if self.location(name) is None:  # an empty partitioned table has no files to register
            return self.spark.createDataFrame([], df.schema)
        self.register(name, target, fmt, options)
        return self.spark.read.format(fmt).schema(df.schema).options(**(options or {})).load(target)

    def create(self, df: DataFrame, name: str) -> DataFrame:
        """Write a new table; fails when one of that name exists. A failed write leaves none."""
        if self.committed(name):
            raise FileExistsError(f"{self.table_name(name)} exists")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`")
        df.write.format("parquet").mode("errorifexists").option("path", self.new_folder(name)).saveAsTable(self.table_name(name))
        return self.spark.table(self.table_name(name))

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        found = self.location(name)
        if found is None:
            raise FileNotFoundError(f"{self.table_name(name)} has no complete build")
        return self.spark.read.format(fmt).load(found)

    def register(self, name: str, path: str, fmt: str = "parquet", options: dict | None = None,
                 schema=None) -> None:
        """Point catalog name ``namespace.name`` at ``path`` without copying the data."""
        full = self.table_name(name)
        key = (id(self.spark), full)
        if _REGISTERED.get(key) == path and self.spark.catalog.tableExists(full):
            self.spark.sql(f"REFRESH TABLE {full}")
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`")
        for attempts_left in reversed(range(10)):
            try:
                if self.spark.catalog.tableExists(full):
                    # Only an external table's catalog entry is replaced; dropping a managed table
                    # would delete data this store did not write.
                    if self.spark.catalog.getTable(full).tableType != "EXTERNAL":
                        raise ValueError(f"{full} exists and is not an external table")
                    self.spark.sql(f"DROP TABLE IF EXISTS {full}")
                self.spark.catalog.createTable(full, path=path, source=fmt, schema=schema, **(options or {}))
                recover_partitions(self.spark, full)
                break
            except AnalysisException as error:
                # Another run registers the same name just now; either entry is right.
                if error.getCondition() not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND") or not attempts_left:
                    raise
        _REGISTERED[key] = path

    def committed(self, name: str) -> bool:
        """True when a build of ``name`` is complete."""
        return self.location(name) is not None

    def register_view(self, name: str, path: str, condition: str, fmt: str = "parquet") -> DataFrame:
        """Name a filtered slice of stored files (for example one partition) as view ``namespace.name``."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`")
        source = path.replace("`", "``")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(name)} AS "
                       f"SELECT * FROM {fmt}.`{source}` WHERE {condition}")
        return self.spark.table(self.table_name(name))

    # -- ledger -------------------------------------------------------------------------------

    @property
    def ledger_path(self) -> str:
        return f"{self.base}/_ledger"

    def _ledger_rows(self) -> list:
        if self._ledger_cache is None:
            try:
                rows = self.spark.read.schema(LEDGER_SCHEMA).json(f"{self.ledger_path}/*").collect()
            except AnalysisException as error:
                if not _missing_path(error):
                    raise
                rows = []
            self._ledger_cache = sorted(rows, key=lambda r: r["at"])
        return self._ledger_cache

    def record(self, kind: str, entries: Iterable[str], version: str | None = None) -> None:
        """Append ledger rows of one kind in one committed write."""
        self.record_rows([(kind, entry, version) for entry in entries])

    def record_rows(self, rows: list[tuple[str, str, str | None]]) -> None:
        """Append (kind, entry, version) rows in one committed write: all or none become visible."""
        if not rows:
            return
        frame = self.spark.createDataFrame(rows, "kind string, entry string, version string")
        frame = frame.withColumn("at", F.current_timestamp())
        frame.coalesce(1).write.json(f"{self.ledger_path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        self._ledger_cache = None

    def recorded(self, kind: str) -> dict[str, str | None]:
        """Entries of ``kind`` with the version of their latest row."""
        latest: dict[str, str | None] = {}
        for row in self._ledger_rows():
            if row["kind"] == kind:
                latest[row["entry"]] = row["version"]
        return latest

    # -- stages, merges and appends ------------------------------------------------------------

    def stage(self, name: str, build: Callable[[], DataFrame], fmt: str = "parquet",
              partition_by: Iterable[str] | None = None) -> DataFrame:
        """Build and store ``name`` unless a complete build exists.

        The scope names the input files, so builds are equal and any complete one will do; runs that
        build side by side don't disturb each other, and a stopped run leaves nothing that counts.
        """
        found = self.location(name)
        if found is None:
            return self.save(build(), name, fmt=fmt, partition_by=partition_by)
        self.register(name, found, fmt)
        return self.spark.read.format(fmt).load(found)

    def merge(self, name: str, combine: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Replace ``name`` by ``combine`` of its current rows (None at first)."""
        return self.save(combine(self.read(name) if self.committed(name) else None), name)

    def replace_partitions(self, df: DataFrame, name: str, partition_by: Iterable[str]) -> DataFrame:
        """Write ``df`` over the partitions it has rows for; the others stay as they are."""
        target = f"{self.path(name)}/partitions"
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(target)
        self.register(name, target)
        recover_partitions(self.spark, self.table_name(name))
        return self.spark.table(self.table_name(name))
