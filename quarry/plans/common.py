"""Helpers shared by the jobs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from quarry.sources.store import Store, lasting_scope, scope_for
from quarry.sources.tables import RAW_TABLES, table_path


def source_id(data_dir: str) -> str:
    """A stable name for a data folder: local paths are made absolute, URIs kept as given."""
    if "://" in data_dir or data_dir.startswith("file:"):
        return data_dir.rstrip("/")
    return os.path.abspath(data_dir)


def input_files(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Number, bytes and change time of each raw table's files, which tell whether an input has changed."""
    found = []
    for name in RAW_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        if files.exists(path):
            total = files.getContentSummary(path)
            found.append((name, total.getFileCount(), total.getLength(), files.getFileStatus(path).getModificationTime()))
    return found


def source_scope(spark: SparkSession, namespace: str, data_dir: str, *params: object) -> str:
    """Scope of a job's stored tables: its namespace, its inputs as they are now, its parameters and the code."""
    return scope_for(namespace, source_id(data_dir), input_files(spark, data_dir), *params)


def lasting_store(spark: SparkSession, store_root: str | None, namespace: str, data_dir: str,
                  target: str | None = None) -> Store:
    """Where merged tables live. Batches from several folders meet if they name one ``target``; by default each
    data folder has tables of its own."""
    return Store(spark, store_root, namespace, lasting_scope(namespace, target or source_id(data_dir)))
