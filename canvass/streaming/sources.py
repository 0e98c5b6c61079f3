"""Streaming reads of append-only tables and versioned state for foreachBatch sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from canvass.session import configure_session
from canvass.sources.sinks import committed_versions, version_path


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_streams(spark: SparkSession) -> SparkSession:
    """Session settings for streams that remember every key: state lies on
    disk instead of in executor memory, and a batch writes only its changes."""
    configure_session(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return spark


def stream_table(spark: SparkSession, location: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as an append-only stream of its files.

    ``location`` is the table's folder; a single-file table is read through
    its parent folder with a file-name filter, so files added beside it
    later are not picked up by mistake.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = location.rstrip("/")
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def previous_version(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The newest committed version written by a batch before ``batch_id``.

    A replayed batch therefore always starts from the state its first
    attempt started from, which makes each batch's write idempotent.
    """
    earlier = [v for v in committed_versions(spark, root) if v < batch_id + 1]
    return version_path(root, earlier[-1]) if earlier else None


def batch_version(root: str, batch_id: int) -> str:
    """Versions are numbered batch id + 1 so that version 0 never exists."""
    return version_path(root, batch_id + 1)


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None
