"""Session settings and shared run-level helpers.

All time arithmetic in the package treats zone-less timestamps as UTC, so
every job pins the session zone.  Scratch and snapshot folders live under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), which a session
must name when it starts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# The run clock of every job: one instant, taken before reading.
AS_OF = dt.datetime(2021, 6, 1, 0, 0, 0)

# Rows reach Python workers in batches of at most so many bytes, as 10,000 long texts take much memory on either side.
BATCH_BYTES = 4 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin UTC, keep adaptive execution (coalescing, skew joins) on, and make
    sure reliable checkpoints have a folder and batches for Python stay small."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def persist_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    Used to cut lineage between iterative rounds and to make a written
    snapshot the only thing later steps read, so a lost executor never
    recomputes a long plan.
    """
    df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path)
