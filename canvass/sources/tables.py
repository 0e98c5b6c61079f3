"""Table scans with declared schemas, and size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.schemas import TABLES


def scan_table(spark: SparkSession, location: str, schema=None) -> DataFrame:
    """Read one Parquet table with a declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    plan above is declarative; nothing here forces a full read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (one ``<name>.parquet`` under ``data_dir``)."""
    return scan_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", TABLES[name])


# Dimension tables (hubs, sheet registry, templates) stay far below this.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       bound: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast only after proving the side has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, of ``bound`` when given (a
    table with at least as many rows as ``df``, such as the registry a
    per-source table derives from), else of ``df`` itself.  A larger side
    is returned unhinted, so the planner falls back to a shuffled join.
    """
    probe = bound if bound is not None else df
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
