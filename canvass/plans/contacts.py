"""Contact-consolidation jobs over the sheet registry, sheet grid and master list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.time import date_literal
from canvass.operators import contacts as ops
from canvass.operators.identity import contact_identity_clusters as identity_clusters
from canvass.schemas import LEDGER
from canvass.session import AS_OF, configure_session, new_work_dir
from canvass.sources.folders import RunFolders
from canvass.sources.sinks import append_log, latest_snapshot, path_exists, write_snapshot
from canvass.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    configure_session(spark)
    return (
        read_table(spark, data_dir, "sheet_sources"),
        read_table(spark, data_dir, "sheet_rows"),
        read_table(spark, data_dir, "master_contacts"),
    )


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return empty_ledger(spark)
    return spark.read.schema(LEDGER).parquet(path)


def _batch(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    registry, grid, master = _inputs(spark, data_dir)
    return ops.consolidate_contacts(registry, grid, master, empty_ledger(spark), AS_OF)


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    registry, grid, _ = _inputs(spark, data_dir)
    return ops.resolve_columns(registry, grid)


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    registry, grid, _ = _inputs(spark, data_dir)
    return ops.validate_sources(registry, grid).select("source_id", "source_order", "valid", "errors")


def source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    registry, grid, _ = _inputs(spark, data_dir)
    return ops.source_status(ops.validate_sources(registry, grid), AS_OF)


def conform_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    registry, grid = read_table(spark, data_dir, "sheet_sources"), read_table(spark, data_dir, "sheet_rows")
    return ops.conform_contacts(grid, ops.validate_sources(registry, grid), bound=registry)


def pending_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pending_contacts(conform_contacts(spark, data_dir), empty_ledger(spark))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending rows matched and classified: what patching and merging start from."""
    master = read_table(spark, data_dir, "master_contacts")
    return ops.classify_contacts(ops.match_contacts(pending_contacts(spark, data_dir).checkpoint(), master)).checkpoint()


def match_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    master = read_table(spark, data_dir, "master_contacts")
    return ops.match_contacts(pending_contacts(spark, data_dir).checkpoint(), master).select(
        "source_id", "row_no", "email", "phone", "email_row", "phone_row")


def classify_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classified(spark, data_dir).select("source_id", "row_no", "action", "conflict")


def dedupe_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_inserts(_classified(spark, data_dir)).select("source_id", "row_no", "kept")


def patch_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.patch_contacts(read_table(spark, data_dir, "master_contacts"), _classified(spark, data_dir))


def merge_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.merge_contacts(ops.dedupe_inserts(_classified(spark, data_dir)), read_table(spark, data_dir, "master_contacts"))


def mark_synced(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = _classified(spark, data_dir)
    return ops.mark_synced(ops.attach_kept(classified, ops.dedupe_inserts(classified)), AS_OF)


def classification_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _batch(spark, data_dir)
    return ops.classification_counts_by_source(b["validation"], b["decided"])


def master_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, master = _inputs(spark, data_dir)
    return ops.master_duplicate_keys(master)


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_clusters(read_table(spark, data_dir, "master_contacts"), conform_contacts(spark, data_dir))


def run_consolidation(
    spark: SparkSession, registry: DataFrame, grid: DataFrame, initial_master: DataFrame,
    folders: RunFolders, as_of: dt.datetime = AS_OF,
) -> dict[str, object]:
    """One production run against the latest master snapshot and the ledger.

    Order of writes: source statuses, then the new master snapshot, then the
    ledger rows.  If a run stops after the snapshot but before the ledger,
    the rerun reads the new master, where the rows it inserted now match, so
    nothing is inserted twice.
    """
    current = latest_snapshot(spark, folders.master)
    master = spark.read.parquet(current) if current else initial_master
    ledger = read_ledger(spark, folders.ledger)
    batch = ops.consolidate_contacts(registry, grid, master, ledger, as_of)
    write_snapshot(batch["status"], folders.source_status)
    master_path = write_snapshot(batch["master"].select(*ops.MASTER_COLUMNS), folders.master)
    append_log(batch["ledger_rows"], folders.ledger, cluster_by="source_id", sort_by="row_no")
    return {"master_path": master_path, "batch": batch}


def contact_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one consolidation into a fresh run folder and return the new master list."""
    registry, grid, master = _inputs(spark, data_dir)
    folders = RunFolders(new_work_dir(spark, "consolidation"))
    result = run_consolidation(spark, registry, grid, master, folders)
    return spark.read.parquet(result["master_path"])


def run_until_drained(
    spark: SparkSession, registry: DataFrame, grid: DataFrame, initial_master: DataFrame,
    folders: RunFolders, as_of: dt.datetime = AS_OF,
) -> tuple[str, int]:
    """Consolidate until no source row is pending: (path of the new master list, rounds run).

    The first round reads the sheets; the others work on the rows that it held
    back.  Their outcome is one more master snapshot, and then one more entry in
    the ledger, so a run that stops in between is simply started again.
    """
    result = run_consolidation(spark, registry, grid, initial_master, folders, as_of)
    batch = result["batch"]
    batch["validation"].unpersist()
    held = ops.held_back(batch["decided"]).checkpoint()
    if held.isEmpty():
        return result["master_path"], 1
    master, rounds = ops.drain_held(spark.read.parquet(result["master_path"]), held)
    path = write_snapshot(master.select(*ops.MASTER_COLUMNS), folders.master)
    append_log(held.select("source_id", "row_no", date_literal(as_of).alias("synced_date")), folders.ledger,
               cluster_by="source_id", sort_by="row_no")
    return path, rounds + 1


def consolidation_until_drained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the consolidation until no source row is pending; ``rounds`` is the number of runs."""
    folders = RunFolders(new_work_dir(spark, "consolidation-drain"))
    path, rounds = run_until_drained(spark, *_inputs(spark, data_dir), folders)
    return spark.read.parquet(path).withColumn("rounds", F.lit(rounds).cast("int"))
