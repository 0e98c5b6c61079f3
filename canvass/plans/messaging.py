"""Welcome-message jobs over the sheet grid, registry and templates in ``data_dir``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import messaging as ops
from canvass.session import configure_session, new_work_dir
from canvass.sources.folders import RunFolders
from canvass.sources.senders import dry_run_sender
from canvass.sources.sinks import deliver_outbox, write_snapshot
from canvass.sources.tables import read_table


def _forms(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return ops.form_rows(read_table(spark, data_dir, "sheet_rows"), read_table(spark, data_dir, "sheet_sources"))


def form_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.form_responses(_forms(spark, data_dir))


def latest_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_response(form_responses(spark, data_dir))


def render_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return ops.render_templates(read_table(spark, data_dir, "form_templates"))


def welcome_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The welcome outbox as one lazy plan (no writes)."""
    return ops.welcome_outbox(form_responses(spark, data_dir), read_table(spark, data_dir, "form_templates"))


def run_welcome(
    spark: SparkSession, messages: DataFrame, folders: RunFolders, send: Callable[[dict], None],
    min_interval_s: float = 0.0,
) -> dict[str, str]:
    """Write the outbox, hand each message to ``send`` and write the results once."""
    outbox_path = write_snapshot(messages, folders.welcome_outbox)
    outbox = spark.read.parquet(outbox_path)
    results = deliver_outbox(
        outbox, send, min_interval_s, key_cols=("source_id", "row_no"), pace_col="source_id"
    )
    return {"outbox": outbox_path, "results": write_snapshot(results, folders.welcome_results)}


def welcome_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the welcome job (with the dry-run mail sender) and return its outbox."""
    folders = RunFolders(new_work_dir(spark, "welcome"))
    paths = run_welcome(spark, welcome_messages(spark, data_dir), folders, dry_run_sender("to"))
    return spark.read.parquet(paths["outbox"])
