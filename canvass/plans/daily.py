"""The daily hub run: sync every roster, then subscribe new contacts to the CRM.

Attendees whom the roster sync appends may have signed up long before the hub's
last CRM sync, so their join date alone would never send them.  They stay on
record as unsent until they are delivered.  Everything that one run writes has
the number of its roster version:

1. the unsent members, those of a run that stopped before delivery included;
2. the new roster, which makes that record count;
3. the CRM outbox, and the delivery results, which settle it.

A run that stops anywhere is simply started again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import roster as roster_ops
from canvass.operators.crm import OUTBOX_COLUMNS
from canvass.plans.crm import run_crm_sync
from canvass.session import AS_OF, configure_session, new_work_dir
from canvass.sources.folders import RunFolders
from canvass.sources.senders import dry_run_sender
from canvass.sources.sinks import append_log, committed_versions, version_path, write_snapshot
from canvass.sources.tables import read_table


def unsent_members(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """``(hub, row_no)`` of members appended by earlier runs and not delivered yet."""
    rosters = committed_versions(spark, folders.roster)
    if not rosters or rosters[-1] in committed_versions(spark, folders.crm_results):
        return spark.createDataFrame([], "hub string, row_no long")
    return spark.read.parquet(version_path(folders.unsent, rosters[-1]))


def run_hub_day(
    spark: SparkSession, hubs: DataFrame, hub_events: DataFrame, participations: DataFrame, first_roster: DataFrame,
    first_control: DataFrame, folders: RunFolders, send: Callable[[dict], None], as_of: dt.datetime = AS_OF,
    min_interval_s: float = 0.5,
) -> dict[str, str]:
    """One daily run on the newest roster in ``folders``, or on ``first_roster`` if there is none yet.

    Both syncs append their hub errors to one log.  Every hub gets a new mark,
    also when some of its contacts failed.  Returns the paths written.
    """
    versions = committed_versions(spark, folders.roster)
    old = spark.read.parquet(version_path(folders.roster, versions[-1])) if versions else first_roster
    version = versions[-1] + 1 if versions else 1
    synced, idle_hubs = roster_ops.sync_rosters(hubs, hub_events, participations, old, as_of)
    appended = synced.join(old.select("hub", "row_no"), ["hub", "row_no"], "left_anti").select("hub", "row_no")
    unsent_path = write_snapshot(unsent_members(spark, folders).unionByName(appended), folders.unsent, version)
    roster_path = write_snapshot(synced, folders.roster, version)
    append_log(idle_hubs, folders.hub_errors)
    paths = run_crm_sync(
        spark, hubs, spark.read.parquet(roster_path), first_control, folders, send, as_of, min_interval_s,
        unsent=spark.read.parquet(unsent_path), version=version)
    return paths | {"roster": roster_path}


def hub_daily_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rehearse the daily run and return its outbox; ``appended`` marks attendees new to their roster.

    The dry-run sender calls no service, so delivery needs no pauses.
    """
    configure_session(spark)
    tables = [read_table(spark, data_dir, t) for t in ("hubs", "hub_events", "participations", "roster", "sync_control")]
    folders = RunFolders(new_work_dir(spark, "hub-day"))
    paths = run_hub_day(spark, *tables, folders, dry_run_sender("email"), min_interval_s=0)
    return spark.read.parquet(paths["outbox"]).select(*OUTBOX_COLUMNS, "appended")
