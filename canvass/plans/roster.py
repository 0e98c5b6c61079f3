"""Roster-sync jobs over hubs, events, signups and rosters in ``data_dir``."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import roster as ops
from canvass.schemas import HUB_ERROR_LOG, HUBS, ROSTER_SHEET
from canvass.session import AS_OF, configure_session, new_work_dir
from canvass.sources.folders import RunFolders
from canvass.sources.sheets import parse_sheets, read_sheets, select_sources, sheet_files, sheet_to_table
from canvass.sources.sinks import append_log, latest_snapshot, read_log, write_snapshot
from canvass.sources.tables import read_table

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, data_dir: str):
    configure_session(spark)
    return (
        read_table(spark, data_dir, "hubs"),
        read_table(spark, data_dir, "hub_events"),
        read_table(spark, data_dir, "participations"),
    )


def load_hubs(spark: SparkSession, location: str) -> DataFrame:
    """The hub registry, read from its exported sheet: one row per hub below a header row."""
    return sheet_to_table(read_sheets(spark, location), 1, HUBS).where("hub_name IS NOT NULL").select(*HUBS.fieldNames())


def load_rosters(spark: SparkSession, registry_location: str, rosters_location: str) -> DataFrame:
    """Every registered hub's roster, read from the exported sheets.

    The registry is read first; of the sheets in ``rosters_location``, named by
    spreadsheet id, only those that it lists are opened.  ``row_no`` is the row's
    position in its sheet.  Cells are typed by position: empty cells, and cells
    that don't read as their column's type, are NULL.
    """
    configure_session(spark)
    registry = load_hubs(spark, registry_location).select(F.col("spreadsheet_id").alias("source_id"), F.col("hub_name").alias("hub"))
    listed = select_sources(sheet_files(spark, rosters_location), registry.select("source_id").distinct())
    grid = select_sources(parse_sheets(listed), registry)
    return sheet_to_table(grid, ops.FIRST_DATA_ROW - 1, ROSTER_SHEET, ("hub", "row_no"))


def _signups(spark: SparkSession, data_dir: str) -> DataFrame:
    hubs, events, parts = _inputs(spark, data_dir)
    return ops.latest_signups(ops.hub_participations(parts, events, hubs))


def hub_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    hubs, events, parts = _inputs(spark, data_dir)
    return ops.hub_participations(parts, events, hubs)


def latest_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signups(spark, data_dir)


def attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.attendance_summary(_signups(spark, data_dir), AS_OF)


def member_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.member_statuses(attendance_summary(spark, data_dir), AS_OF)


def roster_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.roster_refresh(read_table(spark, data_dir, "roster"), member_statuses(spark, data_dir))


def new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.new_members(attendance_summary(spark, data_dir), read_table(spark, data_dir, "roster"))


def hubs_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    hubs, _, _ = _inputs(spark, data_dir)
    return ops.hubs_without_events(hubs, _signups(spark, data_dir), AS_OF)


def run_roster_sync(
    spark: SparkSession, hubs: DataFrame, events: DataFrame, participations: DataFrame,
    roster: DataFrame, folders: RunFolders, as_of: dt.datetime = AS_OF, summary: DataFrame | None = None,
) -> tuple[str, int]:
    """One production run: write the new roster as the next snapshot version,
    then append the hub error rows.  Returns (snapshot path, errored hubs).

    A stop before the snapshot commits leaves the previous version current;
    rerunning recomputes the same snapshot from the same inputs.  ``summary``
    is the member summary of these signups, where there is one already.
    """
    new_roster, errors = ops.sync_rosters(hubs, events, participations, roster, as_of, summary)
    path = write_snapshot(new_roster, folders.roster)
    errors = errors.cache()
    errored = errors.count()
    append_log(errors, folders.hub_errors)
    errors.unpersist()
    log.info("roster sync wrote %s; %d errored hubs", path, errored)
    return path, errored


def roster_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily roster sync into a fresh run folder and return the new roster."""
    hubs, events, parts = _inputs(spark, data_dir)
    folders = RunFolders(new_work_dir(spark, "roster-sync"))
    path, _ = run_roster_sync(spark, hubs, events, parts, read_table(spark, data_dir, "roster"), folders)
    return spark.read.parquet(path)


def _same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often.

    Rows are compared by 128 bits of hashes, so that no whole row is shuffled.
    """
    def counted(df: DataFrame, n: int) -> DataFrame:
        cols = [F.col(c) for c in one.columns]
        # A null leaves a hash as it was, so the places of nulls are hashed too.
        nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cols])
        return df.select(
            F.xxhash64(nulls, *cols).alias("h"), F.xxhash64(F.lit("other"), *cols, nulls).alias("g"), F.lit(n).alias("n"))

    return counted(one, 1).unionByName(counted(other, -1)).groupBy("h", "g").agg(F.sum("n").alias("n")).where("n <> 0").isEmpty()


def roster_sync_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the sync on its own output at one ``as_of`` until nothing changes.

    Each round's roster is a written snapshot, so rounds never stack lineage.
    The signups stay the same, so they are summarised once for all rounds.
    A roster that comes back after having changed would do so forever; that
    fails the job.
    """
    hubs, events, parts = _inputs(spark, data_dir)
    folders = RunFolders(new_work_dir(spark, "roster-stable"))
    current = read_table(spark, data_dir, "roster")
    summary = ops.member_summary(hubs, events, parts)
    rounds, seen = 0, set()
    while True:
        rounds += 1
        path, _ = run_roster_sync(spark, hubs, events, parts, current, folders, summary=summary)
        nxt = spark.read.parquet(path)
        changed = not _same_rows(nxt, current)
        current = nxt
        if not changed:
            break
        digest = tuple(nxt.agg(F.count("*"), F.sum(F.xxhash64(*nxt.columns).cast("decimal(38,0)"))).first())
        if digest in seen:
            raise RuntimeError(f"round {rounds} brought back an earlier roster; the sync will not settle")
        seen.add(digest)
    return current.withColumn("rounds", F.lit(rounds).cast("int"))


def hub_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    hubs, events, parts = _inputs(spark, data_dir)
    new_roster, _ = ops.sync_rosters(hubs, events, parts, read_table(spark, data_dir, "roster"), AS_OF)
    return ops.hub_status_counts(new_roster)


def event_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, events, parts = _inputs(spark, data_dir)
    return ops.event_attendance(parts, events)


def approx_distinct_attendees_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_attendees_by_hub(_signups(spark, data_dir))


def signup_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    signups = _signups(spark, data_dir)
    return ops.signup_trend_by_month(signups, ops.attendance_summary(signups, AS_OF))


def roster_master_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return ops.roster_master_overlap(
        read_table(spark, data_dir, "roster"), read_table(spark, data_dir, "master_contacts")
    )


def latest_roster(spark: SparkSession, folders: RunFolders) -> DataFrame | None:
    path = latest_snapshot(spark, folders.roster)
    return spark.read.parquet(path) if path else None


def read_hub_errors(spark: SparkSession, folders: RunFolders) -> DataFrame:
    return read_log(spark, folders.hub_errors, HUB_ERROR_LOG)


def hub_event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hub_event_calendar(_signups(spark, data_dir))


def hub_growth_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hub_growth_funnel(member_statuses(spark, data_dir))


def member_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.member_status_history(hub_participations(spark, data_dir), AS_OF)
