"""Hub roster sync: attendance history and member status merged into rosters.

All hubs are handled in one plan; the hub is a column, never a loop.  The
plan shuffles participations on the event id (or broadcasts the small
event-to-hub map), then on (hub, signup id) to keep the newest version, and
on (hub, email) to summarise members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canvass.functions.text import normalize_email, normalize_phone
from canvass.functions.time import date_literal, days_since, ntz_literal, render_joined
from canvass.operators.sequence import number_within
from canvass.session import AS_OF, checkpoint_root
from canvass.sources.tables import broadcast_if_small

PARTICIPATION_COLUMNS = [
    "id", "created_date", "user_id", "user__given_name", "user__family_name", "user__email_address",
    "user__phone_number", "status", "timeslot_id", "event_id", "attended", "start_date",
]
ROSTER_COLUMNS = [
    "hub", "row_no", "first_name", "last_name", "email", "phone", "date_joined", "total_signups",
    "total_attendances", "first_signup", "first_attendance", "days_since_last_signup",
    "days_since_last_attendance", "status",
]
ATTENDANCE_COLUMNS = [
    "total_signups", "total_attendances", "first_signup", "first_attendance",
    "days_since_last_signup", "days_since_last_attendance",
]
SUMMARY_COLUMNS = [
    "hub", "email", "first_name", "last_name", "phone", "date_joined", *ATTENDANCE_COLUMNS,
]

# Member statuses, in the order the rules are tried.
HOT_LEAD = "HOT LEAD"
PROSPECTIVE = "Prospective/New Member"
ACTIVE = "Active Member"
INACTIVE = "Inactive Member"
NEVER_INVOLVED = "Never got involved"
STATUS_ERROR = "error"
HOT_LEAD_DAYS = 7
NEW_MEMBER_DAYS = 60
ACTIVE_MIN_SIGNUPS = 2  # more than this many signups
ACTIVE_RECENCY_DAYS = 60
FIRST_DATA_ROW = 4  # rosters carry three header rows

ROSTER_SCRIPT = "mobilize_script"
NO_EVENTS_ERROR = "No mobilize events associated with hub email "


def hub_participations(participations: DataFrame, hub_events: DataFrame, hubs: DataFrame) -> DataFrame:
    """Signup versions tagged with each hub whose email equals the event creator's,
    ignoring case (no trimming).

    Events are matched to hubs first (hubs are a small, size-checked
    broadcast), so the large participations table takes a single equi-join
    against an event-to-hub map; a hot nationwide event is split by adaptive
    skew handling when that map is too big to broadcast.
    """
    hub_map = hub_events.join(
        broadcast_if_small(hubs.select("hub_name", "hub_email")),
        F.lower(F.col("creator__email_address")) == F.lower(F.col("hub_email")),
    ).select(F.col("id").alias("_event_id"), F.col("hub_name").alias("hub"))
    joined = participations.join(hub_map, participations["event_id"] == hub_map["_event_id"])
    return joined.select("hub", *PARTICIPATION_COLUMNS)


def newest_version_key() -> Column:
    """Sort key of a version, greatest = newest: latest created_date (NULL
    lowest), then attended true/false/NULL, then the remaining columns."""
    attended_rank = F.when(F.col("attended"), 2).when(~F.col("attended"), 1).otherwise(0)
    rest = [c for c in PARTICIPATION_COLUMNS if c not in ("id", "created_date", "attended")]
    return F.struct(F.col("created_date"), attended_rank, *[F.col(c) for c in rest])


def latest_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the newest version per ``keys``.

    Planned as an aggregation (``max_by`` over the version key) rather than a
    window, so it combines partially before the shuffle and a key with very
    many versions never lands whole in one task.  Versions with equal keys
    are equal in every column, so which one wins does not matter.
    """
    cols = df.columns
    payload = F.struct(*[F.col(c) for c in cols if c not in keys])
    newest = df.groupBy(*keys).agg(F.max_by(payload, newest_version_key()).alias("_v"))
    return newest.select(*keys, "_v.*").select(*cols)


def latest_signups(hub_parts: DataFrame) -> DataFrame:
    return latest_versions(hub_parts, ["hub", "id"])


def hub_event_calendar(signups: DataFrame) -> DataFrame:
    """Per hub and week (its Monday) of the newest signups' start: events, signups and attendance."""
    return signups.where("start_date IS NOT NULL").groupBy(
        "hub", F.date_trunc("week", "start_date").cast("date").alias("week")).agg(
        F.countDistinct("event_id").alias("events"), F.count("*").alias("signups"), F.count_if("attended").alias("attended"))


def attendance_summary(signups: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per (hub, exact email): names, phone, join time, counts, first dates, recency."""
    attended = F.coalesce(F.col("attended"), F.lit(False))
    attended_start = F.when(attended, F.col("start_date"))
    agg = signups.groupBy("hub", F.col("user__email_address").alias("email")).agg(
        F.max("user__given_name").alias("first_name"),
        F.max("user__family_name").alias("last_name"),
        F.max("user__phone_number").alias("phone"),
        F.min("created_date").alias("date_joined"),
        F.count("*").alias("total_signups"),
        F.count_if(attended).alias("total_attendances"),
        F.min("start_date").alias("_first_start"),
        F.min(attended_start).alias("_first_attended"),
        F.max("start_date").alias("_last_start"),
        F.max(attended_start).alias("_last_attended"),
    )
    return agg.select(
        "hub", "email", "first_name", "last_name", "phone", "date_joined", "total_signups",
        "total_attendances",
        F.to_date("_first_start").alias("first_signup"),
        F.to_date("_first_attended").alias("first_attendance"),
        days_since("_last_start", as_of).alias("days_since_last_signup"),
        days_since("_last_attended", as_of).alias("days_since_last_attendance"),
    )


def member_status(as_of: dt.datetime | Column = AS_OF) -> Column:
    """First rule that holds, with join age as an exact interval to ``as_of``."""
    now = as_of if isinstance(as_of, Column) else ntz_literal(as_of)
    joined = F.col("date_joined")
    signups, recency = F.col("total_signups"), F.col("days_since_last_signup")
    return (
        F.when(joined >= now - F.make_dt_interval(F.lit(HOT_LEAD_DAYS)), HOT_LEAD)
        .when(joined >= now - F.make_dt_interval(F.lit(NEW_MEMBER_DAYS)), PROSPECTIVE)
        .when((signups > ACTIVE_MIN_SIGNUPS) & (recency < ACTIVE_RECENCY_DAYS), ACTIVE)
        .when((signups > ACTIVE_MIN_SIGNUPS) & (recency >= ACTIVE_RECENCY_DAYS), INACTIVE)
        .when(signups <= ACTIVE_MIN_SIGNUPS, NEVER_INVOLVED)
        .otherwise(STATUS_ERROR)
    )


def member_statuses(summary: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    return summary.withColumn("status", member_status(as_of))


def _is_true(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _is_false(c: str) -> Column:
    return ~F.coalesce(F.col(c), F.lit(True))


def _email_match(left: DataFrame, right: DataFrame) -> Column:
    return (left["hub"] == right["hub"]) & left["email"].eqNullSafe(right["email"])


def roster_refresh(roster: DataFrame, statuses: DataFrame) -> DataFrame:
    """Overwrite attendance columns and status on the first roster row of each
    matched (hub, email); everything else stays as written.

    The first row per email comes from an aggregation rather than a window,
    so a hub with many blank emails never lands in one task.
    """
    first_rows = roster.groupBy("hub", "email").agg(F.min("row_no").alias("row_no"))
    fresh = statuses.select(
        F.col("hub").alias("_hub"), F.col("email").alias("_email"),
        *[F.col(c).alias(f"_new_{c}") for c in ATTENDANCE_COLUMNS + ["status"]],
    )
    hits = first_rows.join(
        fresh, (first_rows["hub"] == fresh["_hub"]) & first_rows["email"].eqNullSafe(fresh["_email"])
    ).select(
        F.col("hub").alias("_m_hub"), F.col("row_no").alias("_m_row"),
        *[f"_new_{c}" for c in ATTENDANCE_COLUMNS + ["status"]],
    )
    joined = roster.join(
        hits, (roster["hub"] == hits["_m_hub"]) & (roster["row_no"] == hits["_m_row"]), "left"
    )
    matched = F.col("_m_row").isNotNull()
    out = []
    for c in ROSTER_COLUMNS:
        if c in ATTENDANCE_COLUMNS or c == "status":
            out.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def new_members(summary: DataFrame, roster: DataFrame) -> DataFrame:
    """Summarised members missing from their hub's roster, as new roster rows.

    Rows go below the hub's last row, in join order then email, all as
    ``HOT LEAD`` so the next run classifies them.
    """
    keys = roster.select("hub", "email").distinct()
    missing = summary.join(keys, _email_match(summary, keys), "left_anti")
    last_rows = roster.groupBy("hub").agg(F.max("row_no").alias("_last_row"))
    ranked = number_within(
        missing, ["hub"], [F.col("date_joined").asc_nulls_last(), F.col("email").asc_nulls_last()], "_rank"
    )
    placed = ranked.join(last_rows.withColumnRenamed("hub", "_l_hub"), F.col("hub") == F.col("_l_hub"), "left")
    return placed.select(
        "hub",
        (F.coalesce(F.col("_last_row"), F.lit(FIRST_DATA_ROW - 1)) + F.col("_rank")).cast("bigint").alias("row_no"),
        "first_name", "last_name", "email", "phone",
        render_joined("date_joined").alias("date_joined"),
        *ATTENDANCE_COLUMNS,
        F.lit(HOT_LEAD).alias("status"),
    )


def merge_roster(refreshed: DataFrame, appended: DataFrame) -> DataFrame:
    return refreshed.select(*ROSTER_COLUMNS).unionByName(appended.select(*ROSTER_COLUMNS))


def hubs_without_events(hubs: DataFrame, signups: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Error rows for hubs with no signups; their rosters stay untouched.

    ``signups`` is any table with a ``hub`` column holding every hub that has
    signups: the newest signup versions, or the member summary built from them.
    """
    active = signups.select(F.col("hub").alias("_hub")).distinct()
    idle = hubs.join(active, hubs["hub_name"] == active["_hub"], "left_anti")
    return idle.select(
        date_literal(as_of).alias("date"),
        F.lit(ROSTER_SCRIPT).alias("script"),
        F.col("hub_name").alias("hub"),
        F.concat(F.lit(NO_EVENTS_ERROR), F.col("hub_email")).alias("error"),
        F.lit("NA").alias("traceback"),
        F.lit("NA").alias("other_messages"),
    )


def member_summary(
    hubs: DataFrame, hub_events: DataFrame, participations: DataFrame, as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """The attendance summary of all hubs, checkpointed.

    It is one row per hub member, far smaller than the signup log it
    summarises, and does not depend on the rosters.
    """
    checkpoint_root(participations.sparkSession)
    signups = latest_signups(hub_participations(participations, hub_events, hubs))
    return attendance_summary(signups, as_of).checkpoint(eager=True)


def sync_rosters(
    hubs: DataFrame, hub_events: DataFrame, participations: DataFrame, roster: DataFrame,
    as_of: dt.datetime = AS_OF, summary: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The whole roster sync: (new roster, hub error rows).

    The member summary feeds the refresh, the appended rows and the idle-hub
    check.  ``summary`` passes one on that was made from the same signups.
    """
    if summary is None:
        summary = member_summary(hubs, hub_events, participations, as_of)
    statuses = member_statuses(summary, as_of)
    refreshed = roster_refresh(roster, statuses)
    appended = new_members(summary, roster)
    return merge_roster(refreshed, appended), hubs_without_events(hubs, summary, as_of)


# ---- hub dashboards ---------------------------------------------------------


def hub_status_counts(synced_roster: DataFrame) -> DataFrame:
    return synced_roster.groupBy("hub", "status").agg(F.count("*").alias("members"))


def event_attendance(participations: DataFrame, hub_events: DataFrame) -> DataFrame:
    """Per event: signups, attendances, no-shows, unknowns, cancellations, show rate."""
    latest = latest_versions(participations, ["id"])
    per_event = latest.groupBy("event_id").agg(
        F.count("*").alias("signups"),
        F.count_if(_is_true("attended")).alias("attended"),
        F.count_if(_is_false("attended")).alias("no_shows"),
        F.count_if(F.col("attended").isNull()).alias("unknown"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
    )
    events = hub_events.select(F.col("id").alias("_id"), "title", "creator__email_address")
    joined = per_event.join(events, per_event["event_id"] == events["_id"], "left")
    return joined.select(
        "event_id", "title", "creator__email_address", "signups", "attended", "no_shows", "unknown",
        "cancelled",
        F.try_divide(F.col("attended").cast("double"), (F.col("attended") + F.col("no_shows")).cast("double"))
        .alias("show_rate"),
    )


def approx_distinct_attendees_by_hub(signups: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = signups.where(_is_true("attended"))
    return rows.groupBy("hub").agg(
        F.count("*").alias("attended_signups"),
        F.approx_count_distinct(F.lower(F.trim("user__email_address")), rsd).cast("bigint").alias("attendees"),
    )


def signup_trend_by_month(signups: DataFrame, summary: DataFrame) -> DataFrame:
    """Per hub and month: signups created, those attended, and members who joined."""
    created = signups.groupBy("hub", F.trunc("created_date", "month").alias("month")).agg(
        F.count("*").alias("signups"),
        F.count_if(_is_true("attended")).alias("attended"),
    )
    joiners = summary.groupBy(
        F.col("hub").alias("_hub"), F.trunc("date_joined", "month").alias("_month")
    ).agg(F.count("*").alias("new_members"))
    joined = created.join(
        joiners, (created["hub"] == joiners["_hub"]) & (created["month"] == joiners["_month"]), "full_outer"
    )
    return joined.select(
        F.coalesce("hub", "_hub").alias("hub"),
        F.coalesce("month", "_month").alias("month"),
        F.coalesce("signups", F.lit(0)).alias("signups"),
        F.coalesce("attended", F.lit(0)).alias("attended"),
        F.coalesce("new_members", F.lit(0)).alias("new_members"),
    )


def member_status_history(hub_parts: DataFrame, until: dt.datetime = AS_OF) -> DataFrame:
    """Per hub and first of a month up to ``until``: how many members had each status then.

    A signup version counts from the month after its creation until a newer one
    does.  Such periods are added up by member before they are spread over
    their months, so each signup is read once, whatever the number of months.
    """
    known_from = F.add_months(F.trunc("created_date", "month"), 1)
    versions = hub_parts.withColumn("month", known_from).where(F.col("month") <= date_literal(until)).groupBy("hub", "id", "month").agg(
        F.max_by(F.struct("user__email_address", "created_date", "start_date"), newest_version_key()).alias("v"))
    newer = F.lead("month").over(Window.partitionBy("hub", "id").orderBy("month"))
    periods = versions.withColumn("newer", newer).groupBy("hub", F.col("v.user__email_address").alias("email"), "month", "newer").agg(
        F.count("*").alias("signups"), F.min("v.created_date").alias("joined"), F.max("v.start_date").alias("last_start"))
    last = F.coalesce(F.add_months("newer", -1), F.trunc(date_literal(until), "month"))
    monthly = periods.withColumn("month", F.explode(F.sequence("month", last, F.expr("INTERVAL 1 MONTH"))))
    members = monthly.groupBy("hub", "email", "month").agg(
        F.sum("signups").alias("total_signups"), F.min("joined").alias("date_joined"), F.max("last_start").alias("last_start")
    ).withColumn("days_since_last_signup", F.datediff("month", F.to_date("last_start")))
    status = member_status(F.col("month").cast("timestamp_ntz"))
    return members.groupBy("hub", "month", status.alias("status")).agg(F.count("*").alias("members"))


def roster_master_overlap(roster: DataFrame, master: DataFrame) -> DataFrame:
    """Per roster hub: members found in the master list by email, phone, or either."""
    email_keys = master.select(normalize_email("email").alias("_ek")).where("_ek IS NOT NULL").distinct()
    phone_keys = master.select(normalize_phone("phone").alias("_pk")).where("_pk IS NOT NULL").distinct()
    keyed = roster.select("hub", normalize_email("email").alias("ek"), normalize_phone("phone").alias("pk"))
    flagged = keyed.join(
        email_keys.withColumn("_e_hit", F.lit(True)), keyed["ek"] == email_keys["_ek"], "left"
    ).join(phone_keys.withColumn("_p_hit", F.lit(True)), F.col("pk") == F.col("_pk"), "left")
    e_hit = F.coalesce(F.col("_e_hit"), F.lit(False))
    p_hit = F.coalesce(F.col("_p_hit"), F.lit(False))
    return flagged.groupBy("hub").agg(
        F.count("*").alias("members"),
        F.count_if(e_hit).alias("by_email"),
        F.count_if(p_hit).alias("by_phone"),
        F.count_if(e_hit | p_hit).alias("either"),
    )


def hub_growth_funnel(statuses: DataFrame) -> DataFrame:
    """Per hub and join month: members who joined, those who attended at least
    once, and those active as of the run (from the classified summary)."""
    return statuses.groupBy("hub", F.trunc("date_joined", "month").alias("month")).agg(
        F.count("*").alias("joined"),
        F.count_if(F.col("total_attendances") > 0).alias("attended_once"),
        F.count_if(F.col("status") == ACTIVE).alias("active"),
    )
