"""Roster sync against reference SQL at sf0.01, plus run-level properties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canvass.operators import roster as ops
from canvass.plans import roster as jobs
from canvass.plans import roster_sql as sql
from tests.oracle import assert_same

CASES = [
    (jobs.hub_participations, sql.HUB_PARTICIPATIONS_SQL),
    (jobs.latest_signups, sql.LATEST_SIGNUPS_SQL),
    (jobs.attendance_summary, sql.ATTENDANCE_SUMMARY_SQL),
    (jobs.member_statuses, sql.MEMBER_STATUSES_SQL),
    (jobs.roster_refresh, sql.ROSTER_REFRESH_SQL),
    (jobs.new_members, sql.NEW_MEMBERS_SQL),
    (jobs.hubs_without_events, sql.HUBS_WITHOUT_EVENTS_SQL),
    (jobs.roster_sync, sql.ROSTER_SYNC_SQL),
    (jobs.hub_status_counts, sql.HUB_STATUS_COUNTS_SQL),
    (jobs.event_attendance, sql.EVENT_ATTENDANCE_SQL),
    (jobs.signup_trend_by_month, sql.SIGNUP_TREND_BY_MONTH_SQL),
    (jobs.roster_master_overlap, sql.ROSTER_MASTER_OVERLAP_SQL),
    (jobs.hub_growth_funnel, sql.HUB_GROWTH_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, query):
    assert_same(job(spark, data_dir), query, data_dir)


def test_approx_distinct_attendees_within_five_percent(spark, data_dir):
    from tests.oracle import duck

    got = {r.hub: r for r in jobs.approx_distinct_attendees_by_hub(spark, data_dir).collect()}
    exact = duck(data_dir).execute(
        f"SELECT hub, count(*), count(DISTINCT lower(trim(user__email_address))) "
        f"FROM ({sql.LATEST_SIGNUPS_SQL}) WHERE attended GROUP BY hub").fetchall()
    assert len(got) == len(exact)
    for hub, n, people in exact:
        assert got[hub].attended_signups == n
        assert abs(got[hub].attendees - people) <= 0.05 * people


def test_roster_sync_until_stable_settles(spark, data_dir):
    out = jobs.roster_sync_until_stable(spark, data_dir)
    rounds = {r.rounds for r in out.select("rounds").distinct().collect()}
    assert rounds == {3}
    once = jobs.roster_sync(spark, data_dir)
    assert out.count() == once.count()
    assert out.select("hub", "row_no").distinct().count() == out.count()


def test_event_calendar_counts_each_newest_signup_in_its_week(spark, data_dir):
    # Made-up signups: a Sunday and the Monday after it fall into different weeks.
    rows = [("North", 1, dt.datetime(2021, 5, 2, 23), True), ("North", 1, dt.datetime(2021, 5, 3), None),
            ("North", 2, dt.datetime(2021, 5, 9), True), ("North", 2, None, True)]
    signups = spark.createDataFrame(rows, "hub string, event_id long, start_date timestamp_ntz, attended boolean")
    assert sorted(map(tuple, ops.hub_event_calendar(signups).collect())) == [
        ("North", dt.date(2021, 4, 26), 1, 1, 1), ("North", dt.date(2021, 5, 3), 2, 2, 1)]

    weekly = {r.hub: r.n for r in jobs.hub_event_calendar(spark, data_dir).groupBy("hub").agg(F.sum("signups").alias("n")).collect()}
    assert weekly == {r.hub: r["count"] for r in jobs.latest_signups(spark, data_dir).groupBy("hub").count().collect()}


def test_repeated_sync_summarises_the_signups_once(spark, small_dir, monkeypatch):
    calls = []
    summarise = ops.attendance_summary
    monkeypatch.setattr(ops, "attendance_summary", lambda *args: calls.append(args) or summarise(*args))
    assert jobs.roster_sync_until_stable(spark, small_dir).first().rounds > 1
    assert len(calls) == 1


def test_changed_rows_are_noticed_wherever_a_null_moves(spark):
    schema = "hub string, a string, b string"
    rows = [("North", "x", None), ("North", "x", None), ("South", None, None)]
    table = spark.createDataFrame(rows, schema)
    assert jobs._same_rows(table, spark.createDataFrame(rows[::-1], schema))
    for other in (rows[1:], [("North", None, "x"), *rows[1:]], [*rows[1:], rows[2]]):
        assert not jobs._same_rows(table, spark.createDataFrame(other, schema))
