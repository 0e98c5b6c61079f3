"""Member statuses month by month: against reference SQL, single months, and a hand-worked case."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from canvass.operators import roster as ops
from canvass.plans import roster as jobs
from canvass.plans.roster_sql import MEMBER_STATUS_HISTORY_SQL
from canvass.schemas import PARTICIPATIONS
from tests.oracle import assert_same


def test_matches_reference_sql(spark, data_dir):
    assert_same(jobs.member_status_history(spark, data_dir), MEMBER_STATUS_HISTORY_SQL, data_dir)


def test_each_month_equals_the_statuses_of_that_day(spark, data_dir):
    parts = jobs.hub_participations(spark, data_dir)
    history = jobs.member_status_history(spark, data_dir).cache()
    for day in (dt.datetime(2021, 6, 1), dt.datetime(2021, 2, 1), dt.datetime(2020, 12, 1)):
        known = parts.where(F.col("created_date") < F.lit(str(day)).cast("timestamp_ntz"))
        then = ops.member_statuses(ops.attendance_summary(ops.latest_signups(known), day), day)
        want = {(r.hub, r.status): r["count"] for r in then.groupBy("hub", "status").count().collect()}
        got = {(r.hub, r.status): r.members for r in history.where(F.col("month") == day.date()).collect()}
        assert got == want


def test_a_later_version_moves_a_member_from_its_month_on(spark):
    def signup(signup_id, created, email, start):
        return (signup_id, created, 1, "Ann", "Lee", email, None, "CONFIRMED", 1, 1, None, start, "North")

    day = dt.datetime
    rows = [
        signup(1, day(2021, 1, 30), "a@x.org", day(2021, 2, 5)),
        signup(1, day(2021, 3, 1), "b@x.org", day(2021, 2, 5)),  # created at the start of March: counts from April
        signup(2, day(2021, 1, 2), "a@x.org", day(2021, 1, 5)),
        signup(3, day(2021, 1, 3), "a@x.org", day(2021, 1, 6)),
        signup(4, day(2021, 6, 1), "c@x.org", day(2021, 6, 6)),  # too late for any month
    ]
    parts = spark.createDataFrame(rows * 2, StructType([*PARTICIPATIONS.fields, StructField("hub", StringType())]))
    got = {(r.month.month, r.status): r.members for r in ops.member_status_history(parts).collect()}
    assert got == {
        (2, "Prospective/New Member"): 1, (3, "Prospective/New Member"): 1,
        (4, "Never got involved"): 1, (4, "Prospective/New Member"): 1,
        (5, "Never got involved"): 2,
        (6, "Never got involved"): 2,
    }
