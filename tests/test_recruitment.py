"""Source yield and the redial list: against reference SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from canvass.operators import calls, recruitment
from canvass.plans import calls as call_jobs
from canvass.plans import recruitment as jobs
from canvass.plans.calls_sql import REDIAL_LIST_SQL
from canvass.schemas import CALL_RESULTS, PARTICIPATIONS, SCRIPT_RESULTS
from tests.oracle import assert_same


@pytest.mark.parametrize(("job", "sql"), [(jobs.source_yield, jobs.SOURCE_YIELD_SQL), (call_jobs.redial_list, REDIAL_LIST_SQL)])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert len(assert_same(job(spark, data_dir), sql, data_dir)) > 0


def test_people_count_once_per_source_in_their_newest_signup(spark):
    def signup(signup_id, day, email, attended):
        return (signup_id, dt.datetime(2021, 1, day), 1, "A", "B", email, None, "CANCELLED", 1, 1, attended, dt.datetime(2021, 2, 1))

    # Made-up people: Ann came, Bo's second version says that he did not, Cy never signed up.
    signups = [signup(1, 1, " Ann@x.org", True), signup(2, 1, "bo@x.org", True), signup(2, 2, "bo@x.org", False), signup(3, 1, None, True)]
    sources = spark.createDataFrame([("s", "sheet"), ("f", "form"), ("empty", "form")], "source_id string, kind string")
    people = [("s", "ann@x.org"), ("s", "ANN@X.org "), ("s", "bo@x.org"), ("s", "cy@x.org"), ("s", "n/a"), ("s", None), ("f", "Bo@x.org")]
    got = recruitment.source_yield(sources, spark.createDataFrame(people, "source_id string, email string"),
                                   spark.createDataFrame(signups, PARTICIPATIONS))
    assert sorted(map(tuple, got.collect())) == [
        ("empty", "form", 0, 0, 0, None), ("f", "form", 1, 1, 0, 0.0), ("s", "sheet", 3, 2, 1, 1 / 3)]


def test_only_open_and_unbarred_voters_are_dialed_again(spark):
    def call(call_id, voter, phone, result, date="2020-10-01"):
        return (call_id, phone, voter, date, "phonebank_line1", "c@x.org", result)

    # Made-up calls.
    log = [
        call(1, "mi-1", "(313) 555-0001", "No Answer"), call(2, "MI-1", None, "Busy", None), call(3, "MI-1", "3135550009", "Busy", "2020-09-30"),
        call(4, "mi-2", "3135550002", "No Answer"), call(4, "mi-2", "3135550002", "Wrong Number"),
        call(5, "mi-3", "3135550003", "No Answer"), call(6, "mi-4", "+1 313 555 0003", "REMOVE NUMBER from list"),
        call(7, "mi-5", None, "No Answer"), call(8, "", "3135550008", "No Answer"), call(9, "mi-6", "3135550006", None),
    ]
    rows = spark.createDataFrame(log, CALL_RESULTS)
    answers = spark.createDataFrame([(9, "start", "Refused")], SCRIPT_RESULTS)
    got = calls.redial_list(calls.call_base(rows, answers), rows)
    assert list(map(tuple, got.collect())) == [("MI-1", "3135550001", 3, "2020-10-01")]
