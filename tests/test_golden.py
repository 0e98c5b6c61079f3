"""Hand-worked cases for the decisions each operator encodes.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt


from canvass.functions.text import normalize_email, normalize_phone
from canvass.operators import calls, contacts, roster
from canvass.schemas import (
    CALL_RESULTS, HUBS, LEDGER, MASTER_CONTACTS, PARTICIPATIONS, ROSTER, SCRIPT_RESULTS, SHEET_ROWS,
    SHEET_SOURCES,
)

AS_OF = dt.datetime(2021, 6, 1)


def _calls(spark, rows):
    full = [(i, None, v, d, s, None, r) for i, v, d, s, r in rows]
    return spark.createDataFrame(full, CALL_RESULTS)


def test_call_columns_take_independent_maxima(spark):
    df = _calls(spark, [(1, "a", None, None, "z"), (1, "b", None, None, "y")])
    row = calls.dedupe_calls(df).first()
    assert (row.voter_id, row.result) == ("b", "z")


def test_answers_compare_as_text(spark):
    sr = spark.createDataFrame(
        [(1, "support_scale", "9"), (1, "support_scale", "10"), (2, "support_scale", "7"),
         (2, "support_scale_checkbox_value_3", "not_voting"), (3, "support_scale_checkbox_value_10", "8"),
         (4, "ballotXready", "complete"), (4, "Ballot_Ready", "complete"),
         (5, "If_Yes_To_VT_3_Friends_Names", ""), (6, "notes", "Wrong Number then Talking to Correct Person")],
        SCRIPT_RESULTS,
    )
    got = {r.call_result_id: r for r in calls.call_answers(sr).collect()}
    assert got[1].rating == "9"
    assert got[2].rating == "not_voting"
    assert 3 not in got  # checkbox variant 10 is not a scale question
    assert got[4].ballot == "complete"  # '_' matches any one character, case-sensitive
    assert got[5].referral == ""
    assert got[6].disposition == "Wrong Number then Talking to Correct Person"


def test_exclusion_treats_null_as_containing(spark):
    df = _calls(spark, [(1, "tx-1", None, "line2", None), (2, None, None, "line2", None),
                        (3, None, None, "line1", None), (4, "tx-1", None, "line1", None),
                        (5, "TX-9", None, None, None)])
    got = {r.id: r.excluded for r in calls.with_state_and_exclusion(df).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: True}


def test_state_schedule_first_match(spark):
    df = _calls(spark, [(1, "mi-1", "2020-10-09", "line12", None), (2, "mi-1", "2020-10-03", "line1", None),
                        (3, "AZ-1", "2020-10-05", "line2", None), (4, None, "2020-10-09 10:00", "line1", None)])
    got = {r.id: r.state for r in calls.with_state_and_exclusion(df).collect()}
    assert got == {1: "WI", 2: "TBD", 3: "AZ", 4: "TBD"}


def test_rating_counts_and_rates(spark):
    base = spark.createDataFrame(
        [(i, "x", "2020-10-01", "line1", r, None, None, None, "TBD", False)
         for i, r in enumerate(["5", "6", "7", "not_voting"])],
        "id long, voter_id string, date_called string, service_account string, rating string, "
        "ballot string, referral string, disposition string, state string, excluded boolean",
    )
    row = calls.program_totals(base).first()
    assert (row.ids, row.positive_ids, row.not_voting) == (4, 2, 1)
    assert abs(row.positive_id_rate - 1 / 3) < 1e-12 and abs(row.undecided_rate - 1 / 3) < 1e-12
    assert row.not_voting_rate is None


def test_program_totals_of_nothing_is_one_zero_row(spark):
    base = spark.createDataFrame(
        [], "id long, voter_id string, date_called string, service_account string, rating string, "
            "ballot string, referral string, disposition string, state string, excluded boolean")
    row = calls.program_totals(base).collect()
    assert len(row) == 1 and row[0].dials == 0 and row[0].id_rate is None


def test_persuasion_counts_calls_and_weights_rows(spark):
    sr = spark.createDataFrame(
        [(1, "support_scale", "3"), (2, "support_scale", "3"), (1, "final_rating", "5"),
         (1, "final_rating", "7"), (3, "support_scale", "4"), (3, "FINAL_RATING", "undecided")],
        SCRIPT_RESULTS,
    )
    got = {r.initial_rating: r for r in calls.persuasion_effectiveness(sr).collect()}
    assert (got[3].total_ids, got[3].second_id_rate, got[3].avg_id_shift) == (2, 0.5, 3.0)
    assert (got[4].total_ids, got[4].second_id_rate, got[4].avg_id_shift) == (1, 1.0, None)


def _summary(spark, rows):
    schema = ("hub string, email string, first_name string, last_name string, phone string, "
              "date_joined timestamp_ntz, total_signups long, total_attendances long, first_signup date, "
              "first_attendance date, days_since_last_signup int, days_since_last_attendance int")
    return spark.createDataFrame(rows, schema)


def test_member_status_boundaries(spark):
    day = dt.timedelta(days=1)
    rows = [
        ("h", "a", None, None, None, AS_OF - 7 * day, 1, 0, None, None, 1, None),
        ("h", "b", None, None, None, AS_OF - 7 * day - dt.timedelta(seconds=1), 1, 0, None, None, 1, None),
        ("h", "c", None, None, None, AS_OF - 60 * day, 1, 0, None, None, 1, None),
        ("h", "d", None, None, None, AS_OF - 61 * day, 3, 0, None, None, 59, None),
        ("h", "e", None, None, None, AS_OF - 61 * day, 3, 0, None, None, 60, None),
        ("h", "f", None, None, None, AS_OF - 61 * day, 2, 0, None, None, 1, None),
        ("h", "g", None, None, None, AS_OF - 61 * day, 3, 0, None, None, None, None),
        ("h", "i", None, None, None, AS_OF + 3 * day, 1, 0, None, None, -3, None),
    ]
    got = {r.email: r.status for r in roster.member_statuses(_summary(spark, rows), AS_OF).collect()}
    assert got == {"a": "HOT LEAD", "b": "Prospective/New Member", "c": "Prospective/New Member",
                   "d": "Active Member", "e": "Inactive Member", "f": "Never got involved", "g": "error",
                   "i": "HOT LEAD"}


def test_roster_refresh_first_row_only_and_new_members(spark):
    r = [("h", 4, "A", None, "a@x", None, "2021-01-01 00:00:00", None, None, None, None, None, None, "old"),
         ("h", 5, "A2", None, "a@x", None, None, None, None, None, None, None, None, "old"),
         ("h", 6, "B", None, "B@x", None, None, None, None, None, None, None, None, "old"),
         ("h", 7, None, None, None, None, None, None, None, None, None, None, None, "old")]
    ros = spark.createDataFrame(r, ROSTER)
    summ = _summary(spark, [
        ("h", "a@x", "Al", None, None, dt.datetime(2021, 5, 30), 1, 1, None, None, 2, 2),
        ("h", "b@x", "Bo", None, None, dt.datetime(2021, 5, 30, 0, 0, 0, 1500), 1, 0, None, None, 2, None),
        ("h", None, "Nu", None, None, dt.datetime(2021, 5, 29), 2, 0, None, None, 3, None),
    ])
    statuses = roster.member_statuses(summ, AS_OF)
    got = {x.row_no: x for x in roster.roster_refresh(ros, statuses).collect()}
    assert got[4].status == "HOT LEAD" and got[4].first_name == "A" and got[4].total_signups == 1
    assert got[5].status == "old" and got[6].status == "old"
    assert got[7].status == "HOT LEAD" and got[7].total_signups == 2  # NULL email matches NULL
    new = roster.new_members(summ, ros).collect()
    assert [(x.email, x.row_no, x.date_joined, x.status) for x in new] == [
        ("b@x", 8, "2021-05-30 00:00:00.001500", "HOT LEAD")]


def test_hub_matching_ignores_case_but_not_spaces(spark):
    hubs = spark.createDataFrame([("H1", "Hub1@x.org", "s1"), ("H2", "hub2@x.org", "s2")], HUBS)
    events = spark.createDataFrame([(1, "t", "hub1@X.org"), (2, "t", "hub2@x.org "), (3, "t", None)],
                                   "id long, title string, creator__email_address string")
    ts = dt.datetime(2021, 5, 1)
    parts = spark.createDataFrame(
        [(10, ts, 1, None, None, "u@x", None, "CONFIRMED", 1, e, True, ts) for e in (1, 2, 3)], PARTICIPATIONS)
    got = roster.hub_participations(parts, events, hubs).collect()
    assert [(x.hub, x.event_id) for x in got] == [("H1", 1)]


def test_keys(spark):
    df = spark.createDataFrame([("+1 (555) 123-4567", "A@X.org "), ("555-1234", ""), ("n/a", "n/a"), (None, None)],
                               "p string, e string")
    got = [(r[0], r[1]) for r in df.select(normalize_phone("p"), normalize_email("e")).collect()]
    assert got == [("5551234567", "a@x.org "), ("5551234", None), (None, "n/a"), (None, None)]


def _grid(spark, sheets):
    rows = []
    for sid, lines in sheets.items():
        rows += [(sid, i + 1, cells) for i, cells in enumerate(lines)]
    return spark.createDataFrame(rows, SHEET_ROWS)


def test_header_roles_and_validation(spark):
    reg = spark.createDataFrame([("s1", 1, "u", "w", ""), ("s2", 2, "u", "w", ""), ("s3", 3, "u", "w", "")],
                                SHEET_SOURCES)
    grid = _grid(spark, {"s1": [["Email", "First Name", "Phone or email", "Last name", "E-mail"]],
                         "s2": [["Zip", "Notes"]]})
    roles = {r.source_id: r for r in contacts.resolve_columns(reg, grid).collect()}
    r = roles["s1"]
    assert (r.email_col, r.first_col, r.last_col, r.phone_col, r.stamp_col) == (2, 1, 3, None, None)
    v = {x.source_id: x for x in contacts.validate_sources(reg, grid).collect()}
    assert v["s1"].valid and v["s1"].errors is None
    assert v["s2"].errors == contacts.NO_KEY_COLUMN + contacts.NO_NAME_COLUMN
    assert v["s3"].errors == contacts.MISSING_SHEET


def test_classification_dedupe_and_patch(spark):
    master = spark.createDataFrame([(3, "M", "One", "e1", "1111111111"), (4, "M", "Two", "e2", "2222222222")],
                                   MASTER_CONTACTS)
    reg = spark.createDataFrame([("s", 1, "u", "w", "")], SHEET_SOURCES)
    grid = _grid(spark, {"s": [["First Name", "Email", "Phone"],
                               ["a", "e3", "3333333333"], ["b", "e1", "9999999999"], ["c", "e9", "2222222222"],
                               ["d", "E1", "2222222222"], ["e", "e1", ""], ["f", "", "n/a"],
                               ["g", "e3", "4444444444"]]})
    empty = spark.createDataFrame([], LEDGER)
    batch = contacts.consolidate_contacts(reg, grid, master, empty, AS_OF)
    got = {r.row_no: (r.action, r.conflict) for r in batch["classified"].collect()}
    assert got == {2: ("insert", False), 3: ("set_phone", False), 4: ("set_email", False),
                   5: ("noop", True), 6: ("noop", False), 7: ("reject", False), 8: ("insert", False)}
    kept = {r.row_no: r.kept for r in batch["deduped"].collect()}
    assert kept == {2: True, 8: False}
    new_master = {r.row_no: (r.email, r.phone) for r in batch["master"].collect()}
    assert new_master[3] == ("e1", "9999999999") and new_master[4] == ("e9", "2222222222")
    assert new_master[5] == ("e3", "3333333333") and len(new_master) == 3
    stamped = {r.row_no for r in batch["ledger_rows"].collect()}
    assert stamped == {2, 3, 4, 5, 6, 7}


def test_sheet_to_table_types_by_position(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from canvass.sources.sheets import sheet_to_table

    grid = _grid(spark, {"r": [["title"], ["First", "Total"], ["x"], ["Ann", "3"], ["Bo", "n/a"], ["", "7", "extra"]]})
    schema = StructType([StructField("first_name", StringType()), StructField("total", LongType())])
    got = [(r.row_no, r.first_name, r.total) for r in sheet_to_table(grid, 3, schema).orderBy("row_no").collect()]
    assert got == [(4, "Ann", 3), (5, "Bo", None), (6, None, 7)]
