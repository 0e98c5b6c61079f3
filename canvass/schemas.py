"""Declared schemas of every input table and of the logs the jobs write.

Jobs never infer schemas: a source whose files drift fails loudly at the scan
instead of producing silently mistyped columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, D, TS = StringType(), LongType(), IntegerType(), BooleanType(), DateType(), TimestampNTZType()

CALL_RESULTS = _struct(
    ("id", L), ("voter_phone", S), ("voter_id", S), ("date_called", S),
    ("service_account", S), ("caller_login", S), ("result", S),
)

SCRIPT_RESULTS = _struct(("call_result_id", L), ("question", S), ("answer", S))

CALLERS = _struct(
    ("email", S), ("name", S), ("date", D), ("service_account", S), ("minutes_in_ready", L),
    ("no_contact", L), ("remove_number_from_list", L), ("talked_to_correct_person", L),
)

HUBS = _struct(("hub_name", S), ("hub_email", S), ("spreadsheet_id", S))

HUB_EVENTS = _struct(("id", L), ("title", S), ("creator__email_address", S))

PARTICIPATIONS = _struct(
    ("id", L), ("created_date", TS), ("user_id", L), ("user__given_name", S),
    ("user__family_name", S), ("user__email_address", S), ("user__phone_number", S),
    ("status", S), ("timeslot_id", L), ("event_id", L), ("attended", B), ("start_date", TS),
)

ROSTER = _struct(
    ("hub", S), ("row_no", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("date_joined", S), ("total_signups", L), ("total_attendances", L), ("first_signup", D),
    ("first_attendance", D), ("days_since_last_signup", I), ("days_since_last_attendance", I),
    ("status", S),
)

# A hub's own sheet holds its roster below three leading rows; cells have no names there.
ROSTER_SHEET = StructType(ROSTER.fields[2:])

SYNC_CONTROL = _struct(("hub", S), ("date_of_ea_sync_success", S))

SHEET_SOURCES = _struct(
    ("source_id", S), ("source_order", I), ("url", S), ("worksheet", S), ("status", S),
)

SHEET_ROWS = StructType([
    StructField("source_id", S, True),
    StructField("row_no", L, True),
    StructField("cells", ArrayType(S, True), True),
])

MASTER_CONTACTS = _struct(
    ("row_no", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
)

RUN = StructType([StructField("text", S, True), StructField("url", S, True)])

FORM_TEMPLATES = StructType([
    StructField("source_id", S, True),
    StructField("subject", S, True),
    StructField("paragraphs", ArrayType(ArrayType(RUN, True), True), True),
])

LEDGER = _struct(("source_id", S), ("row_no", L), ("synced_date", D))

SUBSCRIBERS = _struct(
    ("hub", S), ("email", S), ("first_name", S), ("last_name", S), ("is_subscribed", B),
)

HUB_ERRORS = _struct(
    ("date", D), ("script", S), ("hub", S), ("error", S), ("traceback", S), ("other_messages", S),
)

# The error log gained a run id later; older files read as NULL there.
HUB_ERROR_LOG = StructType([*HUB_ERRORS.fields, StructField("run_id", S, True)])

CONTACT_ERRORS = _struct(
    ("date", D), ("hub", S), ("first", S), ("last", S), ("email", S), ("error", S), ("traceback", S),
)

TABLES: dict[str, StructType] = {
    "call_results": CALL_RESULTS,
    "script_results": SCRIPT_RESULTS,
    "callers": CALLERS,
    "hubs": HUBS,
    "hub_events": HUB_EVENTS,
    "participations": PARTICIPATIONS,
    "roster": ROSTER,
    "sync_control": SYNC_CONTROL,
    "sheet_sources": SHEET_SOURCES,
    "sheet_rows": SHEET_ROWS,
    "master_contacts": MASTER_CONTACTS,
    "form_templates": FORM_TEMPLATES,
}
