"""Timestamp parsing, rendering and day arithmetic.

Zone-less timestamps hold UTC wall-clock time; jobs pin the session zone to
UTC (``canvass.session.configure_session``) so parsing never shifts them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts accepted for sync marks and join times, read from the first 19 characters.
STAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy HH:mm:ss")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, formats=STAMP_FORMATS) -> Column:
    """Parse the first 19 characters of ``c`` with the first matching layout.

    Fractions and offsets past character 19 are ignored; anything that does
    not read as one of the layouts (a ``T`` separator, a bare date, empty
    text) gives NULL rather than failing the job.
    """
    head = F.substring(_col(c), 1, 19)
    parsed = [F.try_to_timestamp(head, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal (Python datetimes would become zoned)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.datetime | dt.date) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def format_stamp(c, style: str = "date") -> Column:
    """Render ``MM/dd/yyyy`` (date), ``MM/dd/yyyy HH:mm:ss`` (stamp) or ISO (iso)."""
    layout = {
        "date": "MM/dd/yyyy",
        "stamp": "MM/dd/yyyy HH:mm:ss",
        "iso": "yyyy-MM-dd HH:mm:ss",
    }[style]
    return F.date_format(_col(c), layout)


def render_joined(c) -> Column:
    """Render a join time as ``yyyy-MM-dd HH:mm:ss``, plus ``.ffffff`` when
    the microseconds are not zero."""
    ts = _col(c)
    micros = F.unix_micros(ts.cast("timestamp")) % F.lit(1_000_000)
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    return F.when(
        micros != 0, F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise(base)


def days_since(c, as_of: dt.datetime) -> Column:
    """Calendar days from the date of ``c`` to the date of ``as_of``;
    negative for future events."""
    return F.datediff(date_literal(as_of), F.to_date(_col(c))).cast("int")
