"""Contact-key and text helpers: Column in, Column out, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_email(c) -> Column:
    """Email match key: lower-cased, not trimmed; NULL when NULL or empty."""
    return F.nullif(F.lower(_col(c)), F.lit(""))


def normalize_phone(c) -> Column:
    """Phone match key: the digits, the last ten when longer; NULL when none.

    Shorter numbers are kept whole, so a seven-digit local number stays a key.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.nullif(F.substring(digits, -10, 10), F.lit(""))


def blank_to_null(c) -> Column:
    """A sheet cell as text: missing or empty cells read as NULL."""
    return F.nullif(_col(c), F.lit(""))


def contains_ci(c, needle: str) -> Column:
    """Case-insensitive substring test (NULL when the text is NULL)."""
    return F.lower(_col(c)).contains(needle.lower())


# HTML entities for the five characters that must not reach markup raw.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]


def html_escape(c) -> Column:
    """Escape & < > " ' for HTML text and attribute values (& first)."""
    out = _col(c)
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
