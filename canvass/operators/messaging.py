"""Welcome messages: one personalised HTML message per sign-up form response.

Form sheets live in the same grid as contact sheets; a form is any grid
source absent from the contact-sheet registry.  Column positions come from
each form's header row, computed as data and joined back, and templates are
rendered once per form before the per-response merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.html import merge_field, render_html
from canvass.functions.text import blank_to_null
from canvass.sources.tables import broadcast_if_small

HEADER_ROW = 1
OUTBOX_COLUMNS = ["source_id", "row_no", "to", "subject", "html_body"]


def form_rows(grid: DataFrame, registry: DataFrame) -> DataFrame:
    """Grid rows of form sheets: sources that are not registered contact sheets."""
    return grid.join(broadcast_if_small(registry.select("source_id")), "source_id", "left_anti")


def form_columns(forms: DataFrame) -> DataFrame:
    """Per form: the rightmost header cell equal to 'email' and the rightmost
    other cell containing 'name' and 'first' (both lower-cased), 0-based."""

    def is_email(cell: Column) -> Column:
        return F.lower(cell) == "email"

    def is_first_name(cell: Column) -> Column:
        return (F.lower(cell) != "email") & F.lower(cell).contains("name") & F.lower(cell).contains("first")

    def rightmost(matches) -> Column:
        return F.array_max(F.transform("cells", lambda cell, at: F.when(matches(cell), at)))

    return forms.where(F.col("row_no") == HEADER_ROW).select(
        "source_id", rightmost(is_email).alias("email_col"), rightmost(is_first_name).alias("first_col"))


def read_responses(rows: DataFrame) -> DataFrame:
    """Email and first name of data rows that carry their form's columns."""
    return rows.select(
        "source_id", "row_no",
        blank_to_null(F.get(F.col("cells"), F.col("first_col"))).alias("first_name"),
        blank_to_null(F.get(F.col("cells"), F.col("email_col"))).alias("email"),
    )


def form_responses(forms: DataFrame) -> DataFrame:
    """Email and first name of every data row of every form, as written."""
    columns = form_columns(forms)
    return read_responses(forms.where(F.col("row_no") > HEADER_ROW).join(broadcast_if_small(columns), "source_id", "left"))


def latest_response(responses: DataFrame) -> DataFrame:
    """Each form's last row, whatever its timestamp says."""
    last = responses.groupBy("source_id").agg(
        F.max_by(F.struct("row_no", "first_name", "email"), F.col("row_no")).alias("_r")
    )
    return last.select("source_id", "_r.row_no", "_r.first_name", "_r.email")


def render_templates(templates: DataFrame) -> DataFrame:
    """Each template's paragraphs and linked runs as HTML."""
    return templates.select("source_id", render_html(F.col("paragraphs")).alias("html"))


def welcome_outbox(responses: DataFrame, templates: DataFrame) -> DataFrame:
    """One message per response with an email whose form has a template."""
    rendered = templates.select(
        F.col("source_id").alias("_form"), "subject", render_html(F.col("paragraphs")).alias("_html")
    )
    rows = responses.where(F.col("email").isNotNull())
    joined = rows.join(broadcast_if_small(rendered), rows["source_id"] == F.col("_form"))
    return joined.select(
        "source_id", "row_no", F.col("email").alias("to"), "subject",
        merge_field(F.col("_html"), F.col("first_name")).alias("html_body"),
    )
