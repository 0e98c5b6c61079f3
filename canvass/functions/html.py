"""Template rendering and mail-merge as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.functions.text import html_escape

MERGE_TOKEN = "{{firstname}}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def render_html(paragraphs) -> Column:
    """Render ``array<array<struct<text, url>>>`` as HTML.

    Each paragraph becomes ``<p>...</p>`` (an empty one ``<p></p>``); a run
    with a URL becomes its own ``<a href>`` anchor, even when neighbours share
    the URL.  Text and URLs are escaped; NULL text counts as empty.
    """

    def run_html(run: Column) -> Column:
        text = html_escape(F.coalesce(run.getField("text"), F.lit("")))
        url = run.getField("url")
        return F.when(url.isNull(), text).otherwise(
            F.concat(F.lit('<a href="'), html_escape(url), F.lit('">'), text, F.lit("</a>"))
        )

    def paragraph_html(par: Column) -> Column:
        body = F.array_join(F.transform(F.coalesce(par, F.array()), run_html), "")
        return F.concat(F.lit("<p>"), body, F.lit("</p>"))

    return F.array_join(F.transform(_col(paragraphs), paragraph_html), "")


def merge_field(html, value, token: str = MERGE_TOKEN) -> Column:
    """Replace only the first ``token`` in ``html`` by the escaped ``value``
    (empty when NULL); later tokens stay as written."""
    html = _col(html)
    pos = F.instr(html, token)
    filled = F.concat(
        F.substring(html, F.lit(1), pos - 1),
        html_escape(F.coalesce(_col(value), F.lit(""))),
        F.substring(html, pos + len(token), F.lit(2147483647)),
    )
    return F.when(pos > 0, filled).otherwise(html)
