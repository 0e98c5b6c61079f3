"""Welcome messages against reference SQL at sf0.01, plus golden rendering cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from canvass.functions.html import merge_field, render_html
from canvass.plans import messaging as jobs
from canvass.plans import messaging_sql as sql
from canvass.schemas import FORM_TEMPLATES
from tests.oracle import assert_same

CASES = [
    (jobs.form_responses, sql.FORM_RESPONSES_SQL),
    (jobs.latest_response, sql.LATEST_RESPONSE_SQL),
    (jobs.render_templates, sql.RENDER_TEMPLATES_SQL),
    (jobs.welcome_outbox, sql.WELCOME_OUTBOX_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, query):
    assert_same(job(spark, data_dir), query, data_dir)


def test_render_and_merge_golden(spark):
    rows = [
        ("f1", "s", [[{"text": "Go ", "url": None}, {"text": "here", "url": "u"}]]),
        ("f2", "s", [[], [{"text": None, "url": "a&b"}, {"text": "x", "url": "a&b"}]]),
    ]
    df = spark.createDataFrame(rows, FORM_TEMPLATES)
    got = {r.source_id: r.html for r in df.select("source_id", render_html(F.col("paragraphs")).alias("html")).collect()}
    assert got["f1"] == '<p>Go <a href="u">here</a></p>'
    assert got["f2"] == '<p></p><p><a href="a&amp;b"></a><a href="a&amp;b">x</a></p>'
    merged = spark.createDataFrame([("{{firstname}} {{firstname}}", "A&B"), ("none", None), ("{{firstname}}!", None)],
                                   "html string, name string")
    out = [r[0] for r in merged.select(merge_field(F.col("html"), F.col("name"))).collect()]
    assert out == ["A&amp;B {{firstname}}", "none", "!"]
