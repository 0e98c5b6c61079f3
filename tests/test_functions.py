"""Column helpers against plain-Python versions over generated odd strings."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from canvass.functions.text import html_escape, normalize_email, normalize_phone
from canvass.functions.time import parse_timestamp

PHONEISH = st.text(alphabet="0123456789 +-().x/n/aé", max_size=20)
STAMPISH = st.one_of(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 1, 1)).flatmap(
        lambda d: st.sampled_from([
            d.strftime("%Y-%m-%d %H:%M:%S"), d.strftime("%m/%d/%Y %H:%M:%S"),
            d.strftime("%Y-%m-%d %H:%M:%S.%f"), d.strftime("%Y-%m-%dT%H:%M:%S"), d.strftime("%m/%d/%Y"),
        ])
    ),
    st.text(max_size=25),
)


def py_phone(s):
    if s is None:
        return None
    digits = re.sub(r"[^0-9]", "", s)[-10:]
    return digits or None


def py_email(s):
    return None if s is None or s == "" else s.lower()


def py_stamp(s):
    if s is None:
        return None
    head = s[:19]
    for fmt in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M:%S"):
        if len(head) == 19 and re.fullmatch(r"[0-9/:\- ]{19}", head):
            try:
                return dt.datetime.strptime(head, fmt)
            except ValueError:
                continue
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(phones=st.lists(st.one_of(st.none(), PHONEISH), min_size=1, max_size=40),
       stamps=st.lists(st.one_of(st.none(), STAMPISH), min_size=1, max_size=40))
def test_keys_and_stamps_match_plain_python(spark, phones, stamps):
    df = spark.createDataFrame([(p,) for p in phones], "s string")
    got = [r[0] for r in df.select(normalize_phone("s")).collect()]
    assert got == [py_phone(p) for p in phones]
    got = [r[0] for r in df.select(normalize_email("s")).collect()]
    assert got == [py_email(p) for p in phones]
    sf = spark.createDataFrame([(s,) for s in stamps], "s string")
    got = [r[0] for r in sf.select(parse_timestamp("s")).collect()]
    assert got == [py_stamp(s) for s in stamps]


def test_html_escape_all_five(spark):
    df = spark.createDataFrame([("a & <b> \"c\" 'd' &amp;",)], "s string")
    assert df.select(html_escape("s")).first()[0] == "a &amp; &lt;b&gt; &quot;c&quot; &#39;d&#39; &amp;amp;"
