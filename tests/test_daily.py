"""The daily hub run: who is sent, and that nobody is forgotten when a run stops."""

from __future__ import annotations

import pytest
from canvass.plans import daily
from canvass.plans.daily_sql import HUB_DAILY_SYNC_SQL
from canvass.schemas import  TABLES
from tests.oracle import assert_same


def test_matches_reference_sql(spark, data_dir):
    got = assert_same(daily.hub_daily_sync(spark, data_dir), HUB_DAILY_SYNC_SQL, data_dir)
    assert got["appended"].any() and not got["appended"].all()


@pytest.fixture
def made_up_hubs(spark):
    """Two hubs, one without events.  Ann is on the roster; Bo and Cy signed up long before the last sync."""
    def table(name, rows):
        return spark.createDataFrame(rows, TABLES[name])

    from datetime import datetime as at

    signups = [
        (k, at(2021, 1, k), k, name, "Lee", f"{name}@x.org" if name != "Cy" else None, None, "CONFIRMED", k, 1, True, at(2021, 1, 20))
        for k, name in enumerate(["Ann", "Bo", "Cy"], 1)]
    return [
        table("hubs", [("North", "n@x.org", "s1"), ("South", "s@x.org", "s2")]),
        table("hub_events", [(1, "Rally", "N@x.org")]),
        table("participations", signups),
        table("roster", [("North", 4, "Ann", "Lee", "Ann@x.org", None, "2021-01-01 00:00:00", *[None] * 7),
                         ("South", 4, "Di", "Ray", "di@x.org", None, "2021-05-02 00:00:00", *[None] * 7)]),
        table("sync_control", [("North", "05/01/2021 00:00:00"), ("South", "05/01/2021 00:00:00")]),
    ]


def _sent(spark, paths):
    return sorted(tuple(r) for r in spark.read.parquet(paths["outbox"]).select("hub", "first_name", "appended").collect())
