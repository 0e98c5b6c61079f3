"""Physical plans keep the shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from canvass.operators import contacts as contact_ops
from canvass.operators import roster as roster_ops
from canvass.plans import calls as call_jobs
from canvass.plans.contacts import empty_ledger
from canvass.session import AS_OF
from canvass.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _roster(spark, d):
    new_roster, _ = roster_ops.sync_rosters(
        read_table(spark, d, "hubs"), read_table(spark, d, "hub_events"),
        read_table(spark, d, "participations"), read_table(spark, d, "roster"), AS_OF)
    return new_roster


def _master(spark, d):
    batch = contact_ops.consolidate_contacts(
        read_table(spark, d, "sheet_sources"), read_table(spark, d, "sheet_rows"),
        read_table(spark, d, "master_contacts"), empty_ledger(spark), AS_OF)
    return batch["master"]


def test_call_report_scans_each_log_once_with_pruned_columns(spark, small_dir):
    df = call_jobs.call_metrics_lazy(spark, small_dir)
    formatted = _plan(df, "formatted")
    assert sum(1 for line in formatted.splitlines() if line.startswith("(") and "Scan parquet" in line) == 2
    assert formatted.count("script_results.parquet]") == 1
    assert formatted.count("call_results.parquet]") == 1
    call_schema = formatted.split("ReadSchema: struct<id:bigint,")[1].split(">")[0]
    assert "caller_login" not in call_schema and "result" not in call_schema
