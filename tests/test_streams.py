"""Streaming jobs: results equal the batch jobs over the same rows, in any
batch split, across a stop half-way and rows that arrive afterwards."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from canvass.plans import calls as call_jobs
from canvass.plans import messaging as message_jobs
from canvass.plans import roster as roster_jobs
from canvass.streaming import attendance, buckets, call_metrics, welcome
from tests.oracle import rows_of

PARTS = 6


def _parts(table: str, reverse: bool = True) -> list[pa.Table]:
    """Rows dealt round-robin, last rows first, and some rows once more at the end."""
    rows = pq.read_table(table)
    order = list(range(rows.num_rows))
    if reverse:
        order.reverse()
    parts = [rows.take(order[k::PARTS]) for k in range(PARTS)]
    return [*parts[:-1], pa.concat_tables([parts[-1], parts[0].slice(0, 200)])]


def _run_with_a_stop(start, inputs: dict[str, list[pa.Table]]) -> None:
    """Feed some files, stop while more are being read, then add the rest and start again."""

    def add(numbers):
        for folder, parts in inputs.items():
            os.makedirs(folder, exist_ok=True)
            for k in numbers:
                pq.write_table(parts[k], f"{folder}/.part-{k}")
                os.rename(f"{folder}/.part-{k}", f"{folder}/part-{k}.parquet")

    add([0])
    start(available_now=True).awaitTermination()
    add([1, 2, 3])
    running = start(available_now=False)
    while not any(p["numInputRows"] for p in running.recentProgress):
        time.sleep(0.05)
    running.stop()
    add([4, 5])
    start(available_now=True).awaitTermination()


def _assert_equal(got, want):
    columns = list(want.columns)
    assert rows_of(got.toPandas(), columns) == rows_of(want.toPandas(), columns)


def test_call_metrics_stream_equals_batch_across_a_stop(spark, small_dir, tmp_path):
    calls, answers, out = f"{tmp_path}/calls", f"{tmp_path}/answers", f"{tmp_path}/out"
    _run_with_a_stop(
        lambda **how: call_metrics.start_call_metrics_stream(spark, calls, answers, out, max_files_per_trigger=1, **how),
        {calls: _parts(f"{small_dir}/call_results.parquet"), answers: _parts(f"{small_dir}/script_results.parquet", reverse=False)})
    _assert_equal(call_metrics.read_call_metrics(spark, out), call_jobs.call_metrics_lazy(spark, small_dir))


def test_attendance_stream_equals_batch_across_a_stop(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKETS", 8)
    hubs = spark.read.parquet(f"{small_dir}/hubs.parquet")
    events = spark.read.parquet(f"{small_dir}/hub_events.parquet")
    signups, out = f"{tmp_path}/participations", f"{tmp_path}/out"
    _run_with_a_stop(
        lambda **how: attendance.start_attendance_stream(spark, signups, hubs, events, out, max_files_per_trigger=1, **how),
        {signups: _parts(f"{small_dir}/participations.parquet")})
    _assert_equal(attendance.read_attendance_summary(spark, out), roster_jobs.attendance_summary(spark, small_dir))


def test_a_late_version_moves_a_signup_and_rewrites_only_its_buckets(spark, small_dir, tmp_path):
    # Made-up signups: Ann's second one turns out to be Bo's.
    rows = pq.read_table(f"{small_dir}/participations.parquet").slice(0, 1).to_pylist()[0]
    hubs = spark.createDataFrame([("North", "n@x.org", "s")], "hub_name string, hub_email string, spreadsheet_id string")
    events = spark.createDataFrame([(rows["event_id"], "Rally", "n@x.org")], "id long, title string, creator__email_address string")
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"
    os.makedirs(folder)
    schema = pq.read_schema(f"{small_dir}/participations.parquet")

    def run(name, *signups):
        made = [rows | {"id": i, "user__email_address": email, "created_date": rows["created_date"].replace(year=year)} for i, email, year in signups]
        pq.write_table(pa.Table.from_pylist(made, schema), f"{folder}/{name}.parquet")
        attendance.start_attendance_stream(spark, folder, hubs, events, out).awaitTermination()
        return {r.email: r.total_signups for r in attendance.read_attendance_summary(spark, out).collect()}

    assert run("a", (1, "ann@x.org", 2020), (2, "ann@x.org", 2020), *((k, f"u{k}@x.org", 2020) for k in range(3, 60))) == {
        "ann@x.org": 2, **{f"u{k}@x.org": 1 for k in range(3, 60)}}
    after = run("b", (2, "bo@x.org", 2021), (3, "u4@x.org", 2019))
    assert (after["ann@x.org"], after["bo@x.org"], after["u3@x.org"], after["u4@x.org"]) == (1, 1, 1, 1)
    touched = [d for d in os.listdir(f"{out}/signups/rows/batch=1") if d.startswith("bucket=")]
    assert 1 <= len(touched) <= 3


def test_welcome_stream_emits_each_response_once(spark, small_dir, tmp_path):
    registry = spark.read.parquet(f"{small_dir}/sheet_sources.parquet")
    templates = spark.read.parquet(f"{small_dir}/form_templates.parquet")
    rows, out = f"{tmp_path}/sheet_rows", f"{tmp_path}/out"
    # Last rows first: responses arrive before their form's header.
    _run_with_a_stop(
        lambda **how: welcome.start_welcome_stream(spark, rows, registry, templates, out, max_files_per_trigger=1, **how),
        {rows: _parts(f"{small_dir}/sheet_rows.parquet")})
    _assert_equal(welcome.read_welcome_outbox(spark, out), message_jobs.welcome_messages(spark, small_dir))


@pytest.mark.parametrize("read", [call_metrics.read_call_metrics, attendance.read_attendance_summary, welcome.read_welcome_outbox])
def test_a_stream_that_never_ran_is_an_empty_table(spark, tmp_path, read):
    assert read(spark, f"{tmp_path}/none").collect() == []
