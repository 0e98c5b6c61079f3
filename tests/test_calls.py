"""Call reports against reference SQL at sf0.01, plus hand-made golden cases."""

from __future__ import annotations

import math

import pytest

from canvass.plans import calls as jobs
from canvass.plans import callers as caller_jobs
from canvass.plans import calls_sql as sql
from tests.oracle import assert_same

CASES = [
    (jobs.call_base, sql.CALL_BASE_SQL),
    (jobs.call_metrics_lazy, sql.CALL_METRICS_SQL),
    (jobs.program_totals, sql.PROGRAM_TOTALS_SQL),
    (jobs.results_by_phonebank, sql.RESULTS_BY_PHONEBANK_SQL),
    (jobs.conversations_by_state, sql.CONVERSATIONS_BY_STATE_SQL),
    (jobs.rating_pairs, sql.RATING_PAIRS_SQL),
    (jobs.persuasion_effectiveness, sql.PERSUASION_EFFECTIVENESS_SQL),
    (jobs.caller_login_activity, sql.CALLER_LOGIN_ACTIVITY_SQL),
    (jobs.voter_attempts, sql.VOTER_ATTEMPTS_SQL),
    (jobs.cumulative_campaign_progress, sql.CUMULATIVE_CAMPAIGN_PROGRESS_SQL),
    (jobs.line_day_scorecard, sql.LINE_DAY_SCORECARD_SQL),
    (caller_jobs.caller_shifts, sql.CALLER_SHIFTS_SQL),
    (caller_jobs.caller_metrics, sql.CALLER_METRICS_SQL),
    (caller_jobs.shifts_by_date, sql.SHIFTS_BY_DATE_SQL),
    (caller_jobs.top_callers, sql.TOP_CALLERS_SQL),
    (caller_jobs.returner_histogram, sql.RETURNER_HISTOGRAM_SQL),
    (caller_jobs.ready_minutes_by_date, sql.READY_MINUTES_BY_DATE_SQL),
    (caller_jobs.caller_retention_by_week, sql.CALLER_RETENTION_BY_WEEK_SQL),
    (caller_jobs.caller_shift_gaps, sql.CALLER_SHIFT_GAPS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, query):
    assert_same(job(spark, data_dir), query, data_dir)


def test_approx_distinct_voters_within_five_percent(spark, data_dir):
    from tests.oracle import duck

    got = {(r.date_called, r.state): (r.voters, r.dials) for r in jobs.approx_distinct_voters(spark, data_dir).collect()}
    exact = duck(data_dir).execute(
        f"WITH base AS ({sql.CALL_BASE_SQL}) SELECT date_called, state, count(DISTINCT voter_id), count(*) "
        "FROM base WHERE NOT excluded GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for d, s, voters, dials in exact:
        est, n = got[(d, s)]
        assert n == dials
        assert abs(est - voters) <= 0.05 * voters


def test_ready_minute_quantiles_within_one_percent_of_rank(spark, data_dir):
    shifts = caller_jobs.caller_shifts(spark, data_dir).where("minutes_in_ready IS NOT NULL").collect()
    groups = {}
    for s in shifts:
        groups.setdefault((s.date, s.service_account), []).append(s.minutes_in_ready)
    got = {(r.date, r.service_account): r for r in caller_jobs.approx_ready_minutes_quantiles(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.shifts == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = max(1, math.ceil(q * n))  # nearest-rank position, 1-based
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_dials_reconcile_across_grains(spark, data_dir):
    from pyspark.sql import functions as F

    metrics = jobs.call_metrics_lazy(spark, data_dir).agg(F.sum("dials")).first()[0]
    phonebank = jobs.results_by_phonebank(spark, data_dir).agg(F.sum("dials")).first()[0]
    total = jobs.program_totals(spark, data_dir).first().dials
    states = jobs.conversations_by_state(spark, data_dir).agg(F.sum("talking_to_correct_person_total")).first()[0]
    talked = jobs.program_totals(spark, data_dir).first().talking_to_correct_person_total
    assert metrics == phonebank == total
    assert states == talked


def test_metrics_ignore_input_order_and_partitioning(spark, small_dir):
    from pyspark.sql import functions as F

    from canvass.operators import calls as ops
    from tests.oracle import rows_of

    calls_df = spark.read.parquet(f"{small_dir}/call_results.parquet")
    answers = spark.read.parquet(f"{small_dir}/script_results.parquet")
    plain = ops.call_metrics(ops.call_base(calls_df, answers)).toPandas()
    shuffled = ops.call_metrics(ops.call_base(
        calls_df.orderBy(F.rand(7)).repartition(7), answers.orderBy(F.rand(3)).repartition(5)
    )).toPandas()
    cols = list(plain.columns)
    assert rows_of(plain, cols) == rows_of(shuffled, cols)


def test_caller_report_writes_every_report(spark, data_dir):
    import tempfile

    from tests.oracle import rows_of

    paths = caller_jobs.caller_report(spark, data_dir, tempfile.mkdtemp(prefix="caller-report-"))
    for name in ("caller_metrics", "top_callers", "returner_histogram", "caller_retention_by_week"):
        written = spark.read.parquet(paths[name]).toPandas()
        lazy = getattr(caller_jobs, name)(spark, data_dir).toPandas()
        cols = list(lazy.columns)
        assert rows_of(written[cols], cols) == rows_of(lazy, cols)
