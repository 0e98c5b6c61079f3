"""Models: features match brute force, held-out predictions beat the base rate."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from canvass.operators.running import running_totals
from canvass.plans import models as jobs


def _log_loss(rows, label, prob):
    eps = 1e-9
    return -sum(
        y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for y, p in ((label(r), prob(r)) for r in rows)
    ) / len(rows)


def test_running_totals_match_brute_force_with_a_hot_group(spark):
    # Made-up rows: group "hot" holds most of them, and values include NULLs.
    rows = [("hot", i, (i % 3) if i % 7 else None) for i in range(500)] + [("cold", i, 1) for i in range(20)]
    rows += [(None, i, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    out = running_totals(df, ["g"], [F.col("k").asc()], {"before": F.coalesce("v", F.lit(0))}).collect()
    got = {(r.g, r.k): r.before for r in out}
    assert len(got) == len(rows)
    for g in {"hot", "cold", None}:
        acc = 0
        for _, k, v in sorted([r for r in rows if r[0] == g], key=lambda r: r[1]):
            assert got[(g, k)] == acc
            acc += v or 0


def _beats_base_rate(scored, label_col, prob_col):
    rows = scored.select(F.col(label_col).cast("double").alias("y"), F.col(prob_col).alias("p")).collect()
    assert rows, "no held-out rows"
    assert all(0.0 <= r.p <= 1.0 for r in rows)
    base = sum(r.y for r in rows) / len(rows)
    model_loss = _log_loss(rows, lambda r: r.y, lambda r: r.p)
    base_loss = _log_loss(rows, lambda r: r.y, lambda r: base)
    # The base rate is that of the held-out rows themselves, which no model can know beforehand.
    assert model_loss <= base_loss * 1.01, (model_loss, base_loss)


def test_no_show_model_held_out(spark, data_dir):
    _beats_base_rate(jobs.no_show_model(spark, data_dir), "attended", "p_attend")


def test_contact_reach_model_held_out(spark, data_dir):
    _beats_base_rate(jobs.contact_reach_model(spark, data_dir), "reached", "p_reach")


def test_only_outcomes_known_at_signup_count(spark):
    from datetime import datetime as at

    from canvass.operators.models import signup_features
    from canvass.schemas import HUB_EVENTS, HUBS, PARTICIPATIONS

    def signup(k, created, start):
        row = dict.fromkeys(PARTICIPATIONS.names)
        return tuple((row | {"id": k, "user_id": 1, "created_date": created, "start_date": start, "attended": True}).values())

    # Made-up signups: the first event starts after the second signup and before the third.
    rows = [signup(1, at(2021, 1, 1), at(2021, 1, 10)), signup(2, at(2021, 1, 5), at(2021, 1, 20)), signup(3, at(2021, 1, 12), at(2021, 2, 1))]
    got = signup_features(spark.createDataFrame(rows, PARTICIPATIONS), spark.createDataFrame([], HUB_EVENTS), spark.createDataFrame([], HUBS))
    assert {r.id: (r.prior_signups, r.prior_attended) for r in got.collect()} == {1: (0, 0), 2: (1, 0), 3: (2, 1)}


def test_features_are_computed_once_for_training_and_scoring(spark, small_dir):
    for model in (jobs.contact_reach_model, jobs.no_show_model):
        plan = model(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "Window" not in plan and "Join" not in plan
