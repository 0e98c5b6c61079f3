"""Caller reports built on shifts: one caller, one date, one dialer line.

Login sessions fold into shifts with one aggregation; every report below is
a further aggregation of the (much smaller) shift table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.measures import safe_rate
from canvass.operators.calls import call_counts, with_rates
from canvass.operators.sequence import number_within

SHIFT_KEYS = ["email", "date", "service_account"]


def caller_shifts(callers: DataFrame) -> DataFrame:
    """Fold logins into shifts (emails compared exactly, repeats all counted).

    ``total_dials`` is NULL when any of the three outcome sums is NULL.
    """
    return callers.groupBy(*SHIFT_KEYS).agg(
        F.upper(F.max("name")).alias("name"),
        F.sum("minutes_in_ready").alias("minutes_in_ready"),
        (F.sum("no_contact") + F.sum("remove_number_from_list") + F.sum("talked_to_correct_person"))
        .alias("total_dials"),
    )


def caller_metrics(shifts: DataFrame) -> DataFrame:
    """Per date and line: distinct callers, mean ready minutes, mean dials per shift.

    A shift is unique per (email, date, line), so counting shifts with an
    email counts distinct callers without a distinct aggregation.
    """
    return shifts.groupBy("date", "service_account").agg(
        F.count("email").alias("total_callers"),
        F.avg("minutes_in_ready").alias("avg_minutes_in_ready"),
        F.avg("total_dials").alias("avg_dials_per_caller"),
    )


def shifts_by_date(shifts: DataFrame) -> DataFrame:
    return shifts.groupBy("date").agg(F.count("*").alias("shifts"))


def top_callers(shifts: DataFrame) -> DataFrame:
    """Per caller email: name, shifts, ready minutes and dials; every caller kept."""
    return shifts.groupBy("email").agg(
        F.max("name").alias("name"),
        F.count("*").alias("total_shifts"),
        F.sum("minutes_in_ready").alias("minutes_in_ready"),
        F.sum("total_dials").alias("total_dials"),
    )


def returner_histogram(shifts: DataFrame) -> DataFrame:
    """Number of callers by number of shifts worked, ascending."""
    per_caller = shifts.groupBy("email").agg(F.count("*").alias("shifts_attended"))
    return (
        per_caller.groupBy("shifts_attended")
        .agg(F.count("*").alias("callers"))
        .orderBy(F.asc_nulls_last("shifts_attended"))
    )


def ready_minutes_by_date(shifts: DataFrame) -> DataFrame:
    return shifts.groupBy("date").agg(F.avg("minutes_in_ready").alias("avg_minutes_in_ready"))


def approx_ready_minutes_quantiles(shifts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of shift ready minutes per date and line.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregation stays partial map-side even for the busiest line.
    """
    rows = shifts.where(F.col("minutes_in_ready").isNotNull())
    return rows.groupBy("date", "service_account").agg(
        F.count("*").alias("shifts"),
        F.percentile_approx("minutes_in_ready", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("minutes_in_ready", 0.9, accuracy).cast("bigint").alias("p90"),
    )


def line_day_scorecard(base: DataFrame, shifts: DataFrame) -> DataFrame:
    """Call measures (summed over states) beside caller measures per date and line."""
    calls = with_rates(call_counts(base, ["date_called", "service_account"])).select(
        "date_called", "service_account", "dials", "talking_to_correct_person_total", "ids",
        "positive_ids", "talked_to_correct_voter_rate", "id_rate",
    )
    callers = caller_metrics(shifts).select(
        F.date_format("date", "yyyy-MM-dd").alias("c_date"),
        F.col("service_account").alias("c_line"),
        "total_callers", "avg_minutes_in_ready", "avg_dials_per_caller",
    )
    on = (calls["date_called"] == callers["c_date"]) & (calls["service_account"] == callers["c_line"])
    joined = calls.join(callers, on, "full_outer")
    from_calls = F.col("dials").isNotNull()
    return joined.select(
        F.when(from_calls, F.col("date_called")).otherwise(F.col("c_date")).alias("date_called"),
        F.when(from_calls, F.col("service_account")).otherwise(F.col("c_line")).alias("service_account"),
        "dials", "talking_to_correct_person_total", "ids", "positive_ids",
        "talked_to_correct_voter_rate", "id_rate", "total_callers", "avg_minutes_in_ready",
        "avg_dials_per_caller",
        safe_rate(F.col("dials"), F.col("total_callers")).alias("dials_per_caller"),
    )


def caller_retention_by_week(shifts: DataFrame) -> DataFrame:
    """Per calendar week (starting Monday): callers who worked a shift, how many
    of them worked again the following week, and that share.

    Emails compare exactly.  Each caller-week is one row before the
    self-join on (email, next week), so the join never fans out.
    """
    weeks = shifts.select("email", F.trunc("date", "week").alias("week")).distinct()
    following = weeks.select(F.col("email").alias("_e"), F.date_sub("week", 7).alias("_prev"))
    joined = weeks.join(
        following, (weeks["email"] == following["_e"]) & (weeks["week"] == following["_prev"]), "left"
    )
    return (
        joined.groupBy("week")
        .agg(F.count("*").alias("callers"), F.count("_e").alias("returned_next_week"))
        .withColumn("retention_rate", safe_rate(F.col("returned_next_week"), F.col("callers")))
        .orderBy("week")
    )


def caller_shift_gaps(shifts: DataFrame) -> DataFrame:
    """Per caller email: shifts worked (distinct dates), the mean and longest
    gap in days between consecutive shift dates, and the last shift date.

    Consecutive dates are paired by numbering each caller's dates
    (range-partitioned, so the shared dialer login never sits in one task)
    and joining number n to n + 1, a one-to-one equi-join.
    """
    days = shifts.select("email", "date").distinct()
    numbered = number_within(days, ["email"], [F.col("date").asc()], "n")
    nxt = numbered.select(F.col("email").alias("_e"), (F.col("n") - 1).alias("_n"), F.col("date").alias("_next"))
    pairs = numbered.join(nxt, (F.col("email") == F.col("_e")) & (F.col("n") == F.col("_n")), "left")
    gap = F.datediff("_next", "date")
    return pairs.groupBy("email").agg(
        F.count("*").alias("shift_days"),
        F.avg(gap).alias("mean_gap_days"),
        F.max(gap).cast("int").alias("max_gap_days"),
        F.max("date").alias("last_shift"),
    )
