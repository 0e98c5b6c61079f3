"""Phone-bank call report: one row per call, then dial, ID and rate measures.

Shape of the plan: the dialer log and the answer log are each reduced to one
row per call id by a single aggregation (partial aggregation runs map-side),
so both sides arrive hash-partitioned on the call id and the left join
between them needs no further exchange.  All measures are then one more
aggregation at the report grain, which is tiny next to the inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.measures import rating_in, rating_value, safe_rate
from canvass.functions.text import contains_ci, normalize_phone
from canvass.operators.running import running_totals

CALL_COLUMNS = ["voter_phone", "voter_id", "date_called", "service_account", "caller_login", "result"]

# Question names of the campaign script.
SCALE_QUESTION = "support_scale"
SCALE_QUESTIONS = [SCALE_QUESTION] + [f"{SCALE_QUESTION}_checkbox_value_{i}" for i in range(1, 10)]
BALLOT_QUESTION_PATTERN = "ballot_ready"  # a LIKE pattern: '_' stands for any one character
REFERRAL_QUESTION = "if_yes_to_vt_3_friends_names"
FINAL_QUESTION_PATTERN = "final_rating"  # matched like the scale question, ignoring case
# Words that mark an answer as a call disposition, matched ignoring case.
DISPOSITION_WORDS = ["wrong", "moved", "talking", "refused", "deceased", "disconnected", "spanish"]

# Ballot answers that count as a completed ballot plan.
BALLOT_COMPLETE = [
    "complete", "unregistered_wi", "unregistered_mi", "unregistered_pa",
    "unregistered_nc", "unregistered_az", "unregistered_fl",
]

# Calling schedule: (date called, column, text it contains ignoring case, state).
# The first matching rule assigns the state; a call matching none is 'TBD'.
STATE_SCHEDULE = [
    ("2020-10-02", "service_account", "1", "MI"),
    ("2020-10-05", "voter_id", "mi", "MI"),
    ("2020-10-05", "voter_id", "az", "AZ"),
    ("2020-10-06", "service_account", "1", "FL"),
    ("2020-10-09", "service_account", "1", "WI"),
    ("2020-10-09", "service_account", "2", "AZ"),
    ("2020-10-11", "service_account", "2", "AZ"),
    ("2020-10-13", "service_account", "1", "WI"),
    ("2020-10-13", "service_account", "2", "AZ"),
    ("2020-10-13", "service_account", "2", "AZ"),
    ("2020-10-16", "service_account", "1", "MI"),
    ("2020-10-16", "service_account", "2", "AZ"),
    ("2020-10-18", "service_account", "1", "PA"),
    ("2020-10-18", "service_account", "2", "FL"),
    ("2020-10-19", "service_account", "1", "PA"),
    ("2020-10-19", "service_account", "2", "PA"),
    ("2020-10-20", "service_account", "1", "PA"),
    ("2020-10-20", "service_account", "2", "WI"),
    ("2020-10-23", "service_account", "1", "AZ"),
    ("2020-10-23", "service_account", "2", "WI"),
]
UNASSIGNED_STATE = "TBD"

# Calls reported elsewhere: voter id containing 'tx' dialed on a line containing '2'.
EXCLUDE_VOTER_TEXT = "tx"
EXCLUDE_LINE_TEXT = "2"

CALL_KEYS = ["service_account", "date_called", "state"]


def dedupe_calls(call_results: DataFrame) -> DataFrame:
    """One row per call id; each column is its own maximum (binary text order).

    A repeated id can therefore yield a row mixing versions, which is the
    report's definition of the call.
    """
    return call_results.groupBy("id").agg(*[F.max(c).alias(c) for c in CALL_COLUMNS])


def call_answers_tagged(script_results: DataFrame) -> DataFrame:
    """Answer rows tagged with the report field each one feeds (rating,
    ballot, referral, disposition); rows feeding none (notes, other
    questions) are dropped."""
    q, a = F.col("question"), F.col("answer")
    disposition_hit = None
    for word in DISPOSITION_WORDS:
        hit = contains_ci(a, word)
        disposition_hit = hit if disposition_hit is None else (disposition_hit | hit)
    tagged = script_results.select(
        "call_result_id",
        F.when(q.isin(SCALE_QUESTIONS), a).alias("rating"),
        F.when(q.like(BALLOT_QUESTION_PATTERN), a).alias("ballot"),
        F.when(F.lower(q) == REFERRAL_QUESTION, a).alias("referral"),
        F.when(disposition_hit, a).alias("disposition"),
    )
    return tagged.where(
        F.col("rating").isNotNull() | F.col("ballot").isNotNull()
        | F.col("referral").isNotNull() | F.col("disposition").isNotNull()
    )


def call_answers(script_results: DataFrame) -> DataFrame:
    """Per call id, the maximum rating, ballot, referral and disposition answer.

    All four extractions share one scan and one aggregation; rows that feed
    none of them are dropped before the shuffle.
    """
    return call_answers_tagged(script_results).groupBy("call_result_id").agg(
        F.max("rating").alias("rating"),
        F.max("ballot").alias("ballot"),
        F.max("referral").alias("referral"),
        F.max("disposition").alias("disposition"),
    )


def assign_state(schedule=STATE_SCHEDULE, default: str = UNASSIGNED_STATE) -> Column:
    """The state of the first schedule rule matching the call's date and line."""
    expr = None
    for date, column, text, state in schedule:
        cond = (F.col("date_called") == date) & contains_ci(column, text)
        expr = F.when(cond, state) if expr is None else expr.when(cond, state)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def excluded_flag() -> Column:
    """True unless the voter id is known not to contain 'tx' or the line is
    known not to contain '2'; a NULL counts as containing."""
    voter_hit = F.coalesce(contains_ci("voter_id", EXCLUDE_VOTER_TEXT), F.lit(True))
    line_hit = F.coalesce(contains_ci("service_account", EXCLUDE_LINE_TEXT), F.lit(True))
    return voter_hit & line_hit


def with_state_and_exclusion(calls: DataFrame) -> DataFrame:
    return calls.withColumn("state", assign_state()).withColumn("excluded", excluded_flag())


def call_base(call_results: DataFrame, script_results: DataFrame) -> DataFrame:
    """One row per distinct call id with its answers, state and exclusion flag."""
    calls = dedupe_calls(call_results)
    answers = call_answers(script_results)
    joined = calls.join(answers, calls["id"] == answers["call_result_id"], "left").drop("call_result_id")
    return with_state_and_exclusion(joined).select(
        "id", *CALL_COLUMNS, "rating", "ballot", "referral", "disposition", "state", "excluded"
    )


def reported_calls(base: DataFrame) -> DataFrame:
    return base.where(~F.col("excluded"))


# ---- measures -------------------------------------------------------------

TALKED = "talking to correct person"

COUNT_COLUMNS = [
    "dials", "talking_to_correct_person_total", "wrong_number_total", "refused_total", "ids",
    "positive_ids", "completed_ballot_ready", "vote_triple_total", "not_voting", "already_voted",
    "ineligible",
] + [f"rating_{i}" for i in range(1, 11)]

RATE_COLUMNS = [
    "talked_to_correct_voter_rate", "wrong_number_rate", "refused_rate", "id_rate",
    "positive_id_rate", "undecided_rate", "not_voting_rate", "completed_ballot_ready_rate",
    "vote_triple_rate",
]

MEASURE_COLUMNS = COUNT_COLUMNS + RATE_COLUMNS

# "Positive" differs between the count (6-10) and the rate (7-10).
POSITIVE_COUNT_RANGE = (6, 10)
POSITIVE_RATE_RANGE = (7, 10)
UNDECIDED_RATING = 5


def count_indicators() -> dict[str, Column]:
    """Per-call 0/1 conditions behind every count measure."""
    rating, disposition = F.col("rating"), F.col("disposition")
    ind = {
        "dials": F.lit(True),
        "talking_to_correct_person_total": contains_ci(disposition, TALKED),
        "wrong_number_total": contains_ci(disposition, "wrong"),
        "refused_total": contains_ci(disposition, "refused"),
        "ids": rating.isNotNull(),
        "positive_ids": rating_in(rating, *POSITIVE_COUNT_RANGE),
        "completed_ballot_ready": F.col("ballot").isin(BALLOT_COMPLETE),
        "vote_triple_total": F.col("referral").isNotNull(),
        "not_voting": rating == "not_voting",
        "already_voted": rating == "already_voted",
        "ineligible": rating == "ineligible",
    }
    for i in range(1, 11):
        ind[f"rating_{i}"] = rating == str(i)
    return ind


def count_aggregates() -> list[Column]:
    return [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in count_indicators().items()]


def with_rates(counts: DataFrame) -> DataFrame:
    """Derive the nine rates from the counts of the same row."""
    c = F.col
    scaled = sum((c(f"rating_{i}") for i in range(1, 11)), F.lit(0))
    positive = sum((c(f"rating_{i}") for i in range(POSITIVE_RATE_RANGE[0], POSITIVE_RATE_RANGE[1] + 1)), F.lit(0))
    talked = c("talking_to_correct_person_total")
    return counts.select(
        "*",
        safe_rate(talked, c("dials")).alias("talked_to_correct_voter_rate"),
        safe_rate(c("wrong_number_total"), c("dials")).alias("wrong_number_rate"),
        safe_rate(c("refused_total"), c("dials")).alias("refused_rate"),
        safe_rate(c("ids"), c("dials")).alias("id_rate"),
        safe_rate(positive, scaled).alias("positive_id_rate"),
        safe_rate(c(f"rating_{UNDECIDED_RATING}"), scaled).alias("undecided_rate"),
        safe_rate(c("not_voting"), talked).alias("not_voting_rate"),
        safe_rate(c("completed_ballot_ready"), talked).alias("completed_ballot_ready_rate"),
        safe_rate(c("vote_triple_total"), talked).alias("vote_triple_rate"),
    )


def call_counts(base: DataFrame, by: list[str]) -> DataFrame:
    """The 21 count measures of reported calls at the grain ``by``."""
    rows = reported_calls(base)
    grouped = rows.groupBy(*by) if by else rows
    return grouped.agg(*count_aggregates())


def measures_at(base: DataFrame, by: list[str]) -> DataFrame:
    """All thirty measures of reported calls at the grain ``by``."""
    return with_rates(call_counts(base, by)).select(*by, *MEASURE_COLUMNS)


def rollup_measures(metrics: DataFrame, by: list[str]) -> DataFrame:
    """Re-aggregate a finer measure table: counts add up, rates are recomputed."""
    grouped = metrics.groupBy(*by) if by else metrics
    counts = grouped.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    return with_rates(counts).select(*by, *MEASURE_COLUMNS)


def call_metrics(base: DataFrame) -> DataFrame:
    """Thirty measures per dialer line, call date and state."""
    return measures_at(base, CALL_KEYS)


def program_totals(base: DataFrame) -> DataFrame:
    """Thirty measures for the whole campaign (one row even when empty)."""
    return measures_at(base, [])


def results_by_phonebank(base: DataFrame) -> DataFrame:
    """Thirty measures per phone bank: call date and state, across lines."""
    return measures_at(base, ["date_called", "state"])


def conversations_by_state(base: DataFrame) -> DataFrame:
    """Correct-person conversations per assigned state."""
    return reported_calls(base).groupBy("state").agg(
        F.count_if(F.coalesce(contains_ci("disposition", TALKED), F.lit(False)))
        .alias("talking_to_correct_person_total")
    )


# ---- persuasion -------------------------------------------------------------

OPENING_RATINGS = (2, 5)


def rating_pairs(script_results: DataFrame) -> DataFrame:
    """Each opening rating 2-5 with the same call's final-rating answers.

    Repeated rows multiply; an opening without a final keeps one row with a
    NULL final answer.  No exclusion applies and calls need no dialer row.
    """
    q, a = F.col("question"), F.col("answer")
    openings = script_results.where(
        q.ilike(SCALE_QUESTION) & rating_in(a, *OPENING_RATINGS)
    ).select("call_result_id", a.cast("int").alias("initial_rating"))
    finals = script_results.where(q.ilike(FINAL_QUESTION_PATTERN)).select(
        F.col("call_result_id").alias("final_call_id"), a.alias("final_answer")
    )
    return openings.join(finals, openings["call_result_id"] == finals["final_call_id"], "left").select(
        "call_result_id", "initial_rating", "final_answer"
    )


def persuasion_effectiveness(script_results: DataFrame) -> DataFrame:
    """Per opening rating: calls, share with a second rating, mean shift.

    Equal to aggregating ``rating_pairs`` (each opening weighted by its
    call's final answers) but without building the pairs: finals are first
    folded to one row per call (count, and count and sum of 1-10 answers),
    so a call with many answers never multiplies rows.  A later per-call
    level replaces distinct counts, so no Expand is needed either.
    """
    q, a = F.col("question"), F.col("answer")
    openings = script_results.where(
        q.ilike(SCALE_QUESTION) & rating_in(a, *OPENING_RATINGS)
    ).select("call_result_id", a.cast("int").alias("initial_rating"))
    finals = (
        script_results.where(q.ilike(FINAL_QUESTION_PATTERN))
        .groupBy(F.col("call_result_id").alias("_call"))
        .agg(
            F.count("answer").alias("_finals"),
            F.count(rating_value("answer")).alias("_scored"),
            F.sum(rating_value("answer")).alias("_score_sum"),
        )
    )
    joined = openings.join(finals, openings["call_result_id"] == finals["_call"], "left")
    scored = F.coalesce(F.col("_scored"), F.lit(0))
    per_call = joined.groupBy("initial_rating", "call_result_id").agg(
        F.max(F.coalesce(F.col("_finals"), F.lit(0)) > 0).cast("int").alias("has_final"),
        F.sum(F.coalesce(F.col("_score_sum"), F.lit(0)) - scored * F.col("initial_rating")).alias("shift_sum"),
        F.sum(scored).alias("shift_n"),
    )
    return (
        per_call.groupBy("initial_rating")
        .agg(
            F.count("*").alias("total_ids"),
            F.sum("has_final").alias("second_calls"),
            F.sum("shift_sum").alias("shift_sum"),
            F.sum("shift_n").alias("shift_n"),
        )
        .select(
            "initial_rating",
            "total_ids",
            safe_rate(F.col("second_calls"), F.col("total_ids")).alias("second_id_rate"),
            F.when(F.col("shift_n") > 0, safe_rate(F.col("shift_sum"), F.col("shift_n"))).alias("avg_id_shift"),
        )
        .orderBy(F.asc_nulls_last("initial_rating"))
    )


# ---- campaign views over the call base ------------------------------------


def caller_login_activity(base: DataFrame) -> DataFrame:
    """Per caller login: dials, distinct voters, conversations and IDs."""
    return (
        reported_calls(base)
        .groupBy("caller_login")
        .agg(
            F.count("*").alias("dials"),
            F.count_distinct("voter_id").alias("voters"),
            F.count_if(F.coalesce(contains_ci("disposition", TALKED), F.lit(False))).alias("conversations"),
            F.count_if(F.col("rating").isNotNull()).alias("ids"),
            F.count_if(F.coalesce(rating_in("rating", *POSITIVE_COUNT_RANGE), F.lit(False))).alias("positive_ids"),
        )
        .withColumn("id_rate", safe_rate(F.col("ids"), F.col("dials")))
    )


def approx_distinct_voters(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per call date and state: HyperLogLog++ estimate of distinct voters, exact dials."""
    return (
        reported_calls(base)
        .groupBy("date_called", "state")
        .agg(
            F.approx_count_distinct("voter_id", rsd).cast("bigint").alias("voters"),
            F.count("*").alias("dials"),
        )
    )


def voter_attempts(base: DataFrame) -> DataFrame:
    """Per voter: calls, conversations, whether reached, first and last call dates."""
    talked = F.coalesce(contains_ci("disposition", TALKED), F.lit(False))
    return (
        reported_calls(base)
        .where(F.col("voter_id").isNotNull())
        .groupBy("voter_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(talked).alias("conversations"),
            F.min("date_called").alias("first_date"),
            F.max("date_called").alias("last_date"),
        )
        .select("voter_id", "calls", "conversations", (F.col("conversations") > 0).alias("reached"),
                "first_date", "last_date")
    )


def cumulative_campaign_progress(base: DataFrame) -> DataFrame:
    """Daily and running totals of dials, conversations and positive IDs.

    Dates are kept as written, some with a time of day, so there may be many:
    the running sums are computed in slices of dates.
    """
    daily = (
        reported_calls(base)
        .where(F.col("date_called").isNotNull())
        .groupBy("date_called")
        .agg(
            F.count("*").alias("dials"),
            F.count_if(F.coalesce(contains_ci("disposition", TALKED), F.lit(False))).alias("conversations"),
            F.count_if(F.coalesce(rating_in("rating", *POSITIVE_COUNT_RANGE), F.lit(False))).alias("positive_ids"),
        )
    )
    sums = {f"cumulative_{c}": F.col(c) for c in ("dials", "conversations", "positive_ids")}
    return running_totals(daily, [], [F.col("date_called").asc()], sums, include_current=True).orderBy("date_called")


# Results after which a call needs no repeat, and the one that bars its number.
SETTLED_RESULTS = ("wrong", "moved", "talked", "refused", "deceased", "disconnected", "spanish")
BARRED_RESULT = "remove number"


def redial_list(base: DataFrame, call_results: DataFrame) -> DataFrame:
    """Voters to dial again: some call counts for the report, none settled the
    matter, and nobody who was reached at one of their numbers asked for its removal.

    ``base`` is the call table of ``call_base``; results are looked up in all
    logged versions of a call.  ``phone`` is the number of the last call that has one.
    """
    settled = call_results.where(F.lower("result").rlike("|".join(SETTLED_RESULTS))).select(F.col("id").alias("_settled")).distinct()
    barred = call_results.where(contains_ci("result", BARRED_RESULT)).select(normalize_phone("voter_phone").alias("_barred")).where(
        "_barred IS NOT NULL").distinct()
    calls = base.where("voter_id <> ''").withColumn("phone", normalize_phone("voter_phone"))
    known = calls.join(settled, F.col("id") == F.col("_settled"), "left").join(barred, F.col("phone") == F.col("_barred"), "left")
    voters = known.groupBy(F.upper("voter_id").alias("voter_id")).agg(
        F.max_by("phone", F.when(F.col("phone").isNotNull(), F.struct("date_called", "id"))).alias("phone"),
        F.count("*").alias("attempts"), F.max("date_called").alias("last_called"),
        F.bool_or(~F.col("excluded")).alias("_reported"),
        F.bool_or(F.col("disposition").isNotNull() | F.col("_settled").isNotNull()).alias("_done"),
        F.count("_barred").alias("_barred"))
    return voters.where("_reported AND NOT _done AND _barred = 0 AND phone IS NOT NULL").select(
        "voter_id", "phone", "attempts", "last_called")
