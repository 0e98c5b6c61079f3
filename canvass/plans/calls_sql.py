"""Reference SQL (DuckDB dialect) stating what the call reports return.

Tests run these over the same Parquet tables, registered as views under
their table names, and compare the results with the Spark jobs.
"""

from __future__ import annotations

CALL_BASE_SQL = """
WITH calls AS (
  SELECT id, max(voter_phone) AS voter_phone, max(voter_id) AS voter_id,
         max(date_called) AS date_called, max(service_account) AS service_account,
         max(caller_login) AS caller_login, max(result) AS result
  FROM call_results GROUP BY id
), answers AS (
  SELECT call_result_id,
    max(CASE WHEN question IN ('support_scale',
        'support_scale_checkbox_value_1', 'support_scale_checkbox_value_2',
        'support_scale_checkbox_value_3', 'support_scale_checkbox_value_4',
        'support_scale_checkbox_value_5', 'support_scale_checkbox_value_6',
        'support_scale_checkbox_value_7', 'support_scale_checkbox_value_8',
        'support_scale_checkbox_value_9') THEN answer END) AS rating,
    max(CASE WHEN question LIKE 'ballot_ready' THEN answer END) AS ballot,
    max(CASE WHEN lower(question) = 'if_yes_to_vt_3_friends_names' THEN answer END) AS referral,
    max(CASE WHEN answer ILIKE '%wrong%' OR answer ILIKE '%moved%' OR answer ILIKE '%talking%'
          OR answer ILIKE '%refused%' OR answer ILIKE '%deceased%' OR answer ILIKE '%disconnected%'
          OR answer ILIKE '%spanish%' THEN answer END) AS disposition
  FROM script_results GROUP BY call_result_id
)
SELECT c.id, c.voter_phone, c.voter_id, c.date_called, c.service_account, c.caller_login, c.result,
  a.rating, a.ballot, a.referral, a.disposition,
  CASE
    WHEN c.date_called = '2020-10-02' AND c.service_account ILIKE '%1%' THEN 'MI'
    WHEN c.date_called = '2020-10-05' AND c.voter_id ILIKE '%mi%' THEN 'MI'
    WHEN c.date_called = '2020-10-05' AND c.voter_id ILIKE '%az%' THEN 'AZ'
    WHEN c.date_called = '2020-10-06' AND c.service_account ILIKE '%1%' THEN 'FL'
    WHEN c.date_called = '2020-10-09' AND c.service_account ILIKE '%1%' THEN 'WI'
    WHEN c.date_called = '2020-10-09' AND c.service_account ILIKE '%2%' THEN 'AZ'
    WHEN c.date_called = '2020-10-11' AND c.service_account ILIKE '%2%' THEN 'AZ'
    WHEN c.date_called = '2020-10-13' AND c.service_account ILIKE '%1%' THEN 'WI'
    WHEN c.date_called = '2020-10-13' AND c.service_account ILIKE '%2%' THEN 'AZ'
    WHEN c.date_called = '2020-10-16' AND c.service_account ILIKE '%1%' THEN 'MI'
    WHEN c.date_called = '2020-10-16' AND c.service_account ILIKE '%2%' THEN 'AZ'
    WHEN c.date_called = '2020-10-18' AND c.service_account ILIKE '%1%' THEN 'PA'
    WHEN c.date_called = '2020-10-18' AND c.service_account ILIKE '%2%' THEN 'FL'
    WHEN c.date_called = '2020-10-19' AND c.service_account ILIKE '%1%' THEN 'PA'
    WHEN c.date_called = '2020-10-19' AND c.service_account ILIKE '%2%' THEN 'PA'
    WHEN c.date_called = '2020-10-20' AND c.service_account ILIKE '%1%' THEN 'PA'
    WHEN c.date_called = '2020-10-20' AND c.service_account ILIKE '%2%' THEN 'WI'
    WHEN c.date_called = '2020-10-23' AND c.service_account ILIKE '%1%' THEN 'AZ'
    WHEN c.date_called = '2020-10-23' AND c.service_account ILIKE '%2%' THEN 'WI'
    ELSE 'TBD' END AS state,
  NOT (coalesce(c.voter_id NOT ILIKE '%tx%', false)
       OR coalesce(c.service_account NOT ILIKE '%2%', false)) AS excluded
FROM calls c LEFT JOIN answers a ON a.call_result_id = c.id
"""

_COUNTS = """
  CAST(count(*) AS BIGINT) AS dials,
  CAST(count(*) FILTER (WHERE disposition ILIKE '%talking to correct person%') AS BIGINT) AS talking_to_correct_person_total,
  CAST(count(*) FILTER (WHERE disposition ILIKE '%wrong%') AS BIGINT) AS wrong_number_total,
  CAST(count(*) FILTER (WHERE disposition ILIKE '%refused%') AS BIGINT) AS refused_total,
  CAST(count(*) FILTER (WHERE rating IS NOT NULL) AS BIGINT) AS ids,
  CAST(count(*) FILTER (WHERE rating IN ('6','7','8','9','10')) AS BIGINT) AS positive_ids,
  CAST(count(*) FILTER (WHERE ballot IN ('complete','unregistered_wi','unregistered_mi','unregistered_pa',
       'unregistered_nc','unregistered_az','unregistered_fl')) AS BIGINT) AS completed_ballot_ready,
  CAST(count(*) FILTER (WHERE referral IS NOT NULL) AS BIGINT) AS vote_triple_total,
  CAST(count(*) FILTER (WHERE rating = 'not_voting') AS BIGINT) AS not_voting,
  CAST(count(*) FILTER (WHERE rating = 'already_voted') AS BIGINT) AS already_voted,
  CAST(count(*) FILTER (WHERE rating = 'ineligible') AS BIGINT) AS ineligible,
  CAST(count(*) FILTER (WHERE rating = '1') AS BIGINT) AS rating_1,
  CAST(count(*) FILTER (WHERE rating = '2') AS BIGINT) AS rating_2,
  CAST(count(*) FILTER (WHERE rating = '3') AS BIGINT) AS rating_3,
  CAST(count(*) FILTER (WHERE rating = '4') AS BIGINT) AS rating_4,
  CAST(count(*) FILTER (WHERE rating = '5') AS BIGINT) AS rating_5,
  CAST(count(*) FILTER (WHERE rating = '6') AS BIGINT) AS rating_6,
  CAST(count(*) FILTER (WHERE rating = '7') AS BIGINT) AS rating_7,
  CAST(count(*) FILTER (WHERE rating = '8') AS BIGINT) AS rating_8,
  CAST(count(*) FILTER (WHERE rating = '9') AS BIGINT) AS rating_9,
  CAST(count(*) FILTER (WHERE rating = '10') AS BIGINT) AS rating_10
"""

_RATES = """
  CAST(talking_to_correct_person_total AS DOUBLE) / NULLIF(dials, 0) AS talked_to_correct_voter_rate,
  CAST(wrong_number_total AS DOUBLE) / NULLIF(dials, 0) AS wrong_number_rate,
  CAST(refused_total AS DOUBLE) / NULLIF(dials, 0) AS refused_rate,
  CAST(ids AS DOUBLE) / NULLIF(dials, 0) AS id_rate,
  CAST(rating_7 + rating_8 + rating_9 + rating_10 AS DOUBLE)
    / NULLIF(rating_1 + rating_2 + rating_3 + rating_4 + rating_5 + rating_6 + rating_7 + rating_8 + rating_9 + rating_10, 0) AS positive_id_rate,
  CAST(rating_5 AS DOUBLE)
    / NULLIF(rating_1 + rating_2 + rating_3 + rating_4 + rating_5 + rating_6 + rating_7 + rating_8 + rating_9 + rating_10, 0) AS undecided_rate,
  CAST(not_voting AS DOUBLE) / NULLIF(talking_to_correct_person_total, 0) AS not_voting_rate,
  CAST(completed_ballot_ready AS DOUBLE) / NULLIF(talking_to_correct_person_total, 0) AS completed_ballot_ready_rate,
  CAST(vote_triple_total AS DOUBLE) / NULLIF(talking_to_correct_person_total, 0) AS vote_triple_rate
"""


def _measures(keys: str) -> str:
    select_keys = f"{keys}," if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    return (
        f"WITH base AS ({CALL_BASE_SQL}), counts AS (SELECT {select_keys} {_COUNTS} "
        f"FROM base WHERE NOT excluded {group}) SELECT *, {_RATES} FROM counts"
    )


CALL_METRICS_SQL = _measures("service_account, date_called, state")
PROGRAM_TOTALS_SQL = _measures("")
RESULTS_BY_PHONEBANK_SQL = _measures("date_called, state")

CONVERSATIONS_BY_STATE_SQL = f"""
WITH base AS ({CALL_BASE_SQL})
SELECT state, CAST(count(*) FILTER (WHERE disposition ILIKE '%talking to correct person%') AS BIGINT)
  AS talking_to_correct_person_total
FROM base WHERE NOT excluded GROUP BY state
"""

RATING_PAIRS_SQL = """
WITH o AS (SELECT call_result_id, CAST(answer AS INTEGER) AS initial_rating FROM script_results
           WHERE question ILIKE 'support_scale' AND answer IN ('2','3','4','5')),
     f AS (SELECT call_result_id, answer FROM script_results WHERE question ILIKE 'final_rating')
SELECT o.call_result_id, o.initial_rating, f.answer AS final_answer
FROM o LEFT JOIN f ON f.call_result_id = o.call_result_id
"""

PERSUASION_EFFECTIVENESS_SQL = f"""
WITH p AS ({RATING_PAIRS_SQL})
SELECT initial_rating,
  CAST(count(DISTINCT call_result_id) AS BIGINT) AS total_ids,
  CAST(count(DISTINCT CASE WHEN final_answer IS NOT NULL THEN call_result_id END) AS DOUBLE)
    / count(DISTINCT call_result_id) AS second_id_rate,
  avg(CASE WHEN final_answer IN ('1','2','3','4','5','6','7','8','9','10')
      THEN CAST(final_answer AS INTEGER) - initial_rating END) AS avg_id_shift
FROM p GROUP BY initial_rating ORDER BY initial_rating
"""

CALLER_LOGIN_ACTIVITY_SQL = f"""
WITH base AS ({CALL_BASE_SQL})
SELECT caller_login, CAST(count(*) AS BIGINT) AS dials,
  CAST(count(DISTINCT voter_id) AS BIGINT) AS voters,
  CAST(count(*) FILTER (WHERE disposition ILIKE '%talking to correct person%') AS BIGINT) AS conversations,
  CAST(count(*) FILTER (WHERE rating IS NOT NULL) AS BIGINT) AS ids,
  CAST(count(*) FILTER (WHERE rating IN ('6','7','8','9','10')) AS BIGINT) AS positive_ids,
  CAST(count(*) FILTER (WHERE rating IS NOT NULL) AS DOUBLE) / count(*) AS id_rate
FROM base WHERE NOT excluded GROUP BY caller_login
"""

VOTER_ATTEMPTS_SQL = f"""
WITH base AS ({CALL_BASE_SQL})
SELECT voter_id, CAST(count(*) AS BIGINT) AS calls,
  CAST(count(*) FILTER (WHERE disposition ILIKE '%talking to correct person%') AS BIGINT) AS conversations,
  count(*) FILTER (WHERE disposition ILIKE '%talking to correct person%') > 0 AS reached,
  min(date_called) AS first_date, max(date_called) AS last_date
FROM base WHERE NOT excluded AND voter_id IS NOT NULL GROUP BY voter_id
"""

CUMULATIVE_CAMPAIGN_PROGRESS_SQL = f"""
WITH base AS ({CALL_BASE_SQL}), d AS (
  SELECT date_called, CAST(count(*) AS BIGINT) AS dials,
    CAST(count(*) FILTER (WHERE disposition ILIKE '%talking to correct person%') AS BIGINT) AS conversations,
    CAST(count(*) FILTER (WHERE rating IN ('6','7','8','9','10')) AS BIGINT) AS positive_ids
  FROM base WHERE NOT excluded AND date_called IS NOT NULL GROUP BY date_called)
SELECT date_called, dials, conversations, positive_ids,
  CAST(sum(dials) OVER w AS BIGINT) AS cumulative_dials,
  CAST(sum(conversations) OVER w AS BIGINT) AS cumulative_conversations,
  CAST(sum(positive_ids) OVER w AS BIGINT) AS cumulative_positive_ids
FROM d WINDOW w AS (ORDER BY date_called ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY date_called
"""

CALLER_SHIFTS_SQL = """
SELECT email, date, service_account, upper(max(name)) AS name,
  CAST(sum(minutes_in_ready) AS BIGINT) AS minutes_in_ready,
  CAST(sum(no_contact) + sum(remove_number_from_list) + sum(talked_to_correct_person) AS BIGINT) AS total_dials
FROM callers GROUP BY email, date, service_account
"""

CALLER_METRICS_SQL = f"""
WITH s AS ({CALLER_SHIFTS_SQL})
SELECT date, service_account, CAST(count(DISTINCT email) AS BIGINT) AS total_callers,
  avg(minutes_in_ready) AS avg_minutes_in_ready, avg(total_dials) AS avg_dials_per_caller
FROM s GROUP BY date, service_account
"""

SHIFTS_BY_DATE_SQL = f"""
WITH s AS ({CALLER_SHIFTS_SQL}) SELECT date, CAST(count(*) AS BIGINT) AS shifts FROM s GROUP BY date
"""

TOP_CALLERS_SQL = f"""
WITH s AS ({CALLER_SHIFTS_SQL})
SELECT email, max(name) AS name, CAST(count(*) AS BIGINT) AS total_shifts,
  CAST(sum(minutes_in_ready) AS BIGINT) AS minutes_in_ready, CAST(sum(total_dials) AS BIGINT) AS total_dials
FROM s GROUP BY email
"""

RETURNER_HISTOGRAM_SQL = f"""
WITH s AS ({CALLER_SHIFTS_SQL}), c AS (SELECT email, count(*) AS n FROM s GROUP BY email)
SELECT CAST(n AS BIGINT) AS shifts_attended, CAST(count(*) AS BIGINT) AS callers FROM c GROUP BY n ORDER BY n
"""

READY_MINUTES_BY_DATE_SQL = f"""
WITH s AS ({CALLER_SHIFTS_SQL}) SELECT date, avg(minutes_in_ready) AS avg_minutes_in_ready FROM s GROUP BY date
"""

LINE_DAY_SCORECARD_SQL = f"""
WITH c AS ({_measures("date_called, service_account")}),
s AS ({CALLER_SHIFTS_SQL}),
m AS (SELECT strftime(date, '%Y-%m-%d') AS d, service_account AS line,
        CAST(count(*) AS BIGINT) AS total_callers, avg(minutes_in_ready) AS avg_minutes_in_ready,
        avg(total_dials) AS avg_dials_per_caller FROM s GROUP BY date, service_account)
SELECT CASE WHEN c.dials IS NOT NULL THEN c.date_called ELSE m.d END AS date_called,
  CASE WHEN c.dials IS NOT NULL THEN c.service_account ELSE m.line END AS service_account,
  c.dials, c.talking_to_correct_person_total, c.ids, c.positive_ids,
  c.talked_to_correct_voter_rate, c.id_rate, m.total_callers, m.avg_minutes_in_ready,
  m.avg_dials_per_caller, CAST(c.dials AS DOUBLE) / NULLIF(m.total_callers, 0) AS dials_per_caller
FROM c FULL OUTER JOIN m ON c.date_called = m.d AND c.service_account = m.line
"""

CALLER_RETENTION_BY_WEEK_SQL = """
WITH w AS (SELECT DISTINCT email, CAST(date_trunc('week', date) AS DATE) AS week FROM callers)
SELECT a.week, CAST(count(*) AS BIGINT) AS callers, CAST(count(b.email) AS BIGINT) AS returned_next_week,
  CAST(count(b.email) AS DOUBLE) / count(*) AS retention_rate
FROM w a LEFT JOIN w b ON b.email = a.email AND b.week = a.week + INTERVAL 7 DAY
GROUP BY a.week ORDER BY a.week
"""

CALLER_SHIFT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT email, date FROM callers),
g AS (SELECT email, date, date_diff('day', date, lead(date) OVER (PARTITION BY email ORDER BY date)) AS gap FROM d)
SELECT email, CAST(count(*) AS BIGINT) AS shift_days, avg(gap) AS mean_gap_days,
  CAST(max(gap) AS INTEGER) AS max_gap_days, max(date) AS last_shift
FROM g GROUP BY email
"""

_SETTLED = "wrong|moved|talked|refused|deceased|disconnected|spanish"
_PHONE = "nullif(right(regexp_replace(voter_phone, '[^0-9]', '', 'g'), 10), '')"

REDIAL_LIST_SQL = f"""
WITH done AS (SELECT DISTINCT id FROM call_results WHERE regexp_matches(lower(result), '{_SETTLED}')),
barred AS (SELECT DISTINCT {_PHONE} AS phone FROM call_results WHERE result ILIKE '%remove number%'),
calls AS (SELECT *, {_PHONE} AS phone, upper(voter_id) AS voter FROM ({CALL_BASE_SQL}) WHERE voter_id <> ''),
bad AS (SELECT voter FROM calls WHERE disposition IS NOT NULL OR id IN (SELECT id FROM done)
        OR phone IN (SELECT phone FROM barred WHERE phone IS NOT NULL)),
good AS (SELECT voter FROM calls WHERE NOT excluded),
ranked AS (SELECT voter, phone, row_number() OVER (PARTITION BY voter ORDER BY date_called DESC NULLS LAST, id DESC) AS rn
           FROM calls WHERE phone IS NOT NULL),
totals AS (SELECT voter, count(*) AS attempts, max(date_called) AS last_called FROM calls GROUP BY voter)
SELECT t.voter AS voter_id, r.phone, t.attempts, t.last_called
FROM totals t JOIN ranked r ON r.voter = t.voter AND r.rn = 1
WHERE t.voter IN (SELECT voter FROM good) AND t.voter NOT IN (SELECT voter FROM bad)
"""
