"""Reference SQL (DuckDB dialect) stating what the roster-sync outputs are."""

from __future__ import annotations

HUB_PARTICIPATIONS_SQL = """
SELECT h.hub_name AS hub, p.*
FROM participations p
JOIN hub_events e ON p.event_id = e.id
JOIN hubs h ON lower(e.creator__email_address) = lower(h.hub_email)
"""

_NEWEST = """ORDER BY created_date DESC NULLS LAST,
  CASE WHEN attended THEN 2 WHEN NOT attended THEN 1 ELSE 0 END DESC,
  user_id DESC NULLS LAST, user__given_name DESC NULLS LAST, user__family_name DESC NULLS LAST,
  user__email_address DESC NULLS LAST, user__phone_number DESC NULLS LAST, status DESC NULLS LAST,
  timeslot_id DESC NULLS LAST, event_id DESC NULLS LAST, start_date DESC NULLS LAST"""

LATEST_SIGNUPS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY hub, id {_NEWEST}) AS rn
  FROM ({HUB_PARTICIPATIONS_SQL})) WHERE rn = 1
"""

ATTENDANCE_SUMMARY_SQL = f"""
SELECT hub, user__email_address AS email, max(user__given_name) AS first_name,
  max(user__family_name) AS last_name, max(user__phone_number) AS phone,
  min(created_date) AS date_joined, CAST(count(*) AS BIGINT) AS total_signups,
  CAST(count(*) FILTER (WHERE attended) AS BIGINT) AS total_attendances,
  CAST(min(start_date) AS DATE) AS first_signup,
  CAST(min(start_date) FILTER (WHERE attended) AS DATE) AS first_attendance,
  CAST(date_diff('day', CAST(max(start_date) AS DATE), DATE '2021-06-01') AS INTEGER) AS days_since_last_signup,
  CAST(date_diff('day', CAST(max(start_date) FILTER (WHERE attended) AS DATE), DATE '2021-06-01') AS INTEGER)
    AS days_since_last_attendance
FROM ({LATEST_SIGNUPS_SQL}) GROUP BY hub, user__email_address
"""

MEMBER_STATUSES_SQL = f"""
SELECT *, CASE
  WHEN date_joined >= TIMESTAMP '2021-05-25 00:00:00' THEN 'HOT LEAD'
  WHEN date_joined >= TIMESTAMP '2021-04-02 00:00:00' THEN 'Prospective/New Member'
  WHEN total_signups > 2 AND days_since_last_signup < 60 THEN 'Active Member'
  WHEN total_signups > 2 AND days_since_last_signup >= 60 THEN 'Inactive Member'
  WHEN total_signups <= 2 THEN 'Never got involved'
  ELSE 'error' END AS status
FROM ({ATTENDANCE_SUMMARY_SQL})
"""

ROSTER_REFRESH_SQL = f"""
WITH s AS ({MEMBER_STATUSES_SQL}),
firsts AS (SELECT hub, email, min(row_no) AS row_no FROM roster GROUP BY hub, email),
hits AS (SELECT f.hub, f.row_no, s.total_signups, s.total_attendances, s.first_signup, s.first_attendance,
           s.days_since_last_signup, s.days_since_last_attendance, s.status
         FROM firsts f JOIN s ON f.hub = s.hub AND f.email IS NOT DISTINCT FROM s.email)
SELECT r.hub, r.row_no, r.first_name, r.last_name, r.email, r.phone, r.date_joined,
  CASE WHEN h.row_no IS NULL THEN r.total_signups ELSE h.total_signups END AS total_signups,
  CASE WHEN h.row_no IS NULL THEN r.total_attendances ELSE h.total_attendances END AS total_attendances,
  CASE WHEN h.row_no IS NULL THEN r.first_signup ELSE h.first_signup END AS first_signup,
  CASE WHEN h.row_no IS NULL THEN r.first_attendance ELSE h.first_attendance END AS first_attendance,
  CASE WHEN h.row_no IS NULL THEN r.days_since_last_signup ELSE h.days_since_last_signup END AS days_since_last_signup,
  CASE WHEN h.row_no IS NULL THEN r.days_since_last_attendance ELSE h.days_since_last_attendance END AS days_since_last_attendance,
  CASE WHEN h.row_no IS NULL THEN r.status ELSE h.status END AS status
FROM roster r LEFT JOIN hits h ON r.hub = h.hub AND r.row_no = h.row_no
"""

NEW_MEMBERS_SQL = f"""
WITH s AS ({ATTENDANCE_SUMMARY_SQL}),
m AS (SELECT * FROM s WHERE NOT EXISTS (
        SELECT 1 FROM roster r WHERE r.hub = s.hub AND r.email IS NOT DISTINCT FROM s.email)),
last_rows AS (SELECT hub, max(row_no) AS last_row FROM roster GROUP BY hub)
SELECT m.hub,
  CAST(coalesce(l.last_row, 3) + row_number() OVER (PARTITION BY m.hub
       ORDER BY m.date_joined ASC NULLS LAST, m.email ASC NULLS LAST) AS BIGINT) AS row_no,
  m.first_name, m.last_name, m.email, m.phone,
  strftime(m.date_joined, '%Y-%m-%d %H:%M:%S') ||
    CASE WHEN epoch_us(m.date_joined) % 1000000 <> 0
         THEN '.' || lpad(CAST(epoch_us(m.date_joined) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS date_joined,
  m.total_signups, m.total_attendances, m.first_signup, m.first_attendance,
  m.days_since_last_signup, m.days_since_last_attendance, 'HOT LEAD' AS status
FROM m LEFT JOIN last_rows l ON l.hub = m.hub
"""

HUBS_WITHOUT_EVENTS_SQL = f"""
SELECT DATE '2021-06-01' AS date, 'mobilize_script' AS script, hub_name AS hub,
  'No mobilize events associated with hub email ' || hub_email AS error, 'NA' AS traceback,
  'NA' AS other_messages
FROM hubs WHERE hub_name NOT IN (SELECT DISTINCT hub FROM ({LATEST_SIGNUPS_SQL}))
"""

ROSTER_SYNC_SQL = f"({ROSTER_REFRESH_SQL}) UNION ALL ({NEW_MEMBERS_SQL})"

HUB_STATUS_COUNTS_SQL = f"""
SELECT hub, status, CAST(count(*) AS BIGINT) AS members FROM ({ROSTER_SYNC_SQL}) GROUP BY hub, status
"""

EVENT_ATTENDANCE_SQL = f"""
WITH l AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id {_NEWEST}) AS rn FROM participations) WHERE rn = 1),
a AS (SELECT event_id, CAST(count(*) AS BIGINT) AS signups,
        CAST(count(*) FILTER (WHERE attended) AS BIGINT) AS attended,
        CAST(count(*) FILTER (WHERE NOT attended) AS BIGINT) AS no_shows,
        CAST(count(*) FILTER (WHERE attended IS NULL) AS BIGINT) AS unknown,
        CAST(count(*) FILTER (WHERE status = 'CANCELLED') AS BIGINT) AS cancelled
      FROM l GROUP BY event_id)
SELECT a.event_id, e.title, e.creator__email_address, a.signups, a.attended, a.no_shows, a.unknown,
  a.cancelled, CAST(a.attended AS DOUBLE) / NULLIF(a.attended + a.no_shows, 0) AS show_rate
FROM a LEFT JOIN hub_events e ON e.id = a.event_id
"""

SIGNUP_TREND_BY_MONTH_SQL = f"""
WITH l AS ({LATEST_SIGNUPS_SQL}), s AS ({ATTENDANCE_SUMMARY_SQL}),
c AS (SELECT hub, CAST(date_trunc('month', created_date) AS DATE) AS month, count(*) AS signups,
        count(*) FILTER (WHERE attended) AS attended FROM l GROUP BY ALL),
j AS (SELECT hub, CAST(date_trunc('month', date_joined) AS DATE) AS month, count(*) AS new_members
      FROM s GROUP BY ALL)
SELECT coalesce(c.hub, j.hub) AS hub, coalesce(c.month, j.month) AS month,
  CAST(coalesce(c.signups, 0) AS BIGINT) AS signups, CAST(coalesce(c.attended, 0) AS BIGINT) AS attended,
  CAST(coalesce(j.new_members, 0) AS BIGINT) AS new_members
FROM c FULL OUTER JOIN j ON c.hub = j.hub AND c.month = j.month
"""

ROSTER_MASTER_OVERLAP_SQL = """
WITH mk AS (SELECT nullif(lower(email), '') AS ek,
                   nullif(right(regexp_replace(phone, '[^0-9]', '', 'g'), 10), '') AS pk
            FROM master_contacts),
r AS (SELECT hub, nullif(lower(email), '') AS ek,
             nullif(right(regexp_replace(phone, '[^0-9]', '', 'g'), 10), '') AS pk FROM roster),
f AS (SELECT hub,
        ek IN (SELECT ek FROM mk WHERE ek IS NOT NULL) AS e,
        pk IN (SELECT pk FROM mk WHERE pk IS NOT NULL) AS p FROM r)
SELECT hub, CAST(count(*) AS BIGINT) AS members,
  CAST(count(*) FILTER (WHERE coalesce(e, false)) AS BIGINT) AS by_email,
  CAST(count(*) FILTER (WHERE coalesce(p, false)) AS BIGINT) AS by_phone,
  CAST(count(*) FILTER (WHERE coalesce(e, false) OR coalesce(p, false)) AS BIGINT) AS either
FROM f GROUP BY hub
"""

HUB_GROWTH_FUNNEL_SQL = f"""
SELECT hub, CAST(date_trunc('month', date_joined) AS DATE) AS month, CAST(count(*) AS BIGINT) AS joined,
  CAST(count(*) FILTER (WHERE total_attendances > 0) AS BIGINT) AS attended_once,
  CAST(count(*) FILTER (WHERE status = 'Active Member') AS BIGINT) AS active
FROM ({MEMBER_STATUSES_SQL}) GROUP BY ALL
"""

HUB_EVENT_CALENDAR_SQL = f"""
SELECT hub, CAST(date_trunc('week', start_date) AS DATE) AS week, count(DISTINCT event_id) AS events,
       count(*) AS signups, count(*) FILTER (attended) AS attended
FROM ({LATEST_SIGNUPS_SQL}) GROUP BY ALL
"""

MEMBER_STATUS_HISTORY_SQL = f"""
WITH span AS (SELECT date_trunc('month', min(created_date)) AS since FROM participations),
months AS (SELECT unnest(generate_series(since, TIMESTAMP '2021-06-01', INTERVAL 1 MONTH)) AS t FROM span),
known AS (SELECT * EXCLUDE (rn) FROM (
  SELECT t, p.*, row_number() OVER (PARTITION BY t, hub, id {_NEWEST}) AS rn
  FROM ({HUB_PARTICIPATIONS_SQL}) p JOIN months ON created_date < t) WHERE rn = 1),
members AS (SELECT t, hub, user__email_address, min(created_date) AS joined, count(*) AS signups,
            max(start_date) AS last_start FROM known GROUP BY t, hub, user__email_address),
aged AS (SELECT *, date_diff('day', CAST(last_start AS DATE), CAST(t AS DATE)) AS days FROM members),
classified AS (SELECT hub, CAST(t AS DATE) AS month, CASE
  WHEN joined >= t - INTERVAL 7 DAY THEN 'HOT LEAD'
  WHEN joined >= t - INTERVAL 60 DAY THEN 'Prospective/New Member'
  WHEN signups > 2 AND days < 60 THEN 'Active Member'
  WHEN signups > 2 AND days >= 60 THEN 'Inactive Member'
  WHEN signups <= 2 THEN 'Never got involved'
  ELSE 'error' END AS status FROM aged)
SELECT hub, month, status, count(*) AS members FROM classified GROUP BY hub, month, status
"""
