"""Reference SQL (DuckDB dialect) stating what the CRM-sync outputs are."""

from __future__ import annotations

_PARSED_MARKS = """
SELECT hub, coalesce(try_strptime(substr(date_of_ea_sync_success, 1, 19), '%Y-%m-%d %H:%M:%S'),
                     try_strptime(substr(date_of_ea_sync_success, 1, 19), '%m/%d/%Y %H:%M:%S')) AS t
FROM sync_control
"""

LAST_SYNC_SQL = f"SELECT hub, CAST(max(t) AS TIMESTAMP) AS last_sync FROM ({_PARSED_MARKS}) GROUP BY hub"

CONTACTS_SINCE_SYNC_SQL = f"""
WITH m AS ({LAST_SYNC_SQL}),
r AS (SELECT r.*, CAST(coalesce(try_strptime(substr(r.date_joined, 1, 19), '%Y-%m-%d %H:%M:%S'),
                           try_strptime(substr(r.date_joined, 1, 19), '%m/%d/%Y %H:%M:%S')) AS TIMESTAMP) AS joined
      FROM roster r JOIN hubs h ON r.hub = h.hub_name)
SELECT r.hub, r.row_no, r.first_name, r.last_name, r.email, r.joined
FROM r LEFT JOIN m ON m.hub = r.hub
WHERE m.last_sync IS NULL OR coalesce(r.joined > m.last_sync, false)
"""

CRM_SYNC_SQL = f"""
SELECT hub, row_no, first_name, last_name, email,
  CAST(json_object('firstName', first_name, 'lastName', last_name,
       'emails', json_array(json_object('email', email, 'isSubscribed', 'true'))) AS VARCHAR) AS payload
FROM ({CONTACTS_SINCE_SYNC_SQL})
"""

ADVANCE_SYNC_SQL = "SELECT hub_name AS hub, '06/01/2021 00:00:00' AS date_of_ea_sync_success FROM hubs"

DELIVER_OUTBOX_SQL = f"""
SELECT hub, row_no,
  NOT (email IS NULL OR email = '' OR NOT contains(email, '@') OR regexp_matches(email, '\\s')) AS ok
FROM ({CONTACTS_SINCE_SYNC_SQL})
"""

SUBSCRIBE_CONTACTS_SQL = f"""
SELECT hub, lower(email) AS email, true AS is_subscribed
FROM ({CONTACTS_SINCE_SYNC_SQL}) WHERE email IS NOT NULL AND email <> '' GROUP BY hub, lower(email)
"""
