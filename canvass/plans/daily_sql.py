"""Reference SQL (DuckDB dialect) stating what the daily hub run sends."""

from __future__ import annotations

from canvass.plans.crm_sql import CRM_SYNC_SQL
from canvass.plans.roster_sql import NEW_MEMBERS_SQL, ROSTER_SYNC_SQL

_SYNC_OF_NEW_ROSTER = CRM_SYNC_SQL.replace("FROM roster r", "FROM new_roster r")
_SEND_EVERYONE = CRM_SYNC_SQL.replace("FROM roster r", "FROM new_roster r").replace("WHERE m.last_sync IS NULL OR", "WHERE true OR")

HUB_DAILY_SYNC_SQL = f"""
WITH added AS ({NEW_MEMBERS_SQL}), new_roster AS ({ROSTER_SYNC_SQL})
SELECT *, (hub, row_no) IN (SELECT (hub, row_no) FROM added) AS appended FROM ({_SYNC_OF_NEW_ROSTER})
UNION
SELECT *, true AS appended FROM ({_SEND_EVERYONE}) WHERE (hub, row_no) IN (SELECT (hub, row_no) FROM added)
"""
