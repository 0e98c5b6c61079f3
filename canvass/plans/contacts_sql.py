"""Reference SQL (DuckDB dialect) stating what one consolidation run returns.

The ledger is empty, as before the first run.
"""

from __future__ import annotations

_ROLE = """CASE
    WHEN contains(lower(cell), 'email') THEN 'email'
    WHEN contains(lower(cell), 'name') AND contains(lower(cell), 'first') THEN 'first'
    WHEN contains(lower(cell), 'name') AND contains(lower(cell), 'last') THEN 'last'
    WHEN contains(lower(cell), 'phone') THEN 'phone'
    WHEN contains(lower(cell), 'synced date') THEN 'stamp' END"""

RESOLVE_COLUMNS_SQL = f"""
WITH h AS (SELECT DISTINCT source_id, cells FROM sheet_rows
           WHERE row_no = 1 AND source_id IN (SELECT source_id FROM sheet_sources)),
c AS (SELECT source_id, generate_subscripts(cells, 1) - 1 AS pos, unnest(cells) AS cell FROM h),
r AS (SELECT source_id, pos, {_ROLE} AS role FROM c)
SELECT h.source_id,
  CAST(max(pos) FILTER (WHERE role = 'email') AS INTEGER) AS email_col,
  CAST(max(pos) FILTER (WHERE role = 'first') AS INTEGER) AS first_col,
  CAST(max(pos) FILTER (WHERE role = 'last') AS INTEGER) AS last_col,
  CAST(max(pos) FILTER (WHERE role = 'phone') AS INTEGER) AS phone_col,
  CAST(max(pos) FILTER (WHERE role = 'stamp') AS INTEGER) AS stamp_col
FROM h LEFT JOIN r ON r.source_id = h.source_id GROUP BY h.source_id
"""

_VALIDATION = f"""
SELECT s.source_id, s.source_order, rc.email_col, rc.first_col, rc.last_col, rc.phone_col, rc.stamp_col,
  CASE WHEN s.source_id NOT IN (SELECT source_id FROM sheet_rows)
    THEN 'Issue accessing worksheet. Check that worksheet title is correctly copied in configuration sheet. '
    ELSE nullif(
      CASE WHEN rc.email_col IS NULL AND rc.phone_col IS NULL
           THEN 'No email or phone column, or columns are mislabeled. ' ELSE '' END ||
      CASE WHEN rc.first_col IS NULL AND rc.last_col IS NULL
           THEN 'No first name nor last name columns, or columns are mislabeled. ' ELSE '' END, '')
  END AS errors
FROM sheet_sources s LEFT JOIN ({RESOLVE_COLUMNS_SQL}) rc ON rc.source_id = s.source_id
"""

VALIDATE_SOURCES_SQL = f"""
SELECT source_id, source_order, errors IS NULL AS valid, errors FROM ({_VALIDATION})
"""

SOURCE_STATUS_SQL = f"""
SELECT source_id, coalesce(errors, 'Last Synced 06/01/2021') AS status FROM ({_VALIDATION})
"""

CONFORM_CONTACTS_SQL = f"""
WITH v AS ({_VALIDATION})
SELECT g.source_id, v.source_order, g.row_no,
  nullif(g.cells[v.first_col + 1], '') AS first_name,
  nullif(g.cells[v.last_col + 1], '') AS last_name,
  nullif(lower(g.cells[v.email_col + 1]), '') AS email,
  nullif(right(regexp_replace(g.cells[v.phone_col + 1], '[^0-9]', '', 'g'), 10), '') AS phone,
  coalesce(g.cells[v.stamp_col + 1] <> '', false) AS stamped
FROM sheet_rows g JOIN v ON v.source_id = g.source_id
WHERE v.errors IS NULL AND g.row_no > 1
"""

PENDING_CONTACTS_SQL = f"SELECT * FROM ({CONFORM_CONTACTS_SQL}) WHERE NOT stamped"

_MATCHED = f"""
WITH p AS ({PENDING_CONTACTS_SQL}),
me AS (SELECT nullif(lower(email), '') AS k, min(row_no) AS r FROM master_contacts GROUP BY 1),
mp AS (SELECT nullif(right(regexp_replace(phone, '[^0-9]', '', 'g'), 10), '') AS k, min(row_no) AS r
       FROM master_contacts GROUP BY 1)
SELECT p.*, me.r AS email_row, mp.r AS phone_row
FROM p LEFT JOIN me ON me.k = p.email LEFT JOIN mp ON mp.k = p.phone
"""

MATCH_CONTACTS_SQL = f"""
SELECT source_id, row_no, email, phone, email_row, phone_row FROM ({_MATCHED})
"""

_CLASSIFIED = f"""
SELECT *,
  CASE WHEN email IS NULL AND phone IS NULL THEN 'reject'
       WHEN email_row IS NULL AND phone_row IS NULL THEN 'insert'
       WHEN email_row IS NOT NULL AND phone IS NOT NULL AND phone_row IS NULL THEN 'set_phone'
       WHEN phone_row IS NOT NULL AND email IS NOT NULL AND email_row IS NULL THEN 'set_email'
       ELSE 'noop' END AS action,
  coalesce(email_row IS NOT NULL AND phone_row IS NOT NULL AND email_row <> phone_row, false) AS conflict
FROM ({_MATCHED})
"""

CLASSIFY_CONTACTS_SQL = f"SELECT source_id, row_no, action, conflict FROM ({_CLASSIFIED})"

_DEDUPED = f"""
WITH i AS (SELECT * FROM ({_CLASSIFIED}) WHERE action = 'insert')
SELECT i.*, (i.email IS NULL OR NOT EXISTS (
              SELECT 1 FROM i j WHERE j.email = i.email
                AND (j.source_order < i.source_order OR (j.source_order = i.source_order AND j.row_no < i.row_no))))
        AND (i.phone IS NULL OR NOT EXISTS (
              SELECT 1 FROM i j WHERE j.phone = i.phone
                AND (j.source_order < i.source_order OR (j.source_order = i.source_order AND j.row_no < i.row_no))))
        AS kept
FROM i
"""

DEDUPE_INSERTS_SQL = f"SELECT source_id, row_no, kept FROM ({_DEDUPED})"

PATCH_CONTACTS_SQL = f"""
WITH c AS ({_CLASSIFIED}),
ne AS (SELECT phone_row AS r, arg_max(email, source_order * 1e12 + row_no) AS v FROM c
       WHERE action = 'set_email' GROUP BY phone_row),
np AS (SELECT email_row AS r, arg_max(phone, source_order * 1e12 + row_no) AS v FROM c
       WHERE action = 'set_phone' GROUP BY email_row)
SELECT m.row_no, m.first_name, m.last_name,
  CASE WHEN ne.r IS NOT NULL THEN ne.v ELSE m.email END AS email,
  CASE WHEN np.r IS NOT NULL THEN np.v ELSE m.phone END AS phone
FROM master_contacts m LEFT JOIN ne ON ne.r = m.row_no LEFT JOIN np ON np.r = m.row_no
"""

MERGE_CONTACTS_SQL = f"""
SELECT CAST((SELECT max(row_no) FROM master_contacts)
            + row_number() OVER (ORDER BY source_order, row_no) AS BIGINT) AS row_no,
  first_name, last_name, email, phone
FROM ({_DEDUPED}) WHERE kept
"""

CONTACT_CONSOLIDATION_SQL = f"({PATCH_CONTACTS_SQL}) UNION ALL ({MERGE_CONTACTS_SQL})"

MARK_SYNCED_SQL = f"""
WITH c AS ({_CLASSIFIED}), d AS ({_DEDUPED})
SELECT c.source_id, c.row_no, DATE '2021-06-01' AS synced_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.source_id = c.source_id AND d.row_no = c.row_no AND NOT d.kept)
"""

CLASSIFICATION_COUNTS_BY_SOURCE_SQL = f"""
WITH c AS ({_CLASSIFIED}), d AS ({_DEDUPED}), v AS ({_VALIDATION}),
x AS (SELECT c.*, d.kept FROM c LEFT JOIN d ON d.source_id = c.source_id AND d.row_no = c.row_no)
SELECT v.source_id,
  CAST(count(x.row_no) AS BIGINT) AS pending,
  CAST(count(*) FILTER (WHERE x.action = 'insert' AND x.kept) AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE x.action = 'insert' AND NOT x.kept) AS BIGINT) AS held,
  CAST(count(*) FILTER (WHERE x.action = 'set_phone') AS BIGINT) AS set_phone,
  CAST(count(*) FILTER (WHERE x.action = 'set_email') AS BIGINT) AS set_email,
  CAST(count(*) FILTER (WHERE x.action = 'noop') AS BIGINT) AS noop,
  CAST(count(*) FILTER (WHERE x.conflict) AS BIGINT) AS conflict,
  CAST(count(*) FILTER (WHERE x.action = 'reject') AS BIGINT) AS reject
FROM v LEFT JOIN x ON x.source_id = v.source_id WHERE v.errors IS NULL GROUP BY v.source_id
"""

MASTER_DUPLICATE_KEYS_SQL = """
WITH k AS (
  SELECT 'email' AS key_type, nullif(lower(email), '') AS key, row_no FROM master_contacts
  UNION ALL
  SELECT 'phone', nullif(right(regexp_replace(phone, '[^0-9]', '', 'g'), 10), ''), row_no FROM master_contacts)
SELECT key_type, key, CAST(count(*) AS BIGINT) AS rows, min(row_no) AS first_row_no
FROM k WHERE key IS NOT NULL GROUP BY key_type, key HAVING count(*) >= 2
"""
