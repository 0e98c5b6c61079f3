"""Reference SQL (DuckDB dialect) stating what the welcome-message outputs are."""

from __future__ import annotations

_FORMS = "SELECT * FROM sheet_rows WHERE source_id NOT IN (SELECT source_id FROM sheet_sources)"

FORM_RESPONSES_SQL = f"""
WITH f AS ({_FORMS}),
h AS (SELECT source_id, generate_subscripts(cells, 1) - 1 AS pos, unnest(cells) AS cell FROM f WHERE row_no = 1),
c AS (SELECT source_id,
        max(pos) FILTER (WHERE lower(cell) = 'email') AS email_col,
        max(pos) FILTER (WHERE lower(cell) <> 'email' AND contains(lower(cell), 'name')
                         AND contains(lower(cell), 'first')) AS first_col
      FROM h GROUP BY source_id)
SELECT f.source_id, f.row_no, nullif(f.cells[c.first_col + 1], '') AS first_name,
  nullif(f.cells[c.email_col + 1], '') AS email
FROM f LEFT JOIN c ON c.source_id = f.source_id WHERE f.row_no > 1
"""

LATEST_RESPONSE_SQL = f"""
SELECT source_id, row_no, first_name, email FROM (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY row_no DESC) AS rn
  FROM ({FORM_RESPONSES_SQL})) WHERE rn = 1
"""


def _esc(x: str) -> str:
    return (f"replace(replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
            f"'\"', '&quot;'), '''', '&#39;')")


RENDER_TEMPLATES_SQL = f"""
SELECT source_id,
  array_to_string(list_transform(paragraphs, lambda p: '<p>' || array_to_string(list_transform(coalesce(p, []), lambda r:
      CASE WHEN r.url IS NULL THEN {_esc("coalesce(r.text, '')")}
           ELSE '<a href="' || {_esc("r.url")} || '">' || {_esc("coalesce(r.text, '')")} || '</a>' END), '')
    || '</p>'), '') AS html
FROM form_templates
"""

WELCOME_OUTBOX_SQL = f"""
WITH r AS ({FORM_RESPONSES_SQL}), t AS ({RENDER_TEMPLATES_SQL}),
j AS (SELECT r.source_id, r.row_no, r.email, r.first_name, ft.subject, t.html,
        strpos(t.html, '{{{{firstname}}}}') AS pos
      FROM r JOIN form_templates ft ON ft.source_id = r.source_id JOIN t ON t.source_id = r.source_id
      WHERE r.email IS NOT NULL)
SELECT source_id, row_no, email AS "to", subject,
  CASE WHEN pos > 0 THEN substr(html, 1, pos - 1) || {_esc("coalesce(first_name, '')")} || substr(html, pos + 13)
       ELSE html END AS html_body
FROM j
"""
