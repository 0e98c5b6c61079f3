"""Recruitment jobs over contact sheets, sign-up forms and event signups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import contacts, messaging, recruitment
from canvass.plans.contacts_sql import CONFORM_CONTACTS_SQL, VALIDATE_SOURCES_SQL
from canvass.plans.messaging_sql import FORM_RESPONSES_SQL
from canvass.session import configure_session
from canvass.sources.tables import read_table

# Reference SQL (DuckDB dialect).
SOURCE_YIELD_SQL = f"""
WITH sources AS (
  SELECT source_id, 'sheet' AS kind FROM ({VALIDATE_SOURCES_SQL}) WHERE valid
  UNION SELECT source_id, 'form' FROM sheet_rows WHERE source_id NOT IN (SELECT source_id FROM sheet_sources)),
people AS (
  SELECT DISTINCT source_id, lower(trim(email)) AS k FROM (
    SELECT source_id, email FROM ({CONFORM_CONTACTS_SQL}) UNION ALL SELECT source_id, email FROM ({FORM_RESPONSES_SQL}))
  WHERE contains(email, '@')),
newest AS (SELECT id, lower(trim(user__email_address)) AS k, attended, row_number() OVER (PARTITION BY id
  ORDER BY created_date DESC NULLS LAST, CASE WHEN attended THEN 2 WHEN NOT attended THEN 1 ELSE 0 END DESC,
    user_id DESC NULLS LAST, user__given_name DESC NULLS LAST, user__family_name DESC NULLS LAST,
    user__email_address DESC NULLS LAST) AS rn FROM participations),
seen AS (SELECT k, max(CASE WHEN attended THEN 1 ELSE 0 END) AS came FROM newest WHERE rn = 1 GROUP BY k),
counts AS (SELECT p.source_id, count(*) AS contacts, count(s.k) AS signed_up, count(*) FILTER (WHERE s.came = 1) AS attended
           FROM people p LEFT JOIN seen s ON s.k = p.k GROUP BY p.source_id)
SELECT s.source_id, s.kind, coalesce(c.contacts, 0) AS contacts, coalesce(c.signed_up, 0) AS signed_up,
  coalesce(c.attended, 0) AS attended, CAST(c.attended AS DOUBLE) / c.contacts AS attended_rate
FROM sources s LEFT JOIN counts c ON c.source_id = s.source_id
"""


def source_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid contact sheet and per sign-up form: people, signups, attendees."""
    configure_session(spark)
    registry, grid = read_table(spark, data_dir, "sheet_sources"), read_table(spark, data_dir, "sheet_rows")
    validation, forms = contacts.validate_sources(registry, grid), messaging.form_rows(grid, registry)
    sources = validation.where("valid").select("source_id", F.lit("sheet").alias("kind")).unionByName(
        forms.select("source_id").distinct().withColumn("kind", F.lit("form")))
    emails = contacts.conform_contacts(grid, validation, bound=registry).select("source_id", "email").unionByName(
        messaging.form_responses(forms).select("source_id", "email"))
    return recruitment.source_yield(sources, emails, read_table(spark, data_dir, "participations"))
