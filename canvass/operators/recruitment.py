"""How well contact sources recruit: which of their people turn up among event signups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.roster import latest_versions


def email_key(email: str) -> Column:
    """The address in small letters, without spaces around it; NULL for what is no address."""
    key = F.lower(F.trim(email))
    return F.when(key.contains("@"), key)


def source_yield(sources: DataFrame, contacts: DataFrame, participations: DataFrame) -> DataFrame:
    """Per source: distinct people, those who signed up for any event, and those who attended one.

    ``sources (source_id, kind)`` lists what to report, ``contacts (source_id,
    email)`` who is in it.  Signups count in their newest version, cancelled
    ones included.  Someone in several sources counts in each.
    """
    people = latest_versions(participations, ["id"]).groupBy(email_key("user__email_address").alias("key")).agg(
        F.coalesce(F.bool_or("attended"), F.lit(False)).alias("came")).where("key IS NOT NULL")
    named = contacts.select("source_id", email_key("email").alias("key")).where("key IS NOT NULL").distinct()
    counts = named.join(people, "key", "left").groupBy("source_id").agg(
        F.count("*").alias("contacts"), F.count("came").alias("signed_up"), F.count_if("came").alias("attended"))
    names = ["contacts", "signed_up", "attended"]
    return sources.join(counts, "source_id", "left").select(
        "source_id", "kind", *[F.coalesce(c, F.lit(0)).alias(c) for c in names],
        F.try_divide(F.col("attended").cast("double"), F.col("contacts").cast("double")).alias("attended_rate"))
