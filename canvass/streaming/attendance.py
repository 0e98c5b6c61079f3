"""Attendance summary kept current as signup versions stream in.

1. Signup versions are tagged with their hubs (a join against the static hub and
   event tables).  A streaming aggregation keeps each signup's versions in
   Spark's state store, stamped with the time of their batch, and returns those
   of the signups that a batch touches: the newest before it and the newest now.
2. The newest versions also lie in a table bucketed by member.  A batch takes the
   earlier version of each touched signup out, puts the new one in, and sums up
   the members of the buckets concerned.  It reads and writes no other bucket.

A late version therefore replaces the earlier one's contribution, also when it
moves the signup to another member.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from canvass.operators import roster as ops
from canvass.schemas import PARTICIPATIONS, ROSTER
from canvass.session import AS_OF, configure_session, new_work_dir
from canvass.sources.tables import read_table
from canvass.streaming.buckets import BucketedTable, bucket_of
from canvass.streaming.sources import configure_streams, stream_table

# What a summary needs of each signup.
SIGNUP_FIELDS = [
    "user__email_address", "user__given_name", "user__family_name", "user__phone_number", "created_date", "start_date", "attended",
]
SIGNUPS = StructType([StructField("hub", StringType()), PARTICIPATIONS["id"], *(PARTICIPATIONS[c] for c in SIGNUP_FIELDS)])
SUMMARY = StructType([
    StructField(c, TimestampNTZType()) if c == "date_joined" else ROSTER[c] for c in ops.SUMMARY_COLUMNS])


def versions_by_signup(tagged: DataFrame) -> DataFrame:
    """Every signup's versions, each with the time of the batch that brought it."""
    version = F.struct(ops.newest_version_key().alias("key"), F.struct(*SIGNUP_FIELDS).alias("signup"), "seen")
    return tagged.withColumn("seen", F.current_timestamp()).groupBy("hub", "id").agg(F.collect_set(version).alias("versions"))


def changed_signups(touched: DataFrame) -> DataFrame:
    """The newest version of each touched signup, and the one it replaces (NULL for a new signup)."""
    now = F.array_max("versions.seen")
    before = F.filter("versions", lambda v: v["seen"] < now)
    return touched.select("hub", "id", F.array_max("versions")["signup"].alias("signup"), F.array_max(before)["signup"].alias("replaced"))


def start_attendance_stream(
    spark: SparkSession, participations_location: str, hubs: DataFrame, hub_events: DataFrame,
    out_dir: str, as_of: dt.datetime = AS_OF, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume from ``out_dir``'s checkpoint) the streaming attendance summary."""
    configure_streams(spark)
    parts = stream_table(spark, participations_location, PARTICIPATIONS, max_files_per_trigger)

    def member(email: Column | str) -> Column:
        return bucket_of("hub", email)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        path = f"{out_dir}/changes/batch={batch_id}"
        changed_signups(batch).write.mode("overwrite").parquet(path)
        changes = session.read.parquet(path)
        touched = changes.select(member("signup.user__email_address").alias("b")).union(
            changes.where("replaced IS NOT NULL").select(member("replaced.user__email_address").alias("b")))
        buckets = [r["b"] for r in touched.distinct().collect()]
        signups = BucketedTable(session, f"{out_dir}/signups", SIGNUPS)
        kept = signups.read_before(batch_id, buckets).join(changes.select("hub", "id"), ["hub", "id"], "left_anti")
        newest = kept.select(*SIGNUPS.names).unionByName(changes.select("hub", "id", "signup.*"))
        written = signups.write(newest, member("user__email_address"), batch_id, buckets)
        summary = ops.attendance_summary(written, as_of).select(*ops.SUMMARY_COLUMNS)
        BucketedTable(session, f"{out_dir}/summary", SUMMARY).write(summary, member("email"), batch_id, buckets)

    versions = versions_by_signup(ops.hub_participations(parts, hub_events, hubs))
    writer = versions.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_attendance_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary table as of the last complete batch."""
    return BucketedTable(spark, f"{out_dir}/summary", SUMMARY).read()


def attendance_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the signups of ``data_dir`` to completion and return the summary table."""
    configure_session(spark)
    out_dir = new_work_dir(spark, "attendance-stream")
    query = start_attendance_stream(
        spark, f"{data_dir.rstrip('/')}/participations.parquet",
        read_table(spark, data_dir, "hubs"), read_table(spark, data_dir, "hub_events"), out_dir,
    )
    query.awaitTermination()
    return read_attendance_summary(spark, out_dir)
