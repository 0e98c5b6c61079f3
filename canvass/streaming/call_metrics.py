"""Call metrics kept current while dialer and answer rows stream in.

Plan:

1. Both logs are read as append-only streams and unioned into one stream of
   per-call facts (dialer fields from call rows, tagged answers from answer
   rows), each stamped with the time of its batch.
2. A streaming aggregation keeps the distinct facts of every call in Spark's
   state store.  For each call that a batch touches it returns all of them, so
   the call's row before the batch and its row now are both maxima over them.
3. ``foreachBatch`` takes the old row out of its group and counts the new one,
   then adds these changes to the previous version of the small metrics table,
   writing the next version.  A replayed batch has its first attempt's time and
   recomputes the same version from the same predecessor, so restarts never
   double count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from canvass.operators import calls as ops
from canvass.schemas import CALL_RESULTS, SCRIPT_RESULTS
from canvass.session import configure_session, new_work_dir
from canvass.streaming.sources import batch_version, configure_streams, latest_version, previous_version, stream_table

CALL_FIELDS = list(ops.CALL_COLUMNS)
ANSWER_FIELDS = ["rating", "ballot", "referral", "disposition"]
FOLD_FIELDS = CALL_FIELDS + ANSWER_FIELDS


def call_facts(calls: DataFrame, answers: DataFrame) -> DataFrame:
    """Both logs as one stream of per-call facts."""
    from_calls = calls.select(
        "id", F.lit(True).alias("is_call"), *CALL_FIELDS,
        *[F.lit(None).cast("string").alias(c) for c in ANSWER_FIELDS],
    )
    tagged = ops.call_answers_tagged(answers)
    from_answers = tagged.select(
        F.col("call_result_id").alias("id"), F.lit(False).alias("is_call"),
        *[F.lit(None).cast("string").alias(c) for c in CALL_FIELDS], *ANSWER_FIELDS,
    )
    return from_calls.unionByName(from_answers)


def facts_by_call(facts: DataFrame) -> DataFrame:
    """Every call's distinct facts, each with the time of the batch that brought it."""
    stamped = facts.withColumn("seen", F.current_timestamp())
    return stamped.groupBy("id").agg(F.collect_set(F.struct("seen", "is_call", *FOLD_FIELDS)).alias("facts"))


def signed_calls(touched: DataFrame) -> DataFrame:
    """Each touched call's row as it is now (sign 1) and as it was before the batch (sign -1).

    A call has a row once its call record is known; answers alone give none.
    """
    now = F.array_max("facts.seen")

    def row(facts: Column, sign: int) -> Column:
        maxima = [F.array_max(facts.getField(f)).alias(f) for f in FOLD_FIELDS]
        return F.struct(F.lit(sign).alias("sign"), F.exists(facts, lambda x: x["is_call"]).alias("has_call"), *maxima)

    before = F.filter("facts", lambda x: x["seen"] < now)
    return touched.select("id", F.inline(F.array(row(F.col("facts"), 1), row(before, -1)))).where("has_call").drop("has_call")


def signed_counts(signed: DataFrame) -> DataFrame:
    """Signed count measures per report group of the changed calls."""
    rows = ops.reported_calls(ops.with_state_and_exclusion(signed))
    aggs = [
        F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("sign")).otherwise(0)).cast("bigint").alias(name)
        for name, cond in ops.count_indicators().items()
    ]
    return rows.groupBy(*ops.CALL_KEYS).agg(*aggs)


def merge_counts(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Add signed deltas to the previous counts; groups left with no dials vanish."""
    combined = deltas if previous is None else previous.select(*ops.CALL_KEYS, *ops.COUNT_COLUMNS).unionByName(deltas)
    summed = combined.groupBy(*ops.CALL_KEYS).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ops.COUNT_COLUMNS]
    )
    return summed.where(F.col("dials") > 0)


def start_call_metrics_stream(
    spark: SparkSession, calls_location: str, answers_location: str, out_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start (or resume, from ``out_dir``'s checkpoint) the streaming call report."""
    configure_streams(spark)
    calls = stream_table(spark, calls_location, CALL_RESULTS, max_files_per_trigger)
    answers = stream_table(spark, answers_location, SCRIPT_RESULTS, max_files_per_trigger)
    touched = facts_by_call(call_facts(calls, answers))
    counts_root = f"{out_dir}/counts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        prev_path = previous_version(session, counts_root, batch_id)
        previous = session.read.parquet(prev_path) if prev_path else None
        merge_counts(previous, signed_counts(signed_calls(batch))).write.mode("overwrite").parquet(
            batch_version(counts_root, batch_id)
        )

    writer = touched.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_call_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current result table: latest counts with rates derived."""
    path = latest_version(spark, f"{out_dir}/counts")
    if path is None:
        calls = StructType([StructField("id", LongType()), *(StructField(c, StringType()) for c in FOLD_FIELDS)])
        return ops.measures_at(ops.with_state_and_exclusion(spark.createDataFrame([], calls)), ops.CALL_KEYS).limit(0)
    counts = spark.read.parquet(path)
    return ops.with_rates(counts).select(*ops.CALL_KEYS, *ops.MEASURE_COLUMNS)


def call_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the call and answer logs of ``data_dir`` to completion and return the result table."""
    out_dir = new_work_dir(spark, "call-metrics-stream")
    query = start_call_metrics_stream(
        spark, f"{data_dir.rstrip('/')}/call_results.parquet", f"{data_dir.rstrip('/')}/script_results.parquet",
        out_dir,
    )
    query.awaitTermination()
    return read_call_metrics(spark, out_dir)
