"""Call-report jobs: each reads the dialer and answer logs from ``data_dir``.

``call_report`` is the production job: it writes the call metric table and
the report tables rolled up from it.  The other functions return one report
as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import calls as ops
from canvass.operators import callers as caller_ops
from canvass.session import configure_session, new_work_dir
from canvass.sources.tables import read_table


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return ops.call_base(read_table(spark, data_dir, "call_results"), read_table(spark, data_dir, "script_results"))


def call_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the call metric table and the four report tables under ``out_dir``.

    The base is aggregated once into the metric table; the phone-bank,
    programme and state reports are roll-ups of that small written table,
    so the large logs are scanned once for all of them.
    """
    base = _base(spark, data_dir)
    paths = {name: f"{out_dir}/{name}" for name in (
        "call_metrics", "program_totals", "results_by_phonebank", "conversations_by_state",
        "persuasion_effectiveness")}
    ops.call_metrics(base).write.mode("overwrite").parquet(paths["call_metrics"])
    metrics = spark.read.parquet(paths["call_metrics"])
    ops.rollup_measures(metrics, []).write.mode("overwrite").parquet(paths["program_totals"])
    ops.rollup_measures(metrics, ["date_called", "state"]).write.mode("overwrite").parquet(
        paths["results_by_phonebank"])
    metrics.groupBy("state").sum("talking_to_correct_person_total").withColumnRenamed(
        "sum(talking_to_correct_person_total)", "talking_to_correct_person_total"
    ).write.mode("overwrite").parquet(paths["conversations_by_state"])
    persuasion = ops.persuasion_effectiveness(read_table(spark, data_dir, "script_results"))
    persuasion.write.mode("overwrite").parquet(paths["persuasion_effectiveness"])
    return paths


def call_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the call report and return its call metric table."""
    paths = call_report(spark, data_dir, new_work_dir(spark, "call-report"))
    return spark.read.parquet(paths["call_metrics"])


def call_metrics_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call metric table as one lazy plan (no writes)."""
    return ops.call_metrics(_base(spark, data_dir))


def call_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return _base(spark, data_dir)


def program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.program_totals(_base(spark, data_dir))


def results_by_phonebank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.results_by_phonebank(_base(spark, data_dir))


def conversations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.conversations_by_state(_base(spark, data_dir))


def rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return ops.rating_pairs(read_table(spark, data_dir, "script_results"))


def persuasion_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return ops.persuasion_effectiveness(read_table(spark, data_dir, "script_results"))


def caller_login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.caller_login_activity(_base(spark, data_dir))


def approx_distinct_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_voters(_base(spark, data_dir))


def voter_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.voter_attempts(_base(spark, data_dir))


def cumulative_campaign_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cumulative_campaign_progress(_base(spark, data_dir))


def line_day_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    shifts = caller_ops.caller_shifts(read_table(spark, data_dir, "callers"))
    return caller_ops.line_day_scorecard(_base(spark, data_dir), shifts)


def redial_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.redial_list(_base(spark, data_dir), read_table(spark, data_dir, "call_results"))
