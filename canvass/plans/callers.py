"""Caller-report jobs over the login log in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import callers as ops
from canvass.session import configure_session
from canvass.sources.tables import read_table


def _shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return ops.caller_shifts(read_table(spark, data_dir, "callers"))


def caller_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shifts(spark, data_dir)


def caller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.caller_metrics(_shifts(spark, data_dir))


def shifts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.shifts_by_date(_shifts(spark, data_dir))


def top_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_callers(_shifts(spark, data_dir))


def returner_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.returner_histogram(_shifts(spark, data_dir))


def ready_minutes_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ready_minutes_by_date(_shifts(spark, data_dir))


def approx_ready_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_ready_minutes_quantiles(_shifts(spark, data_dir))


def caller_retention_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.caller_retention_by_week(_shifts(spark, data_dir))


def caller_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the shift table and every caller report under ``out_dir``.

    Logins are folded into shifts once; the reports are aggregations of the
    written shift table, so the login log is scanned a single time.
    """
    paths = {name: f"{out_dir}/{name}" for name in (
        "caller_shifts", "caller_metrics", "shifts_by_date", "top_callers", "returner_histogram",
        "ready_minutes_by_date", "approx_ready_minutes_quantiles", "caller_retention_by_week", "caller_shift_gaps")}
    _shifts(spark, data_dir).write.mode("overwrite").parquet(paths["caller_shifts"])
    shifts = spark.read.parquet(paths["caller_shifts"])
    reports = {
        "caller_metrics": ops.caller_metrics, "shifts_by_date": ops.shifts_by_date,
        "top_callers": ops.top_callers, "returner_histogram": ops.returner_histogram,
        "ready_minutes_by_date": ops.ready_minutes_by_date,
        "approx_ready_minutes_quantiles": ops.approx_ready_minutes_quantiles,
        "caller_retention_by_week": ops.caller_retention_by_week, "caller_shift_gaps": ops.caller_shift_gaps,
    }
    for name, build in reports.items():
        build(shifts).write.mode("overwrite").parquet(paths[name])
    return paths


def caller_shift_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.caller_shift_gaps(_shifts(spark, data_dir))
