"""Model jobs: train on the earlier timeline, return held-out predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import models as ops
from canvass.plans.calls import call_base
from canvass.session import configure_session
from canvass.sources.tables import read_table


def no_show_model(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return ops.no_show_model(
        read_table(spark, data_dir, "participations"), read_table(spark, data_dir, "hub_events"),
        read_table(spark, data_dir, "hubs"),
    )


def contact_reach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.contact_reach_model(call_base(spark, data_dir))
