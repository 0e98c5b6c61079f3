"""Predictive models for organisers, trained and scored with Spark ML.

* No-show model: will a signup attend?  Features are the member's earlier
  signups and attendances (running totals in signup order), the event kind
  (hub-run or national), lead time and start hour/weekday.
* Reach model: will a dial reach the right person?  Features are the dialer
  line, call date, the voter id's state prefix and the voter's earlier
  attempts.

Both train a logistic regression on the earlier part of the timeline and
score the later part, so the reported figures are held-out.  Feature
engineering is column expressions plus a skew-safe running total; training
and scoring are distributed ``pyspark.ml`` stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.calls import TALKED, reported_calls
from canvass.operators.roster import latest_versions
from canvass.operators.running import running_totals
from canvass.sources.tables import broadcast_if_small

TRAIN_SHARE = 0.8


def _time_split(df: DataFrame, time_col: str, share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame, object]:
    """Rows before the ``share`` quantile of ``time_col`` train; the rest test."""
    cut = df.approxQuantile(time_col, [share], 0.001)[0]
    return df.where(F.col(time_col) <= cut), df.where(F.col(time_col) > cut), cut


def _fit_and_score(
    train: DataFrame, test: DataFrame, categorical: list[str], numeric: list[str], label: str,
) -> DataFrame:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features", handleInvalid="keep"
    )
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    fitted = Pipeline(stages=[*indexers, encoder, assembler, model]).fit(train)
    return fitted.transform(test).withColumn("p", vector_to_array("probability")[1])


def signup_features(participations: DataFrame, hub_events: DataFrame, hubs: DataFrame) -> DataFrame:
    """One row per signup (newest version) with its features and outcome."""
    signups = latest_versions(participations, ["id"])
    hub_emails = broadcast_if_small(hubs.select(F.lower("hub_email").alias("_hub_email")).distinct())
    kinds = hub_events.join(
        hub_emails, F.lower(F.col("creator__email_address")) == F.col("_hub_email"), "left"
    ).select(
        F.col("id").alias("_event"),
        F.when(F.col("_hub_email").isNotNull(), "hub").otherwise("national").alias("event_kind"),
    )
    rows = signups.join(kinds, signups["event_id"] == kinds["_event"], "left").select(
        "id", "user_id", "event_id", "created_date", "start_date", "attended",
        F.coalesce("event_kind", F.lit("unknown")).alias("event_kind"),
        ((F.unix_timestamp(F.col("start_date").cast("timestamp"))
          - F.unix_timestamp(F.col("created_date").cast("timestamp"))) / 86400.0).alias("lead_days"),
        F.hour("start_date").cast("string").alias("start_hour"),
        F.dayofweek("start_date").cast("string").alias("start_weekday"),
    )
    # A user's signups and outcomes on one timeline: an outcome is known once the
    # event has started, and counts for signups created after that.
    signed = rows.withColumns({"_at": F.col("created_date").cast("timestamp"), "_outcome": F.lit(0)})
    outcomes = rows.where("attended AND start_date IS NOT NULL").withColumns(
        {"_at": F.col("start_date").cast("timestamp"), "_outcome": F.lit(1)})
    history = running_totals(
        signed.unionByName(outcomes), ["user_id"], [F.col("_at").asc(), F.col("_outcome").asc(), F.col("id").asc()],
        {"prior_signups": 1 - F.col("_outcome"), "prior_attended": F.col("_outcome")},
    ).where("_outcome = 0").drop("_at", "_outcome")
    return history.withColumn(
        "prior_rate", F.when(F.col("prior_signups") > 0, F.col("prior_attended") / F.col("prior_signups"))
        .otherwise(F.lit(-1.0))
    )


def no_show_model(participations: DataFrame, hub_events: DataFrame, hubs: DataFrame) -> DataFrame:
    """Held-out attendance predictions: one row per later signup with a known outcome."""
    feats = signup_features(participations, hub_events, hubs).where(F.col("attended").isNotNull())
    feats = feats.withColumn("label", F.col("attended").cast("double"))
    feats = feats.withColumn("_t", F.unix_timestamp(F.col("start_date").cast("timestamp")).cast("double"))
    cut = _time_split(feats, "_t")[2]  # approximate: it may move with the order of written rows
    feats = feats.checkpoint()  # read by every training step
    train, test = feats.where(F.col("_t") <= cut), feats.where(F.col("_t") > cut)
    scored = _fit_and_score(
        train, test, ["event_kind", "start_hour", "start_weekday"],
        ["lead_days", "prior_signups", "prior_attended", "prior_rate"], "label",
    )
    return scored.select(
        "id", "user_id", "event_id", "start_date", "event_kind", "lead_days", "prior_signups",
        "prior_attended", "attended", F.col("p").alias("p_attend"), (F.col("p") >= 0.5).alias("predicted_attend"),
    )


def dial_features(base: DataFrame) -> DataFrame:
    """One row per reported call with its features and whether it reached the voter."""
    rows = reported_calls(base).select(
        "id", "voter_id", "date_called", "service_account",
        F.coalesce(F.lower(F.substring("voter_id", 1, 2)), F.lit("none")).alias("state_prefix"),
        F.coalesce(F.col("service_account"), F.lit("none")).alias("line"),
        F.try_to_date(F.substring("date_called", 1, 10)).alias("call_date"),
        F.coalesce(F.lower("disposition").contains(TALKED), F.lit(False)).cast("double").alias("label"),
    ).where(F.col("call_date").isNotNull()).checkpoint()  # several branches below read these rows
    known = rows.where(F.col("voter_id").isNotNull())
    attempts = running_totals(
        known, ["voter_id"], [F.col("call_date").asc(), F.col("id").asc()],
        {"earlier_attempts": F.lit(1), "earlier_reached": F.col("label").cast("int")},
    )
    unknown = rows.where(F.col("voter_id").isNull()).select(
        "*", F.lit(0).cast("bigint").alias("earlier_attempts"), F.lit(0).cast("bigint").alias("earlier_reached")
    )
    both = attempts.unionByName(unknown)
    return both.withColumn("weekday", F.dayofweek("call_date").cast("string")).withColumn(
        "campaign_day", F.datediff("call_date", F.lit("2020-09-01").cast("date")).cast("double")
    )


def contact_reach_model(base: DataFrame) -> DataFrame:
    """Held-out reach predictions: one row per later dial."""
    feats = dial_features(base).withColumn("_t", F.col("campaign_day")).checkpoint()  # read by every training step
    train, test, _ = _time_split(feats, "_t")
    scored = _fit_and_score(
        train, test, ["line", "state_prefix", "weekday"],
        ["campaign_day", "earlier_attempts", "earlier_reached"], "label",
    )
    return scored.select(
        "id", "voter_id", "date_called", "line", "state_prefix", "earlier_attempts", "earlier_reached",
        (F.col("label") > 0).alias("reached"), F.col("p").alias("p_reach"),
        (F.col("p") >= 0.5).alias("predicted_reach"),
    )
