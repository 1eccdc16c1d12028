"""Choose the labeling response that counts for each message.

A message can have several calls: a failure (service unavailable, quota)
followed by a success, or a second labeling after a redelivery. A call
succeeded when it has no error and a label list. The chosen call is the
successful one with the latest ``requested_at``, ties to the larger
``request_id``. One aggregation per message id, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_RESPONSE = "no response"


def succeeded():
    return F.col("error").isNull() & F.col("label_annotations").isNotNull()


def latest_label_response(responses: DataFrame) -> DataFrame:
    """One row per message id in the responses.

    Columns: ``message_id, chosen_request_id, chosen_requested_at, n_calls,
    n_failed, last_error_code, last_error_message, label_annotations,
    last_failed_at, last_failed_request_id``.
    """
    order = F.struct(F.col("requested_at"), F.col("request_id"))
    ok = succeeded()
    failed = F.col("error").isNotNull()
    chosen = F.max_by(F.struct("request_id", "requested_at", "label_annotations"), F.when(ok, order))
    last_failure = F.max_by(F.struct("error", "requested_at", "request_id"), F.when(failed, order))
    return (
        responses.groupBy("message_id")
        .agg(
            chosen.alias("chosen"),
            F.count(F.lit(1)).alias("n_calls"),
            F.count(F.when(failed, F.lit(1))).alias("n_failed"),
            last_failure.alias("last_error"),
        )
        .select(
            "message_id",
            F.col("chosen.request_id").alias("chosen_request_id"),
            F.col("chosen.requested_at").alias("chosen_requested_at"),
            "n_calls",
            "n_failed",
            F.col("last_error.error.code").alias("last_error_code"),
            F.col("last_error.error.message").alias("last_error_message"),
            F.col("chosen.label_annotations").alias("label_annotations"),
            F.col("last_error.requested_at").alias("last_failed_at"),
            F.col("last_error.request_id").alias("last_failed_request_id"),
        )
    )


def chosen_labels(summary: DataFrame) -> DataFrame:
    """Messages with a chosen call: ``message_id, label_annotations``."""
    return summary.where(F.col("chosen_request_id").isNotNull()).select("message_id", "label_annotations")


def labeling_latency_report(frames: DataFrame, summary: DataFrame, slow_seconds: float = 60.0) -> DataFrame:
    """How long after publishing each frame its counted labeling call was made.

    ``frames``: distinct valid frames (``message_id, camera_id,
    event_timestamp, publish_time``). Per camera and UTC event date:
    ``n_frames`` labelled, ``mean_latency_s``, ``max_latency_s`` and
    ``n_slow`` (calls made more than ``slow_seconds`` after publishing).
    """
    chosen = summary.where(F.col("chosen_request_id").isNotNull()).select("message_id", "chosen_requested_at")
    latency = (F.unix_micros("chosen_requested_at") - F.unix_micros("publish_time")) / F.lit(1_000_000.0)
    return (
        frames.join(chosen, "message_id")
        .withColumn("__lat", latency)
        .groupBy("camera_id", F.to_date("event_timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("n_frames"),
            F.avg("__lat").alias("mean_latency_s"),
            F.max("__lat").alias("max_latency_s"),
            F.count(F.when(F.col("__lat") > F.lit(slow_seconds), F.lit(1))).alias("n_slow"),
        )
    )
