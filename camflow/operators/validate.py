"""Give every delivered message its event time and camera, or a reject reason.

Event time comes from the producer's ``event_timestamp`` attribute, not from
arrival. ``camera_id`` is the attribute exactly as sent (case and white space
kept); messages without one come from the single default camera.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camflow.functions.payload import payload_length
from camflow.functions.times import parse_event_time

DEFAULT_CAMERA = "default"
MISSING_TIME = "missing_time"
BAD_TIME = "bad_time"


def camera_of(attributes: Column) -> Column:
    """The ``camera_id`` attribute as sent, or ``default`` when absent."""
    return F.when(
        F.map_contains_key(attributes, "camera_id"), F.element_at(attributes, F.lit("camera_id"))
    ).otherwise(F.lit(DEFAULT_CAMERA))


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add ``camera_id``, ``event_timestamp``, ``reject_reason`` and ``n_bytes``.

    Keeps every input row and column (repeated deliveries stay repeated).
    """
    attrs = F.col("attributes")
    has_key = F.map_contains_key(attrs, "event_timestamp")
    parsed = parse_event_time(F.element_at(attrs, F.lit("event_timestamp")))
    return (
        messages.withColumn("event_timestamp", F.when(has_key, parsed))
        .withColumn(
            "reject_reason",
            F.when(~has_key, F.lit(MISSING_TIME)).when(F.col("event_timestamp").isNull(), F.lit(BAD_TIME)),
        )
        .withColumn("camera_id", camera_of(attrs))
        .withColumn("n_bytes", payload_length(F.col("payload")))
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """One row per delivered message with its event time or reject reason."""
    return with_event_time(messages).select(
        "message_id", "camera_id", "event_timestamp", "publish_time", "n_bytes", "reject_reason"
    )


def valid_frames(messages: DataFrame, with_bytes: bool = False) -> DataFrame:
    """Distinct ``message_id`` with a valid event time.

    Columns: ``message_id, camera_id, event_timestamp, publish_time``, plus
    ``n_bytes`` when ``with_bytes`` (which makes the scan read payloads, so
    only jobs that use sizes ask for it). Copies of a message are identical
    rows, so a row-level ``distinct`` removes them: a hash aggregation over
    the narrow columns only, inside a partitioning by message id that later
    joins on the id reuse.
    """
    cols = ["message_id", "camera_id", "event_timestamp", "publish_time"] + (["n_bytes"] if with_bytes else [])
    rows = with_event_time(messages).where(F.col("event_timestamp").isNotNull()).select(*cols)
    return rows.repartition("message_id").distinct()


def rejected_messages(messages: DataFrame, with_payload: bool = False) -> DataFrame:
    """Rows without a valid event time, with the raw attribute and the reason (bytes on request)."""
    return (
        with_event_time(messages)
        .where(F.col("reject_reason").isNotNull())
        .select(
            "message_id",
            "camera_id",
            "publish_time",
            "n_bytes",
            F.element_at(F.col("attributes"), F.lit("event_timestamp")).alias("event_timestamp_text"),
            "reject_reason",
            *(["payload"] if with_payload else []),
        )
    )
