"""Frame records: the table branch of ingestion, and labelled-frame views.

A record says where a frame is stored, when it was taken and whether it shows
a target class: ``message_id, camera_id, event_timestamp, event_date,
frame_path, n_bytes, is_car, labels, label_error``. Labels come from the
recorded labeling responses (the call chosen by ``latest_label_response``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camflow.functions.labels import DEFAULT_TARGETS, DEFAULT_THRESHOLD, labels_json, target_flag
from camflow.functions.names import DEFAULT_PREFIX, DEFAULT_ROOT, frame_blob_name, frame_path
from camflow.operators.responses import NO_RESPONSE, chosen_labels, latest_label_response
from camflow.operators.validate import valid_frames, with_event_time
from camflow.schemas import RECORD_COLUMNS


def named_frames(messages: DataFrame, root: str = DEFAULT_ROOT, prefix: str = DEFAULT_PREFIX,
                 keep_payload: bool = False) -> DataFrame:
    """Every delivered row with a valid event time, named for the archive.

    Adds ``event_date``, ``blob_name`` and ``frame_path``; repeated deliveries
    stay repeated and get the same name.
    """
    cols = ["message_id", "camera_id", "event_timestamp", "n_bytes"] + (["payload"] if keep_payload else [])
    return name_frames(with_event_time(messages).where(F.col("event_timestamp").isNotNull()).select(*cols), root, prefix)


def name_frames(frames: DataFrame, root: str = DEFAULT_ROOT, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Add ``event_date``, ``blob_name`` and ``frame_path`` to frames with id, event time and size."""
    blob = frame_blob_name(F.col("message_id"), F.col("event_timestamp"), F.col("n_bytes"), prefix)
    return (
        frames.withColumn("event_date", F.to_date("event_timestamp"))
        .withColumn("blob_name", blob)
        .withColumn("frame_path", frame_path(F.col("blob_name"), root))
    )


def attach_recorded_labels(frames: DataFrame, summary: DataFrame,
                           targets: Sequence[str] = DEFAULT_TARGETS,
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Join frames to their chosen response; add labels, flag, error and the calls they come from.

    ``summary`` is the output of ``latest_label_response``. Frames without a
    chosen call keep NULL labels and flag and get the latest failure message,
    or ``no response`` when no call failed.
    """
    s = summary.select(
        "message_id",
        F.col("chosen_request_id").alias("__chosen"),
        "label_annotations",
        F.col("n_failed").alias("__n_failed"),
        F.col("last_error_message").alias("__last_error"),
        F.col("chosen_requested_at").alias("labeled_at"),
        F.col("last_failed_at").alias("failed_at"),
        F.col("last_failed_request_id").alias("failed_request_id"),
    )
    joined = frames.join(s, "message_id", "left")
    error = F.when(F.col("__chosen").isNull(),
                   F.when(F.col("__n_failed") > 0, F.col("__last_error")).otherwise(F.lit(NO_RESPONSE)))
    return (
        joined.withColumn("is_car", target_flag(F.col("label_annotations"), targets, threshold))
        .withColumn("labels", labels_json(F.col("label_annotations")))
        .withColumn("label_error", error)
        .withColumnRenamed("__chosen", "label_request_id")
        .drop("__n_failed", "__last_error")
    )


def frame_records(messages: DataFrame, responses: DataFrame, root: str = DEFAULT_ROOT,
                  prefix: str = DEFAULT_PREFIX, targets: Sequence[str] = DEFAULT_TARGETS,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One record per delivered row with a valid event time (the table branch)."""
    frames = named_frames(messages, root, prefix)
    summary = latest_label_response(responses)
    return attach_recorded_labels(frames, summary, targets, threshold).select(*RECORD_COLUMNS)


def labeled_frames(messages: DataFrame, responses: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS,
                   threshold: float = DEFAULT_THRESHOLD, with_bytes: bool = False) -> DataFrame:
    """Distinct frames with a valid event time and a chosen call.

    Columns: ``message_id, camera_id, event_timestamp, publish_time,
    label_annotations, is_car`` (plus ``n_bytes`` when ``with_bytes``). Both
    sides are keyed by message id, so the join reuses their partitioning.
    """
    frames = valid_frames(messages, with_bytes)
    chosen = chosen_labels(latest_label_response(responses))
    return frames.join(chosen, "message_id", "inner").withColumn(
        "is_car", target_flag(F.col("label_annotations"), targets, threshold)
    )


def labeled_messages(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Chosen label lists of distinct message ids present in the log.

    Event-time validity is not required. Columns: ``message_id,
    label_annotations``.
    """
    ids = messages.select("message_id").distinct()
    chosen = chosen_labels(latest_label_response(responses))
    return chosen.join(ids, "message_id", "left_semi")
