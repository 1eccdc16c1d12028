"""Give stored frames the labels of responses that arrive after them.

Each stored row remembers the call its labels come from and its latest failed
call. A response changes a row only if it is newer than what the row remembers,
so responses may come in any order, in any batches and more than once: the table
ends up as if all had been there when the frames were stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camflow.functions.labels import DEFAULT_TARGETS, DEFAULT_THRESHOLD, labels_json, target_flag
from camflow.operators.responses import latest_label_response
from camflow.operators.rewrites import read_live, rewrite_parts


def _newer(at: Column, request: Column, known_at: Column, known_request: Column) -> Column:
    return at.isNotNull() & (known_at.isNull() | (F.struct(at, request) > F.struct(known_at, known_request)))


def with_late_labels(frames: DataFrame, summary: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Stored ``frames`` updated by ``summary``, the output of ``latest_label_response`` for new responses.

    A newer successful call replaces labels and flag. A newer failed one only
    changes the error of a frame that has no successful call yet.
    """
    s = summary.select("message_id", *[F.col(c).alias(f"__{c}") for c in summary.columns if c != "message_id"])
    joined = frames.join(s, "message_id", "left")
    labels = F.col("__label_annotations")
    won = _newer(F.col("__chosen_requested_at"), F.col("__chosen_request_id"), F.col("labeled_at"), F.col("label_request_id"))
    failed = ~won & F.col("labeled_at").isNull() & _newer(
        F.col("__last_failed_at"), F.col("__last_failed_request_id"), F.col("failed_at"), F.col("failed_request_id"))
    changes = {
        "is_car": F.when(won, target_flag(labels, targets, threshold)).otherwise(F.col("is_car")),
        "labels": F.when(won, labels_json(labels)).otherwise(F.col("labels")),
        "label_error": F.when(failed, F.col("__last_error_message")).when(~won, F.col("label_error")),
        "labeled_at": F.when(won, F.col("__chosen_requested_at")).otherwise(F.col("labeled_at")),
        "label_request_id": F.when(won, F.col("__chosen_request_id")).otherwise(F.col("label_request_id")),
        "failed_at": F.when(failed, F.col("__last_failed_at")).otherwise(F.col("failed_at")),
        "failed_request_id": F.when(failed, F.col("__last_failed_request_id")).otherwise(F.col("failed_request_id")),
    }
    return joined.select(*[changes.get(c, F.col(c)).alias(c) for c in frames.columns], (won | failed).alias("changed"))


def apply_responses(spark: SparkSession, table_dir: str, responses: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS,
                    threshold: float = DEFAULT_THRESHOLD) -> int:
    """Update the frames table by new ``responses``; returns how many parts of it changed.

    Finding the frames reads only ids and remembered calls. Parts of the table
    that hold no changed frame are left alone. Responses to unknown messages
    change nothing.
    """
    summary = latest_label_response(responses)
    known = read_live(spark, table_dir).select(
        "message_id", "event_date", "batch_key", "is_car", "labels", "label_error",
        "labeled_at", "label_request_id", "failed_at", "failed_request_id")
    # One row per part of the table, of which Spark lists the folders anyway.
    parts = [tuple(r) for r in with_late_labels(known, summary, targets, threshold).where("changed")
             .select("event_date", "batch_key").distinct().collect()]
    if parts:
        touched = read_live(spark, table_dir).where(F.concat_ws("/", F.col("event_date").cast("string"), F.col("batch_key")).isin(
            [f"{date}/{key}" for date, key in parts]))
        updated = with_late_labels(touched, summary, targets, threshold).drop("changed")
        rewrite_parts(spark, table_dir, updated.hint("rebalance", F.col("event_date")), parts)
    return len(parts)
