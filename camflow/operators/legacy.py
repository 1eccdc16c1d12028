"""Convert the legacy frames table into typed records and audit its flags.

The earlier job appended rows at least once (some twice), stored labels as
debug text and later as JSON, and changed its flag threshold over time. The
conversion keeps one row per frame path, parses the labels and recomputes
the flag with the current rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camflow.functions.labels import DEFAULT_TARGETS, DEFAULT_THRESHOLD, max_target_score, target_flag
from camflow.functions.legacy_labels import parse_legacy_labels


def backfill_legacy_records(records: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS,
                            threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One typed row per frame path.

    Among rows of a path, the one with non-null labels wins, then the latest
    event time, then the greatest label text. Columns: ``frame_path,
    event_timestamp, is_car_stored, label_annotations, labels_format,
    is_car``.
    """
    preference = F.struct(
        F.col("labels").isNotNull().alias("has_labels"),
        F.col("event_timestamp"),
        F.col("labels"),
        F.col("is_car"),
    )
    best = records.groupBy("frame_path").agg(F.max(preference).alias("__r"))
    parsed = best.select(
        "frame_path",
        F.col("__r.event_timestamp").alias("event_timestamp"),
        F.col("__r.is_car").alias("is_car_stored"),
        parse_legacy_labels(F.col("__r.labels")).alias("__p"),
    )
    return parsed.select(
        "frame_path",
        "event_timestamp",
        "is_car_stored",
        F.col("__p.label_annotations").alias("label_annotations"),
        F.col("__p.labels_format").alias("labels_format"),
        target_flag(F.col("__p.label_annotations"), targets, threshold).alias("is_car"),
    )


def legacy_flag_audit(converted: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Converted rows whose stored flag disagrees with the recomputed one."""
    return converted.where(
        F.col("is_car_stored").isNotNull()
        & F.col("is_car").isNotNull()
        & (F.col("is_car_stored") != F.col("is_car"))
    ).select(
        "frame_path",
        "event_timestamp",
        "is_car_stored",
        "is_car",
        max_target_score(F.col("label_annotations"), targets).alias("max_target_score"),
    )
