"""Column -> Column building blocks; all built-in Spark expressions."""

from camflow.functions.labels import (
    COUNTED_CLASSES,
    DEFAULT_TARGETS,
    DEFAULT_THRESHOLD,
    best_class,
    labels_json,
    max_target_score,
    scored_labels,
    shown_classes,
    target_flag,
)
from camflow.functions.legacy_labels import parse_legacy_labels
from camflow.functions.names import (
    DEFAULT_PREFIX,
    DEFAULT_ROOT,
    blob_name,
    frame_blob_name,
    frame_path,
    name_suffix,
    parse_frame_name,
)
from camflow.functions.payload import (
    has_end_marker,
    has_start_marker,
    payload_length,
    payload_sha256,
)
from camflow.functions.times import (
    hour_start,
    name_stamp,
    parse_event_time,
    seconds_between,
    sunday_week,
    wire_time,
)

__all__ = [
    "COUNTED_CLASSES",
    "DEFAULT_PREFIX",
    "DEFAULT_ROOT",
    "DEFAULT_TARGETS",
    "DEFAULT_THRESHOLD",
    "best_class",
    "blob_name",
    "frame_blob_name",
    "frame_path",
    "has_end_marker",
    "has_start_marker",
    "hour_start",
    "labels_json",
    "max_target_score",
    "name_stamp",
    "name_suffix",
    "parse_event_time",
    "parse_frame_name",
    "parse_legacy_labels",
    "payload_sha256",
    "scored_labels",
    "seconds_between",
    "shown_classes",
    "sunday_week",
    "target_flag",
    "wire_time",
]
