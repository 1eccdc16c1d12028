"""Explicit schemas of the tables the jobs read and write.

Nothing is inferred: the message log, the label responses, the archive
listing, the legacy frames table, the camera registry and the camera images are
all read with these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

LABEL = T.StructType(
    [
        T.StructField("mid", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("score", T.FloatType()),
        T.StructField("topicality", T.FloatType()),
    ]
)

# The part of a label the flag and the stored records use.
SCORED_LABEL = T.StructType(
    [
        T.StructField("description", T.StringType()),
        T.StructField("score", T.FloatType()),
    ]
)
SCORED_LABELS = T.ArrayType(SCORED_LABEL)

FRAME_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("publish_time", T.TimestampType()),
    ]
)

LABEL_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("label_annotations", T.ArrayType(LABEL)),
        T.StructField(
            "error",
            T.StructType(
                [
                    T.StructField("code", T.IntegerType()),
                    T.StructField("message", T.StringType()),
                ]
            ),
        ),
    ]
)

ARCHIVE_OBJECTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FRAME_RECORDS = T.StructType(
    [
        T.StructField("frame_path", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("is_car", T.BooleanType()),
        T.StructField("labels", T.StringType()),
    ]
)

CAMERAS = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("site_kind", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)

CAMERA_IMAGES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("image", T.BinaryType()),
        T.StructField("reviewed_classes", T.ArrayType(T.StringType())),
    ]
)

TABLES = {
    "frame_messages": FRAME_MESSAGES,
    "label_responses": LABEL_RESPONSES,
    "archive_objects": ARCHIVE_OBJECTS,
    "frame_records": FRAME_RECORDS,
    "cameras": CAMERAS,
    "camera_images": CAMERA_IMAGES,
}

# Columns of a frames-table record, in stored order (event_date is the
# partition column).
RECORD_COLUMNS = [
    "message_id",
    "camera_id",
    "event_timestamp",
    "event_date",
    "frame_path",
    "n_bytes",
    "is_car",
    "labels",
    "label_error",
]

# What the frames table also keeps of each row: the labeling call that its
# labels come from, the latest failed one, and why the row was first rejected.
CALL_COLUMNS = ["labeled_at", "label_request_id", "failed_at", "failed_request_id"]
FRAMES_TABLE = (
    "message_id string, camera_id string, event_timestamp timestamp, frame_path string, n_bytes bigint, "
    "is_car boolean, labels string, label_error string, labeled_at timestamp, label_request_id bigint, "
    "failed_at timestamp, failed_request_id bigint, reject_reason string, event_date date, batch_key string"
)
